"""Plain-SQL statements of the queries, for DuckDB.

Each constant states what one query returns, over the landed tables
registered as views under their own names. The test suite runs them on DuckDB
and compares the results with the Spark plans: a second, independent
statement of the same rules, not the implementation.
"""

from __future__ import annotations

# A plain dot-decimal number (RE2 syntax, matched against the whole text).
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '{_NUM}') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _normalize(expr: str) -> str:
    squashed = f"trim(regexp_replace({expr}, '[\\t\\r\\n ]+', ' ', 'g'))"
    return (f"translate(translate(lower({squashed}), '’‘´`\"«»', ''''''''''''''''), "
            f"'ieoaIEOA', 'іеоаІЕОА')")


def _code(expr: str) -> str:
    return f"lpad(regexp_replace(substring({expr}, 1, 2), '\\s', '', 'g'), 2, '0')"


_PERIOD = """CASE
      WHEN regexp_matches(base, '[0-9]{2}_[0-9]{4}')
        THEN regexp_extract(base, '([0-9]{2})_([0-9]{4})', 2) || '-' || regexp_extract(base, '([0-9]{2})_([0-9]{4})', 1)
      WHEN regexp_matches(base, '[0-9]{2}_[0-9]{2}')
        THEN '20' || regexp_extract(base, '([0-9]{2})_([0-9]{2})', 2) || '-' || regexp_extract(base, '([0-9]{2})_([0-9]{2})', 1)
      ELSE 'unknown' END"""

# Latest landing of each workbook, each row once, with verdict columns.
TRADE_SHEETS_CTE = f"""
sheet_rows AS (
  SELECT DISTINCT s.source_file, s.landed_at, s.row_idx, s.cells
  FROM trade_sheet_rows s
  JOIN (SELECT source_file, max(landed_at) AS landed_at FROM trade_sheet_rows GROUP BY 1) m
    USING (source_file, landed_at)
),
sheet_tagged AS (
  SELECT *, {_PERIOD} AS period,
         len(list_filter(cells, lambda x: contains(x, ' ВСЬОГО:'))) > 0 AS has_marker
  FROM (SELECT *, regexp_replace(source_file, '^.*/', '') AS base FROM sheet_rows)
),
sheet_verdict AS (
  SELECT *,
         bool_or(len(cells) <> 7) OVER (PARTITION BY source_file) AS bad_width,
         min(CASE WHEN has_marker THEN row_idx END) OVER (PARTITION BY source_file) AS first_marker,
         CASE WHEN period = 'unknown' THEN 'no_period'
              WHEN bool_or(len(cells) <> 7) OVER (PARTITION BY source_file) THEN 'bad_width'
              WHEN min(CASE WHEN has_marker THEN row_idx END) OVER (PARTITION BY source_file) IS NULL
                THEN 'no_marker' END AS reason
  FROM sheet_tagged
),
trade_kept AS (
  SELECT *,
         CASE WHEN regexp_matches(cells[1], '^\\s*$') THEN NULL ELSE cells[1] END AS name_complex
  FROM sheet_verdict
  WHERE reason IS NULL AND row_idx >= first_marker
),
trade_labelled AS (
  SELECT *, coalesce(regexp_matches(name_complex, '^\\s*[0-9]'), false) AS is_detail
  FROM trade_kept
),
trade_filled AS (
  SELECT *,
         CASE WHEN is_detail THEN last_value(
           CASE WHEN name_complex IS NOT NULL AND NOT is_detail THEN {_strip('name_complex')} END
           IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_idx
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS group_label,
         {_num('cells[2]')} AS export_value_th_dol_usa,
         {_num('cells[3]')} AS export_percent_to_period_of_prev_year,
         {_num('cells[4]')} AS export_percent_of_total_volume,
         {_num('cells[5]')} AS import_value_th_dol_usa,
         {_num('cells[6]')} AS import_percent_to_period_of_prev_year,
         {_num('cells[7]')} AS import_percent_of_total_volume
  FROM trade_labelled
)"""

TRADE_RAW_CTE = TRADE_SHEETS_CTE + """,
trade_raw AS (
  SELECT CASE WHEN contains(source_file, '/') THEN regexp_extract(source_file, '^(.*)/[^/]*$', 1) END
           AS series,
         source_file, row_idx, name_complex,
         export_value_th_dol_usa, export_percent_to_period_of_prev_year,
         export_percent_of_total_volume, import_value_th_dol_usa,
         import_percent_to_period_of_prev_year, import_percent_of_total_volume,
         period, CAST(substr(period, 1, 4) AS INTEGER) AS year,
         CAST(period || '-01' AS DATE) AS date, group_label,
         CASE WHEN is_detail THEN name_complex END AS product_name
  FROM trade_filled
  WHERE export_value_th_dol_usa IS NOT NULL
)"""

TRADE_RAW_SQL = "WITH " + TRADE_RAW_CTE + "\nSELECT * FROM trade_raw"

SHEET_FILE_QUARANTINE_SQL = "WITH " + TRADE_SHEETS_CTE + """
SELECT source_file, landed_at, count(*) AS rows, any_value(reason) AS reason
FROM sheet_verdict WHERE reason IS NOT NULL GROUP BY source_file, landed_at"""

TRADE_VALUE_REJECTS_SQL = "WITH " + TRADE_SHEETS_CTE + """
SELECT source_file, row_idx, cells[1] AS name_complex, cells[2] AS export_cell,
       cells[5] AS import_cell
FROM trade_filled WHERE export_value_th_dol_usa IS NULL"""

TRADE_COUNTRY_MONTHLY_CTE = TRADE_RAW_CTE + """,
trade_country_monthly AS (
  SELECT series, name_complex AS country,
         export_value_th_dol_usa AS export_value_th_dol_usa_runtotal,
         import_value_th_dol_usa AS import_value_th_dol_usa_runtotal,
         year, period, date,
         export_value_th_dol_usa - coalesce(lag(export_value_th_dol_usa) OVER w, 0) AS export_value_month,
         import_value_th_dol_usa - coalesce(lag(import_value_th_dol_usa) OVER w, 0) AS import_value_month
  FROM trade_raw
  WHERE group_label IS NULL AND product_name IS NULL
    AND """ + _strip("name_complex") + """ IS DISTINCT FROM 'Різне'
  WINDOW w AS (PARTITION BY series, name_complex, year ORDER BY period, row_idx)
)"""

TRADE_COUNTRY_MONTHLY_SQL = ("WITH " + TRADE_COUNTRY_MONTHLY_CTE +
                             "\nSELECT * FROM trade_country_monthly")

TRADE_PRODUCT_MONTHLY_CTE = TRADE_RAW_CTE + f""",
trade_product_monthly AS (
  SELECT series, group_label, {_normalize('product_name')} AS product_name,
         {_code('product_name')} AS product_id,
         export_value_th_dol_usa AS export_value_th_dol_usa_runtotal,
         import_value_th_dol_usa AS import_value_th_dol_usa_runtotal,
         year, period, date,
         export_value_th_dol_usa - coalesce(lag(export_value_th_dol_usa) OVER w, 0) AS export_value_month,
         import_value_th_dol_usa - coalesce(lag(import_value_th_dol_usa) OVER w, 0) AS import_value_month
  FROM trade_raw
  WHERE group_label IS NOT NULL AND product_name IS NOT NULL
  WINDOW w AS (PARTITION BY series, group_label, product_name, year ORDER BY period, row_idx)
)"""

TRADE_PRODUCT_MONTHLY_SQL = ("WITH " + TRADE_PRODUCT_MONTHLY_CTE +
                             "\nSELECT * FROM trade_product_monthly")

FX_DAILY_CTE = """
usable_feed AS (
  SELECT feed_id, load_date, fetched_at, body
  FROM rate_feed
  WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY' AND json_array_length(body::JSON) > 0
),
chosen_feed AS (
  SELECT * FROM usable_feed
  QUALIFY row_number() OVER (PARTITION BY load_date ORDER BY fetched_at DESC, feed_id DESC) = 1
),
fx_daily AS (
  SELECT e.cc AS currency_code, e.txt AS currency_name, CAST(e.rate AS DOUBLE) AS rate,
         load_date AS date
  FROM (SELECT load_date,
               unnest(from_json(body, '[{"cc":"VARCHAR","txt":"VARCHAR","rate":"DOUBLE"}]')) AS e
        FROM chosen_feed)
)"""

FX_DAILY_SQL = "WITH " + FX_DAILY_CTE + "\nSELECT * FROM fx_daily"

FX_MONTHLY_CTE = FX_DAILY_CTE + """,
fx_median AS (
  SELECT currency_code, currency_name, CAST(date_trunc('month', date) AS DATE) AS month_date,
         median(rate) AS median_rate_to_uah
  FROM fx_daily WHERE rate IS NOT NULL GROUP BY ALL
),
fx_month_keys AS (
  SELECT currency_code, month_date, count(*) AS n, max(median_rate_to_uah) AS m
  FROM fx_median GROUP BY ALL
),
fx_prev AS (
  SELECT currency_code, month_date,
         lag(n) OVER (PARTITION BY currency_code ORDER BY month_date) AS prev_n,
         lag(m) OVER (PARTITION BY currency_code ORDER BY month_date) AS prev_m
  FROM fx_month_keys
),
fx_monthly AS (
  SELECT f.currency_code, f.currency_name, f.month_date,
         strftime(f.month_date, '%Y-%m-%d') AS mon_01date, strftime(f.month_date, '%Y-%m') AS period,
         f.median_rate_to_uah,
         CASE WHEN p.prev_n = 1 AND p.prev_m <> 0 THEN f.median_rate_to_uah / p.prev_m END
           AS median_rate_change_ratio
  FROM fx_median f JOIN fx_prev p USING (currency_code, month_date)
)"""

FX_MONTHLY_SQL = "WITH " + FX_MONTHLY_CTE + "\nSELECT * FROM fx_monthly"

_EXCLUDED = "('ВСЬОГО:', 'ЕСВАТІНІ', 'НЕВИЗНАЧЕНІ КРАЇНИ')"

TRADE_SUMMARY_CTE = TRADE_COUNTRY_MONTHLY_CTE + "," + FX_MONTHLY_CTE + """,
trade_summary AS (
  SELECT t.series, t.country, t.year, t.period, t.date, t.export_value_month, t.import_value_month,
         c.name_en, s.country_id, u.median_rate_to_uah, u.median_rate_change_ratio
  FROM trade_country_monthly t
  LEFT JOIN country_spellings s ON s.name_for_stg = t.country
  LEFT JOIN country_list c ON c.country_id = s.country_id
  LEFT JOIN (SELECT * FROM fx_monthly WHERE currency_code = 'USD') u ON u.month_date = t.date
  WHERE coalesce(""" + _strip("t.country") + " NOT IN " + _EXCLUDED + """, true)
)"""

TRADE_SUMMARY_SQL = "WITH " + TRADE_SUMMARY_CTE + """
SELECT * FROM trade_summary ORDER BY country NULLS LAST, date NULLS LAST"""

PRODUCT_DICT_RAW_CTE = """
dict_rows AS (
  SELECT DISTINCT d.source_file, d.row_idx, d.cells, d.year
  FROM dict_sheet_rows d
  JOIN (SELECT source_file, max(landed_at) AS landed_at FROM dict_sheet_rows GROUP BY 1) m
    USING (source_file, landed_at)
  WHERE d.row_idx <> 0
),
dict_labelled AS (
  SELECT *, CASE WHEN regexp_matches(cells[1], '^\\s*$') THEN NULL ELSE cells[1] END AS name_complex
  FROM dict_rows
),
product_dict_raw AS (
  SELECT source_file, row_idx, name_complex, cells[8] AS name_complex_eng, year,
         CASE WHEN name_complex IS NOT NULL AND regexp_matches(name_complex, '^\\s*[0-9]') THEN
           last_value(CASE WHEN name_complex IS NOT NULL AND NOT regexp_matches(name_complex, '^\\s*[0-9]')
                           THEN """ + _strip("name_complex") + """ END IGNORE NULLS)
             OVER (PARTITION BY source_file ORDER BY row_idx
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS group_name
  FROM dict_labelled
)"""

PRODUCT_DICT_RAW_SQL = "WITH " + PRODUCT_DICT_RAW_CTE + "\nSELECT * FROM product_dict_raw"

PRODUCT_GROUPS_CTE = PRODUCT_DICT_RAW_CTE + """,
product_groups AS (
  SELECT group_name, year,
         row_number() OVER (ORDER BY group_name COLLATE "binary", year) AS id_group
  FROM (SELECT DISTINCT group_name, year FROM product_dict_raw
        WHERE group_name IS NOT NULL AND name_complex_eng IS NOT NULL)
)"""

PRODUCT_GROUPS_SQL = "WITH " + PRODUCT_GROUPS_CTE + "\nSELECT * FROM product_groups"

PRODUCT_SUBGROUPS_CTE = PRODUCT_GROUPS_CTE + f""",
product_subgroups AS (
  SELECT s.subgroup, s.subgroup_eng, s.product_id, g.id_group, s.year
  FROM (SELECT DISTINCT group_name, {_normalize('name_complex')} AS subgroup,
               trim(name_complex_eng) AS subgroup_eng, {_code('name_complex')} AS product_id, year
        FROM product_dict_raw
        WHERE group_name IS NOT NULL AND name_complex_eng IS NOT NULL) s
  JOIN product_groups g USING (group_name, year)
)"""

PRODUCT_SUBGROUPS_SQL = "WITH " + PRODUCT_SUBGROUPS_CTE + "\nSELECT * FROM product_subgroups"

TRADE_PRODUCT_LOCATION_CTE = (TRADE_PRODUCT_MONTHLY_CTE + "," + PRODUCT_SUBGROUPS_CTE + """,
trade_product_location AS (
  SELECT t.series, t.group_label, t.product_name, sg.subgroup_eng, t.product_id, g.group_name,
         sg.id_group, t.export_value_th_dol_usa_runtotal, t.import_value_th_dol_usa_runtotal,
         t.year, t.period, t.date, t.export_value_month, t.import_value_month,
         c.name_en, s.country_id
  FROM trade_product_monthly t
  LEFT JOIN product_subgroups sg ON sg.product_id = t.product_id AND sg.year = t.year
  LEFT JOIN product_groups g ON g.id_group = sg.id_group AND g.year = t.year
  LEFT JOIN country_spellings s ON s.name_for_stg = t.group_label
  LEFT JOIN country_list c ON c.country_id = s.country_id
  WHERE """ + _strip("t.group_label") + " NOT IN " + _EXCLUDED + """
)""")

TRADE_PRODUCT_LOCATION_SQL = ("WITH " + TRADE_PRODUCT_LOCATION_CTE +
                              "\nSELECT * FROM trade_product_location")

TRADE_BALANCE_CTE = TRADE_SUMMARY_CTE + """,
trade_balance AS (
  SELECT country_id, date, sum(export_value_month) AS export_value,
         sum(import_value_month) AS import_value,
         sum(export_value_month) - sum(import_value_month) AS balance,
         count(DISTINCT series) AS series_count
  FROM trade_summary GROUP BY country_id, date
)"""

TRADE_BALANCE_MONTHLY_SQL = "WITH " + TRADE_BALANCE_CTE + "\nSELECT * FROM trade_balance"

TRADE_IN_UAH_SQL = "WITH " + TRADE_SUMMARY_CTE + """
SELECT series, country, country_id, date, export_value_month, import_value_month,
       median_rate_to_uah, export_value_month * 1000 * median_rate_to_uah AS export_uah,
       import_value_month * 1000 * median_rate_to_uah AS import_uah
FROM trade_summary"""

TOP_EXPORT_PARTNERS_SQL = "WITH " + TRADE_SUMMARY_CTE + """,
per AS (
  SELECT year, country_id, sum(export_value_month) AS export_value
  FROM trade_summary WHERE country_id IS NOT NULL GROUP BY year, country_id
  HAVING sum(export_value_month) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY export_value DESC, country_id) AS rnk
  FROM per
)
SELECT r.year, CAST(r.rnk AS INTEGER) AS rank, r.country_id, c.name_en, r.export_value
FROM ranked r LEFT JOIN country_list c USING (country_id) WHERE r.rnk <= 10"""

TRADE_PARTNER_RANK_CHANGES_SQL = "WITH " + TRADE_SUMMARY_CTE + """,
per AS (
  SELECT year, country_id, sum(export_value_month) AS export_value
  FROM trade_summary WHERE country_id IS NOT NULL GROUP BY year, country_id
  HAVING sum(export_value_month) IS NOT NULL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY export_value DESC, country_id)
                 AS INTEGER) AS rank
  FROM per
)
SELECT r.year, r.country_id, c.name_en, r.rank, p.rank AS prev_rank, p.rank - r.rank AS rank_change,
       r.export_value, p.export_value AS prev_export
FROM ranked r
LEFT JOIN ranked p ON p.country_id = r.country_id AND p.year = r.year - 1
LEFT JOIN country_list c ON c.country_id = r.country_id"""

YOY_TRADE_GROWTH_SQL = "WITH " + TRADE_BALANCE_CTE + """,
cur AS (SELECT * FROM trade_balance WHERE country_id IS NOT NULL)
SELECT c.country_id, c.date, c.export_value, p.export_value AS prev_export,
       CASE WHEN p.export_value <> 0 THEN c.export_value / p.export_value - 1 END AS export_growth,
       c.import_value, p.import_value AS prev_import,
       CASE WHEN p.import_value <> 0 THEN c.import_value / p.import_value - 1 END AS import_growth
FROM cur c LEFT JOIN cur p
  ON p.country_id = c.country_id AND p.date = CAST(c.date - INTERVAL 12 MONTH AS DATE)"""

TRADE_CONCENTRATION_SQL = "WITH " + TRADE_BALANCE_CTE + """,
rows AS (SELECT * FROM trade_balance WHERE country_id IS NOT NULL AND export_value > 0),
tot AS (SELECT date, sum(export_value) AS total_export, count(*) AS countries FROM rows GROUP BY date)
SELECT t.date, t.countries, t.total_export,
       sum(power(r.export_value / t.total_export, 2)) * 10000 AS hhi,
       max(r.export_value / t.total_export) AS top_share
FROM rows r JOIN tot t USING (date) GROUP BY t.date, t.countries, t.total_export"""

COUNTRY_RESOLUTION_COVERAGE_SQL = "WITH " + TRADE_SUMMARY_CTE + """
SELECT date, count(*) AS rows, count(*) FILTER (WHERE country_id IS NOT NULL) AS resolved_rows,
       sum(export_value_month) AS export_value,
       sum(export_value_month) FILTER (WHERE country_id IS NOT NULL) AS resolved_export,
       CASE WHEN sum(export_value_month) <> 0 THEN
         sum(export_value_month) FILTER (WHERE country_id IS NOT NULL) / sum(export_value_month)
       END AS resolved_share
FROM trade_summary GROUP BY date"""

COUNTRY_ANNUAL_TOTALS_SQL = "WITH " + TRADE_COUNTRY_MONTHLY_CTE + """,
g AS (
  SELECT series, country, year, sum(export_value_month) AS export_value,
         sum(import_value_month) AS import_value, count(DISTINCT period) AS months,
         max(period) AS last_period
  FROM trade_country_monthly GROUP BY series, country, year
)
SELECT g.*, (SELECT max(t.export_value_th_dol_usa_runtotal) FROM trade_country_monthly t
             WHERE t.series = g.series AND t.country = g.country AND t.year = g.year
               AND t.period = g.last_period) AS last_export_runtotal
FROM g"""

PRODUCT_SHARE_OF_COUNTRY_SQL = ("WITH " + TRADE_PRODUCT_MONTHLY_CTE + """,
trade_country_monthly AS (
  SELECT series, name_complex AS country, year, period,
         export_value_th_dol_usa - coalesce(lag(export_value_th_dol_usa) OVER w, 0) AS export_value_month
  FROM trade_raw
  WHERE group_label IS NULL AND product_name IS NULL
    AND """ + _strip("name_complex") + """ IS DISTINCT FROM 'Різне'
  WINDOW w AS (PARTITION BY series, name_complex, year ORDER BY period, row_idx)
),
countries AS (
  SELECT series, period, """ + _strip("country") + """ AS group_label,
         sum(export_value_month) AS country_export
  FROM trade_country_monthly GROUP BY ALL
)
SELECT p.series, p.group_label, p.product_name, p.product_id, p.period, p.export_value_month,
       c.country_export,
       CASE WHEN c.country_export <> 0 THEN p.export_value_month / c.country_export END AS share
FROM trade_product_monthly p
LEFT JOIN countries c USING (series, period, group_label)""")

GROUP_TRADE_MONTHLY_SQL = "WITH " + TRADE_PRODUCT_LOCATION_CTE + """
SELECT group_name, date, sum(export_value_month) AS export_value,
       sum(import_value_month) AS import_value, count(DISTINCT product_id) AS products,
       count(*) AS rows
FROM trade_product_location GROUP BY group_name, date"""

NEGATIVE_MONTH_VALUES_SQL = ("WITH " + TRADE_PRODUCT_MONTHLY_CTE + """,
trade_country_monthly AS (
  SELECT series, name_complex AS country, period,
         export_value_th_dol_usa - coalesce(lag(export_value_th_dol_usa) OVER w, 0) AS export_value_month,
         import_value_th_dol_usa - coalesce(lag(import_value_th_dol_usa) OVER w, 0) AS import_value_month
  FROM trade_raw
  WHERE group_label IS NULL AND product_name IS NULL
    AND """ + _strip("name_complex") + """ IS DISTINCT FROM 'Різне'
  WINDOW w AS (PARTITION BY series, name_complex, year ORDER BY period, row_idx)
)
SELECT 'country' AS level, series, country AS label, CAST(NULL AS VARCHAR) AS product_name, period,
       export_value_month, import_value_month
FROM trade_country_monthly WHERE export_value_month < 0 OR import_value_month < 0
UNION ALL
SELECT 'product', series, group_label, product_name, period, export_value_month, import_value_month
FROM trade_product_monthly WHERE export_value_month < 0 OR import_value_month < 0""")

PRODUCT_LABEL_MAP_SQL = "WITH " + TRADE_RAW_CTE + f""",
labels AS (
  SELECT product_name AS raw_label, {_normalize('product_name')} AS normalized,
         {_code('product_name')} AS product_id, count(*) AS rows
  FROM trade_raw WHERE product_name IS NOT NULL GROUP BY product_name
)
SELECT raw_label, normalized, product_id, rows,
       count(*) OVER (PARTITION BY normalized) AS variants
FROM labels"""

TOTAL_ROW_RECONCILIATION_SQL = "WITH " + TRADE_RAW_CTE + """,
firsts AS (
  SELECT source_file, min(row_idx) AS total_idx FROM trade_raw
  WHERE """ + _strip("name_complex") + """ = 'ВСЬОГО:' GROUP BY source_file
)
SELECT t.source_file, any_value(t.period) AS period,
       max(CASE WHEN t.row_idx = f.total_idx THEN t.export_value_th_dol_usa END) AS total_export,
       coalesce(sum(CASE WHEN t.row_idx <> f.total_idx AND t.group_label IS NULL
                          AND t.product_name IS NULL THEN t.export_value_th_dol_usa END), 0) AS sum_export,
       max(CASE WHEN t.row_idx = f.total_idx THEN t.export_value_th_dol_usa END)
         - coalesce(sum(CASE WHEN t.row_idx <> f.total_idx AND t.group_label IS NULL
                              AND t.product_name IS NULL THEN t.export_value_th_dol_usa END), 0)
         AS diff_export,
       max(CASE WHEN t.row_idx = f.total_idx THEN t.import_value_th_dol_usa END) AS total_import,
       coalesce(sum(CASE WHEN t.row_idx <> f.total_idx AND t.group_label IS NULL
                          AND t.product_name IS NULL THEN t.import_value_th_dol_usa END), 0) AS sum_import,
       max(CASE WHEN t.row_idx = f.total_idx THEN t.import_value_th_dol_usa END)
         - coalesce(sum(CASE WHEN t.row_idx <> f.total_idx AND t.group_label IS NULL
                              AND t.product_name IS NULL THEN t.import_value_th_dol_usa END), 0)
         AS diff_import
FROM trade_raw t JOIN firsts f USING (source_file)
GROUP BY t.source_file"""

COUNTRY_PRODUCT_RECONCILIATION_SQL = "WITH " + TRADE_RAW_CTE + """,
sections AS (
  SELECT source_file, """ + _strip("name_complex") + """ AS country,
         arg_min(export_value_th_dol_usa, row_idx) AS country_export,
         arg_min(import_value_th_dol_usa, row_idx) AS country_import
  FROM trade_raw
  WHERE group_label IS NULL AND product_name IS NULL AND """ + _strip("name_complex") + """ <> 'ВСЬОГО:'
  GROUP BY ALL
),
products AS (
  SELECT source_file, group_label AS country, sum(export_value_th_dol_usa) AS product_export,
         sum(import_value_th_dol_usa) AS product_import
  FROM trade_raw WHERE group_label IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
)
SELECT s.source_file, s.country, s.country_export, p.product_export,
       CASE WHEN s.country_export <> 0 THEN p.product_export / s.country_export END AS share_export,
       s.country_import, p.product_import,
       CASE WHEN s.country_import <> 0 THEN p.product_import / s.country_import END AS share_import
FROM sections s JOIN products p USING (source_file, country)"""

UNRESOLVED_COUNTRY_LABELS_SQL = "WITH " + TRADE_PRODUCT_MONTHLY_CTE + """,
country_rows AS (
  SELECT name_complex AS label, period FROM trade_raw
  WHERE group_label IS NULL AND product_name IS NULL AND """ + _strip("name_complex") + """ <> 'Різне'
),
labels AS (
  SELECT label, period, 1 AS c, 0 AS p FROM country_rows
  WHERE """ + _strip("label") + " NOT IN " + _EXCLUDED + """
  UNION ALL
  SELECT group_label, period, 0, 1 FROM trade_product_monthly
  WHERE """ + _strip("group_label") + " NOT IN " + _EXCLUDED + """
),
resolvable AS (
  SELECT DISTINCT s.name_for_stg FROM country_spellings s
  JOIN country_list c USING (country_id) WHERE s.name_for_stg IS NOT NULL
)
SELECT label, CAST(sum(c) AS BIGINT) AS country_rows, CAST(sum(p) AS BIGINT) AS product_rows,
       min(period) AS first_period, max(period) AS last_period
FROM labels WHERE label NOT IN (SELECT name_for_stg FROM resolvable) GROUP BY label"""

UNMATCHED_PRODUCT_CODES_SQL = "WITH " + TRADE_PRODUCT_MONTHLY_CTE + "," + \
    PRODUCT_SUBGROUPS_CTE + """
SELECT t.product_id, t.year, count(*) AS rows, sum(t.export_value_month) AS export_value
FROM trade_product_monthly t
WHERE NOT EXISTS (SELECT 1 FROM product_subgroups s
                  WHERE s.product_id = t.product_id AND s.year = t.year)
GROUP BY t.product_id, t.year"""

SUBGROUP_KEY_CHECK_SQL = "WITH " + PRODUCT_SUBGROUPS_CTE + """
SELECT product_id, year, count(*) AS rows, list_sort(list_distinct(list(subgroup))) AS subgroups
FROM product_subgroups GROUP BY product_id, year HAVING count(*) > 1"""

SUBGROUP_GROUP_RELATIONSHIP_SQL = "WITH " + PRODUCT_SUBGROUPS_CTE + """
SELECT subgroup, product_id, year, id_group FROM product_subgroups
WHERE id_group IS NOT NULL AND id_group NOT IN (SELECT id_group FROM product_groups
                                                WHERE id_group IS NOT NULL)"""

FX_MONTHLY_KEY_CHECK_SQL = "WITH " + FX_MONTHLY_CTE + """
SELECT currency_code, month_date, count(*) AS rows,
       list_sort(list_distinct(list(currency_name) FILTER (WHERE currency_name IS NOT NULL)))
         AS names
FROM fx_monthly GROUP BY currency_code, month_date HAVING count(*) > 1"""

CURRENCY_RENAME_REPORT_SQL = "WITH " + FX_DAILY_CTE + """,
spans AS (
  SELECT currency_code, currency_name, min(date) AS first_date, max(date) AS last_date,
         count(DISTINCT date) AS days
  FROM fx_daily WHERE currency_name IS NOT NULL GROUP BY ALL
)
SELECT * FROM spans
WHERE currency_code IN (SELECT currency_code FROM spans GROUP BY 1 HAVING count(*) > 1)"""

FEED_GAP_DAYS_SQL = "WITH " + FX_DAILY_CTE + """,
days AS (SELECT CAST(d AS DATE) AS date
         FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
SELECT d.date, CAST((SELECT count(*) FROM rate_feed f WHERE f.load_date = d.date) AS BIGINT)
         AS payloads
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM fx_daily x WHERE x.date = d.date AND x.currency_code = 'USD'
                  AND x.rate IS NOT NULL)"""

FX_DAILY_CALENDAR_SQL = "WITH " + FX_DAILY_CTE + """,
per_day AS (SELECT currency_code, date AS rate_date, max(rate) AS rate FROM fx_daily GROUP BY 1, 2),
days AS (
  SELECT currency_code, CAST(unnest(range(min(rate_date), DATE '2026-01-01', INTERVAL 1 DAY)) AS DATE)
           AS date
  FROM per_day GROUP BY currency_code
)
SELECT d.currency_code, d.date, p.rate_date, p.rate
FROM days d ASOF LEFT JOIN per_day p
  ON d.currency_code = p.currency_code AND d.date >= p.rate_date"""

COUNTRY_SPELLING_MAP_SQL = """
SELECT s.id_cnt, s.country_id, s.name_for_stg, s.name_en AS spelling_name_en, c.name_en,
       c.alpha2, c.alpha3, c.name_short,
       coalesce(regexp_matches(s.name_for_stg, '[A-Za-z]'), false) AS latin_letters
FROM country_spellings s LEFT JOIN country_list c USING (country_id)"""

LOAD_HEALTH_SQL = """
WITH rows AS (
  SELECT DISTINCT etl_date, source_name, records_loaded, status, message, runtime_seconds,
         executed_at, upper(trim(status)) AS st
  FROM etl_log
),
days AS (
  SELECT source_name, etl_date, bool_or(st = 'ERROR') AS failed, bool_or(st = 'SUCCESS') AS ok
  FROM rows GROUP BY ALL
)
SELECT r.source_name, count(*) AS runs, count(*) FILTER (WHERE st = 'ERROR') AS failures,
       count(*) FILTER (WHERE st = 'WARNING') AS warnings,
       count(*) FILTER (WHERE st = 'SUCCESS' AND records_loaded = 0) AS empty_loads,
       CAST(sum(records_loaded) AS BIGINT) AS records, avg(runtime_seconds) AS avg_runtime,
       max(runtime_seconds) AS max_runtime,
       max(etl_date) FILTER (WHERE st = 'SUCCESS') AS last_success_date,
       (SELECT count(*) FROM days d WHERE d.source_name = r.source_name AND d.failed AND NOT d.ok)
         AS failed_days
FROM rows r GROUP BY r.source_name"""

RUN_RESULTS_CTE = """
reports AS (
  SELECT report_id, run_date,
         from_json(body, '{"results":[{"unique_id":"VARCHAR","status":"VARCHAR",
           "execution_time":"DOUBLE","message":"VARCHAR",
           "adapter_response":{"rows_affected":"BIGINT"}}]}').results AS results
  FROM run_reports WHERE json_valid(body)
),
run_results AS (
  SELECT report_id, CAST(i - 1 AS INTEGER) AS result_idx, run_date AS etl_date,
         CASE WHEN r.unique_id IS NULL OR r.unique_id = '' THEN 'dbt_unknown_model'
              ELSE 'dbt_' || regexp_extract(r.unique_id, '([^.]*)$', 1) END AS source_name,
         CAST(coalesce(r.adapter_response.rows_affected, 0) AS BIGINT) AS records_loaded,
         coalesce(upper(r.status), 'UNKNOWN') AS status,
         coalesce(r.message, '') AS message,
         CAST(coalesce(r.execution_time, 0.0) AS DOUBLE) AS runtime_seconds
  FROM (SELECT report_id, run_date, results[i] AS r, i
        FROM reports, range(1, len(results) + 1) t(i))
)"""

RUN_RESULTS_LOG_SQL = "WITH " + RUN_RESULTS_CTE + "\nSELECT * FROM run_results"

MODEL_RUN_HEALTH_SQL = "WITH " + RUN_RESULTS_CTE + """,
gaps AS (
  SELECT count(*) AS n FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
  WHERE CAST(d AS DATE) NOT IN (SELECT run_date FROM run_reports)
)
SELECT source_name, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       count(*) FILTER (WHERE status = 'SKIPPED') AS skipped,
       count(*) FILTER (WHERE status = 'UNKNOWN') AS unknown,
       avg(runtime_seconds) AS avg_runtime, max(runtime_seconds) AS max_runtime,
       CAST(sum(records_loaded) AS BIGINT) AS rows_affected,
       max(etl_date) FILTER (WHERE status = 'SUCCESS') AS last_success_date,
       (SELECT n FROM gaps) AS days_without_report
FROM run_results GROUP BY source_name"""

TRADE_FILE_FRESHNESS_SQL = """
WITH landings AS (
  SELECT DISTINCT source_file, landed_at,
         regexp_replace(source_file, '^.*/', '') AS base FROM trade_sheet_rows
),
tagged AS (
  SELECT *, """ + _PERIOD + """ AS period,
         CASE WHEN contains(source_file, '/') THEN regexp_extract(source_file, '^(.*)/[^/]*$', 1) END
           AS series
  FROM landings
)
SELECT series, period, count(DISTINCT source_file) AS files, count(*) AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CAST(datediff('day', CAST(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH AS DATE),
                     CAST(min(landed_at) AS DATE)) AS INTEGER) AS lag_days
FROM tagged WHERE period <> 'unknown' GROUP BY series, period"""

TRADE_FILE_REVISIONS_SQL = """
WITH rows AS (SELECT DISTINCT source_file, landed_at, row_idx, cells FROM trade_sheet_rows),
landings AS (
  SELECT source_file, landed_at,
         lag(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS previous_landed_at
  FROM (SELECT DISTINCT source_file, landed_at FROM rows)
),
pairs AS (SELECT * FROM landings WHERE previous_landed_at IS NOT NULL),
cur AS (SELECT p.*, r.row_idx, r.cells FROM pairs p JOIN rows r USING (source_file, landed_at)),
prev AS (SELECT p.*, r.row_idx, r.cells AS prev_cells FROM pairs p
         JOIN rows r ON r.source_file = p.source_file AND r.landed_at = p.previous_landed_at),
both_sides AS (
  SELECT coalesce(c.source_file, v.source_file) AS source_file,
         coalesce(c.landed_at, v.landed_at) AS landed_at,
         coalesce(c.previous_landed_at, v.previous_landed_at) AS previous_landed_at,
         c.cells, v.prev_cells
  FROM cur c FULL OUTER JOIN prev v
    ON c.source_file = v.source_file AND c.landed_at = v.landed_at AND c.row_idx = v.row_idx
)
SELECT source_file, landed_at, previous_landed_at,
       count(*) FILTER (WHERE cells IS NOT NULL) AS rows,
       count(*) FILTER (WHERE cells IS NULL OR prev_cells IS NULL
                          OR cells IS DISTINCT FROM prev_cells) AS rows_changed
FROM both_sides GROUP BY ALL"""

DICT_FILE_QUARANTINE_SQL = """
WITH latest AS (
  SELECT DISTINCT d.source_file, d.row_idx, d.cells, d.year
  FROM dict_sheet_rows d
  JOIN (SELECT source_file, max(landed_at) AS landed_at FROM dict_sheet_rows GROUP BY 1) m
    USING (source_file, landed_at)
),
agg AS (
  SELECT source_file, max(year) AS year, count(*) FILTER (WHERE row_idx <> 0) AS rows,
         count(*) FILTER (WHERE row_idx <> 0 AND len(cells) >= 8) AS wide,
         count(*) FILTER (WHERE row_idx <> 0 AND cells[8] IS NOT NULL
                            AND NOT regexp_matches(cells[8], '^\\s*$')) AS eng,
         count(*) FILTER (WHERE row_idx <> 0 AND NOT regexp_matches(cells[1], '^\\s*$')
                            AND NOT regexp_matches(cells[1], '^\\s*[0-9]')) AS groups
  FROM latest GROUP BY source_file
)
SELECT source_file, year, rows,
       CASE WHEN rows = 0 THEN 'no_rows' WHEN wide = 0 THEN 'narrow'
            WHEN eng = 0 THEN 'no_english' WHEN groups = 0 THEN 'no_group' END AS reason
FROM agg
WHERE rows = 0 OR wide = 0 OR eng = 0 OR groups = 0"""

def _comma_num(expr: str) -> str:
    cleaned = f"replace(replace({expr}, ',', '.'), ' ', '')"
    return (f"CASE WHEN regexp_full_match({cleaned}, '{_NUM}') "
            f"THEN TRY_CAST({cleaned} AS DOUBLE) END")


_MONTHS = "['січень', 'лютий', 'березень', 'квітень', 'травень', 'червень', 'липень', " \
          "'серпень', 'вересень', 'жовтень', 'листопад', 'грудень']"

# Rows of the first <table> of every page, cells trimmed.
PAGE_TABLES_CTE = """
page_tables AS (
  SELECT page_id, url, fetched_at,
         regexp_extract_all(regexp_extract(html, '(?s)<table[^>]*>(.*?)</table>', 1),
                            '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs
  FROM table_pages WHERE regexp_matches(html, '<table')
),
table_cells AS (
  SELECT page_id, url, fetched_at, CAST(i - 1 AS BIGINT) AS row_idx,
         list_transform(regexp_extract_all(trs[i], '(?s)<t[dh][^>]*>(.*?)</t[dh]>', 1),
                        lambda c: trim(c)) AS cells
  FROM page_tables, range(1, len(trs) + 1) q(i)
)"""

HTML_TABLE_CELLS_SQL = "WITH " + PAGE_TABLES_CTE + \
    "\nSELECT page_id, row_idx, cells FROM table_cells"

INFLATION_CELLS_BODY = f""",
inflation_pages AS (
  SELECT page_id, fetched_at FROM table_pages WHERE contains(url, '/inflation/')
),
inflation_all_cells AS (
  SELECT d.page_id, d.row_idx, TRY_CAST(d.cells[1] AS INTEGER) AS year, h.cells[j] AS month_ua,
         {_comma_num('d.cells[j]')} AS inflation
  FROM table_cells d
  JOIN table_cells h ON h.page_id = d.page_id AND h.row_idx = 0
  JOIN inflation_pages p ON p.page_id = d.page_id,
  range(2, greatest(len(h.cells), len(d.cells)) + 1) q(j)
  WHERE d.row_idx > 0
),
latest_inflation AS (
  SELECT * FROM inflation_all_cells
  WHERE page_id = (SELECT arg_max(page_id, (fetched_at, page_id)) FROM inflation_pages)
),
inflation_monthly AS (
  SELECT year, month_ua, inflation,
         CAST(nullif(list_position({_MONTHS}, month_ua), 0) AS INTEGER) AS month,
         make_date(year, CAST(nullif(list_position({_MONTHS}, month_ua), 0) AS INTEGER), 1) AS date,
         strftime(make_date(year, CAST(nullif(list_position({_MONTHS}, month_ua), 0) AS INTEGER), 1),
                  '%d.%m.%Y') AS date_s
  FROM latest_inflation
  WHERE month_ua <> 'За рік' AND inflation IS NOT NULL
)"""

INFLATION_CELLS_CTE = PAGE_TABLES_CTE + INFLATION_CELLS_BODY

INFLATION_MONTHLY_SQL = "WITH " + INFLATION_CELLS_CTE + "\nSELECT * FROM inflation_monthly"

INFLATION_ANNUAL_RECONCILIATION_SQL = "WITH " + INFLATION_CELLS_CTE + """
SELECT year, max(inflation) FILTER (WHERE month_ua = 'За рік') AS annual,
       CAST(count(inflation) FILTER (WHERE month_ua <> 'За рік') AS INTEGER) AS months,
       CASE WHEN count(inflation) FILTER (WHERE month_ua <> 'За рік') >= 12 THEN
         100 * product(inflation / 100) FILTER (WHERE month_ua <> 'За рік'
                                                AND inflation IS NOT NULL) END AS chained,
       max(inflation) FILTER (WHERE month_ua = 'За рік') -
       CASE WHEN count(inflation) FILTER (WHERE month_ua <> 'За рік') >= 12 THEN
         100 * product(inflation / 100) FILTER (WHERE month_ua <> 'За рік'
                                                AND inflation IS NOT NULL) END AS diff
FROM latest_inflation GROUP BY row_idx, year
HAVING max(inflation) FILTER (WHERE month_ua = 'За рік') IS NOT NULL"""

INFLATION_REVISIONS_SQL = "WITH " + INFLATION_CELLS_CTE + f""",
snaps AS (
  SELECT page_id, fetched_at,
         lag(page_id) OVER (ORDER BY fetched_at, page_id) AS prev_page
  FROM inflation_pages
),
vals AS (
  SELECT page_id, year, CAST(nullif(list_position({_MONTHS}, month_ua), 0) AS INTEGER) AS month,
         inflation
  FROM inflation_all_cells WHERE month_ua <> 'За рік' AND inflation IS NOT NULL
),
cur AS (SELECT v.* FROM vals v JOIN snaps s USING (page_id) WHERE s.prev_page IS NOT NULL),
prev AS (SELECT s.page_id, v.year, v.month, v.inflation AS previous_value
         FROM snaps s JOIN vals v ON v.page_id = s.prev_page)
SELECT coalesce(c.page_id, p.page_id) AS page_id, s.fetched_at,
       coalesce(c.year, p.year) AS year, coalesce(c.month, p.month) AS month,
       p.previous_value, c.inflation AS value
FROM cur c FULL OUTER JOIN prev p
  ON c.page_id = p.page_id AND c.year = p.year AND c.month = p.month
JOIN snaps s ON s.page_id = coalesce(c.page_id, p.page_id)
WHERE c.inflation IS DISTINCT FROM p.previous_value"""

POLICY_CHANGES_BODY = f""",
latest_policy AS (
  SELECT * FROM table_cells WHERE page_id = (
    SELECT arg_max(page_id, (fetched_at, page_id)) FROM table_pages
    WHERE contains(url, '/policy-rate/'))
),
policy_changes AS (
  SELECT row_idx,
         CAST(try_strptime(regexp_extract(cells[1], '([0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}})', 1),
                           '%d.%m.%Y') AS DATE) AS start,
         list_filter(list_transform(
           regexp_extract_all(cells[1], '([0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}})', 1),
           lambda d: CAST(try_strptime(d, '%d.%m.%Y') AS DATE)), lambda d: d IS NOT NULL)[1]
           AS first_valid,
         {_comma_num('cells[2]')} AS rate_pct, {_comma_num('cells[3]')} AS change_pct
  FROM latest_policy WHERE row_idx > 0
),
usable_changes AS (
  SELECT start, arg_max(rate_pct, row_idx) AS rate_pct FROM policy_changes
  WHERE start IS NOT NULL AND rate_pct IS NOT NULL GROUP BY start
)"""

POLICY_CHANGES_CTE = PAGE_TABLES_CTE + POLICY_CHANGES_BODY

POLICY_RATE_DAILY_SQL = "WITH " + POLICY_CHANGES_CTE + """,
days AS (SELECT CAST(d AS DATE) AS date
         FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
kept AS (SELECT * FROM usable_changes WHERE year(start) >= 2024)
SELECT d.date, k.rate_pct FROM days d ASOF JOIN kept k ON d.date >= k.start"""

POLICY_RATE_CHANGES_SQL = "WITH " + POLICY_CHANGES_CTE + """,
valid AS (SELECT * FROM policy_changes WHERE first_valid IS NOT NULL AND rate_pct IS NOT NULL)
SELECT first_valid AS start_date,
       (SELECT min(b.first_valid) FROM valid b WHERE b.first_valid > a.first_valid) - 1 AS end_date,
       rate_pct, change_pct
FROM valid a"""

POLICY_RATE_MONTHLY_AVERAGE_SQL = "WITH " + POLICY_CHANGES_CTE + """,
days AS (SELECT CAST(d AS DATE) AS date
         FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
rated AS (SELECT d.date, u.rate_pct FROM days d ASOF JOIN usable_changes u ON d.date >= u.start)
SELECT CAST(date_trunc('month', date) AS DATE) AS month_date, avg(rate_pct) AS avg_rate_pct,
       count(*) AS days, min(rate_pct) AS min_rate_pct, max(rate_pct) AS max_rate_pct
FROM rated GROUP BY 1"""

_INDICATORS = ["export_value", "import_value", "usd_median", "eur_median", "inflation",
               "policy_rate_pct"]

PANEL_CTE = TRADE_SUMMARY_CTE + "," + PAGE_TABLES_CTE + INFLATION_CELLS_BODY + \
    POLICY_CHANGES_BODY + """,
months AS (SELECT CAST(d AS DATE) AS month_date
           FROM range(DATE '2023-01-01', DATE '2025-12-02', INTERVAL 1 MONTH) t(d)),
month_rate AS (
  SELECT m.month_date, u.rate_pct AS policy_rate_pct
  FROM (SELECT month_date, last_day(month_date) AS day FROM months) m
  ASOF LEFT JOIN usable_changes u ON m.day >= u.start
),
panel AS (
  SELECT m.month_date,
         (SELECT sum(export_value_month) FROM trade_summary t WHERE t.date = m.month_date)
           AS export_value,
         (SELECT sum(import_value_month) FROM trade_summary t WHERE t.date = m.month_date)
           AS import_value,
         (SELECT avg(median_rate_to_uah) FROM fx_monthly f
          WHERE f.currency_code = 'USD' AND f.month_date = m.month_date) AS usd_median,
         (SELECT avg(median_rate_to_uah) FROM fx_monthly f
          WHERE f.currency_code = 'EUR' AND f.month_date = m.month_date) AS eur_median,
         (SELECT max(inflation) FROM inflation_monthly i WHERE i.date = m.month_date) AS inflation,
         r.policy_rate_pct
  FROM months m LEFT JOIN month_rate r USING (month_date)
)"""

MACRO_PANEL_SQL = "WITH " + PANEL_CTE + "\nSELECT * FROM panel"


def _pairs() -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(_INDICATORS) for b in _INDICATORS[i + 1:]]


INDICATOR_CORRELATIONS_SQL = "WITH " + PANEL_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS indicator_a, '{b}' AS indicator_b,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0
             AND var_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN corr({a}, {b}) END AS corr
FROM panel""" for a, b in _pairs())

REAL_POLICY_RATE_SQL = "WITH " + PANEL_CTE + """,
idx AS (
  SELECT CAST(d AS DATE) AS month_date,
         (SELECT max(inflation) FROM inflation_monthly i WHERE i.date = CAST(d AS DATE)) / 100
           AS factor
  FROM range(DATE '2022-02-01', DATE '2025-12-02', INTERVAL 1 MONTH) t(d)
),
twelve AS (
  SELECT month_date,
         CASE WHEN count(factor) OVER w = 12 THEN (product(factor) OVER w - 1) * 100 END
           AS inflation_12m_pct
  FROM idx WINDOW w AS (ORDER BY month_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT p.month_date, p.policy_rate_pct, t.inflation_12m_pct,
       p.policy_rate_pct - t.inflation_12m_pct AS real_rate_pct
FROM panel p LEFT JOIN twelve t USING (month_date)"""

REAL_TRADE_VALUES_SQL = "WITH " + PANEL_CTE + """,
uah AS (
  SELECT date AS month_date, sum(export_value_month * 1000 * median_rate_to_uah) AS export_uah,
         sum(import_value_month * 1000 * median_rate_to_uah) AS import_uah
  FROM trade_summary GROUP BY date
),
factors AS (
  SELECT month_date,
         CASE WHEN month_date = DATE '2023-01-01' THEN 1.0
              ELSE (SELECT max(inflation) FROM inflation_monthly i WHERE i.date = month_date) / 100
         END AS factor
  FROM months
),
levels AS (
  SELECT month_date,
         CASE WHEN count(*) FILTER (WHERE factor IS NULL) OVER w = 0 THEN product(factor) OVER w END
           AS price_level
  FROM factors WINDOW w AS (ORDER BY month_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT m.month_date, u.export_uah, u.import_uah, l.price_level,
       u.export_uah / l.price_level AS real_export, u.import_uah / l.price_level AS real_import
FROM months m LEFT JOIN uah u USING (month_date) LEFT JOIN levels l USING (month_date)"""

# Replays, restarts, incremental maintenance and streams end with the tables of
# a single full build, so their statements are the full-build statements.
_RAW_SUBSET = ("series, source_file, row_idx, name_complex, export_value_th_dol_usa, "
               "import_value_th_dol_usa, period, year, group_label, product_name")
TRADE_RAW_SUBSET_SQL = "WITH " + TRADE_RAW_CTE + f"\nSELECT {_RAW_SUBSET} FROM trade_raw"

# The same from landings that hold as many rows as announced.
WHOLE_LANDINGS_TRADE_SQL = """WITH whole_rows AS (
  SELECT * FROM trade_sheet_rows SEMI JOIN (
    SELECT source_file, landed_at FROM trade_sheet_rows JOIN trade_landings USING (source_file, landed_at)
    GROUP BY ALL HAVING count(DISTINCT row_idx) >= max(row_count)) USING (source_file, landed_at)
),""" + TRADE_RAW_CTE.replace("trade_sheet_rows", "whole_rows") + f"\nSELECT {_RAW_SUBSET} FROM trade_raw"
TRADE_PRODUCT_LOCATION_SUBSET_SQL = "WITH " + TRADE_PRODUCT_LOCATION_CTE + """
SELECT series, group_label, product_name, product_id, year, period, export_value_month,
       import_value_month, country_id, id_group
FROM trade_product_location"""

COUNTRY_SEED_LOAD_SQL = """
SELECT country_id, nullif(alpha2, '') AS alpha2, nullif(alpha3, '') AS alpha3,
       nullif(name_short, '') AS name_short, nullif(name_official, '') AS name_official,
       nullif(name_en, '') AS name_en, nullif(name_for_stg, '') AS name_for_stg
FROM country_list"""

def _drop_dot_segments(expr: str, depth: int = 6) -> str:
    """Remove './' and 'segment/../' pairs from a path, ``depth`` levels deep."""
    out = f"regexp_replace({expr}, '/\\./', '/', 'g')"
    for _ in range(depth):
        out = f"regexp_replace({out}, '/[^/]+/\\.\\./', '/')"
    return out


_HREF_DQ = "regexp_extract(tag, '(?i)\\shref\\s*=\\s*\"([^\"]*)\"', 1)"
_HREF_SQ = "regexp_extract(tag, '(?i)\\shref\\s*=\\s*''([^'']*)''', 1)"
_HREF_BARE = "regexp_extract(tag, '(?i)\\shref\\s*=\\s*([^\\s\"''>]+)', 1)"
_BASE_DIR = ("regexp_extract(regexp_extract(url, '^[^:]+://[^/]+(/.*)?$', 1), '^(.*/)', 1) "
             "|| href")

WORKBOOK_LINKS_SQL = f"""
WITH anchors AS (
  SELECT page_id, url, unnest(regexp_extract_all(html, '(?i)<a\\s[^>]*>', 0)) AS tag
  FROM link_pages
),
hrefs AS (
  SELECT page_id, url,
         CASE WHEN regexp_matches(tag, '(?i)\\shref\\s*=\\s*"') THEN {_HREF_DQ}
              WHEN regexp_matches(tag, '(?i)\\shref\\s*=\\s*''') THEN {_HREF_SQ}
              WHEN regexp_matches(tag, '(?i)\\shref\\s*=') THEN {_HREF_BARE} END AS href
  FROM anchors
),
kept AS (
  SELECT page_id, url, href FROM hrefs
  WHERE href IS NOT NULL AND (suffix(href, '.xls') OR suffix(href, '.xlsx'))
),
resolved AS (
  SELECT page_id,
         CASE WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN href
              WHEN starts_with(href, '//')
                THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*:)', 1) || href
              WHEN starts_with(href, '/') THEN regexp_extract(url, '^([^:]+://[^/]+)', 1) || href
              ELSE regexp_extract(url, '^([^:]+://[^/]+)', 1) || {_drop_dot_segments(_BASE_DIR)}
         END AS link
  FROM kept
)
SELECT DISTINCT page_id, link, regexp_extract(link, '([^/]*)$', 1) AS file_name FROM resolved"""

# The declared checks, written out per table: not-null columns and unique keys,
# plus the subgroup-to-group relationship below.
_CHECKS = [
    ("countries", "country_list", ["country_id", "alpha2", "alpha3"], [["country_id"]]),
    ("country_aliases", "country_spellings", ["id_cnt", "country_id"], [["id_cnt"]]),
    ("fx_monthly", FX_MONTHLY_SQL,
     ["currency_code", "month_date", "period", "median_rate_to_uah"],
     [["currency_code", "month_date"]]),
    ("trade_country_monthly", TRADE_COUNTRY_MONTHLY_SQL, ["country", "year", "period", "date"],
     []),
    ("trade_product_monthly", TRADE_PRODUCT_MONTHLY_SQL,
     ["group_label", "product_name", "product_id", "year", "period", "date"], []),
    ("product_groups", PRODUCT_GROUPS_SQL, ["group_name", "year", "id_group"], [["id_group"]]),
    ("product_subgroups", PRODUCT_SUBGROUPS_SQL,
     ["subgroup", "subgroup_eng", "product_id", "id_group"], [["product_id", "year"]]),
    ("trade_summary", TRADE_SUMMARY_SQL,
     ["country", "year", "period", "date", "name_en", "country_id", "median_rate_to_uah"], []),
    ("trade_product_location", TRADE_PRODUCT_LOCATION_SQL,
     ["group_label", "product_name", "product_id", "group_name", "year", "period", "date",
      "name_en", "country_id"], []),
]


def _model_checks_sql() -> str:
    source = {t: (src if " " not in src else f"({src})") for t, src, _, _ in _CHECKS}
    parts = []
    for table, _, not_null, uniques in _CHECKS:
        body = source[table]
        counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in not_null)
        stacked = " UNION ALL ".join(
            f"SELECT '{table}' AS table_name, 'not_null' AS \"check\", '{c}' AS columns, "
            f"{c} AS failures FROM n" for c in not_null)
        parts.append(f"(WITH n AS (SELECT {counts} FROM {body} t) {stacked})")
        for cols in uniques:
            keys = ", ".join(cols)
            present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(f"SELECT '{table}', 'unique', '{','.join(cols)}', count(*) FROM "
                         f"(SELECT {keys} FROM {body} t WHERE {present} GROUP BY {keys} "
                         f"HAVING count(*) > 1) u")
    parts.append("SELECT 'product_subgroups', 'relationship', 'id_group', count(*) FROM "
                 f"{source['product_subgroups']} c WHERE c.id_group IS NOT NULL AND c.id_group "
                 f"NOT IN (SELECT id_group FROM {source['product_groups']} p "
                 "WHERE id_group IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


MODEL_CHECKS_SUMMARY_SQL = _model_checks_sql()

# name -> SQL for every query stated here.
SQL_STATEMENTS = {
    "trade_raw_load": TRADE_RAW_SQL,
    "sheet_file_quarantine": SHEET_FILE_QUARANTINE_SQL,
    "trade_value_rejects": TRADE_VALUE_REJECTS_SQL,
    "trade_country_monthly_build": TRADE_COUNTRY_MONTHLY_SQL,
    "trade_product_monthly_build": TRADE_PRODUCT_MONTHLY_SQL,
    "fx_daily_load": FX_DAILY_SQL,
    "fx_monthly_build": FX_MONTHLY_SQL,
    "trade_summary_build": TRADE_SUMMARY_SQL,
    "product_dict_raw_load": PRODUCT_DICT_RAW_SQL,
    "product_groups_build": PRODUCT_GROUPS_SQL,
    "product_subgroups_build": PRODUCT_SUBGROUPS_SQL,
    "trade_product_location_build": TRADE_PRODUCT_LOCATION_SQL,
    "trade_balance_monthly": TRADE_BALANCE_MONTHLY_SQL,
    "trade_in_uah": TRADE_IN_UAH_SQL,
    "top_export_partners": TOP_EXPORT_PARTNERS_SQL,
    "yoy_trade_growth": YOY_TRADE_GROWTH_SQL,
    "trade_concentration": TRADE_CONCENTRATION_SQL,
    "country_resolution_coverage": COUNTRY_RESOLUTION_COVERAGE_SQL,
    "country_annual_totals": COUNTRY_ANNUAL_TOTALS_SQL,
    "product_share_of_country": PRODUCT_SHARE_OF_COUNTRY_SQL,
    "group_trade_monthly": GROUP_TRADE_MONTHLY_SQL,
    "negative_month_values": NEGATIVE_MONTH_VALUES_SQL,
    "product_label_map": PRODUCT_LABEL_MAP_SQL,
    "fx_monthly_key_check": FX_MONTHLY_KEY_CHECK_SQL,
    "currency_rename_report": CURRENCY_RENAME_REPORT_SQL,
    "feed_gap_days": FEED_GAP_DAYS_SQL,
    "fx_daily_calendar": FX_DAILY_CALENDAR_SQL,
    "dict_file_quarantine": DICT_FILE_QUARANTINE_SQL,
    "inflation_monthly_load": INFLATION_MONTHLY_SQL,
    "inflation_annual_reconciliation": INFLATION_ANNUAL_RECONCILIATION_SQL,
    "inflation_revisions": INFLATION_REVISIONS_SQL,
    "policy_rate_daily_load": POLICY_RATE_DAILY_SQL,
    "policy_rate_changes": POLICY_RATE_CHANGES_SQL,
    "macro_panel": MACRO_PANEL_SQL,
    "indicator_correlations": INDICATOR_CORRELATIONS_SQL,
    "real_policy_rate": REAL_POLICY_RATE_SQL,
    "real_trade_values": REAL_TRADE_VALUES_SQL,
    "policy_rate_monthly_average": POLICY_RATE_MONTHLY_AVERAGE_SQL,
    "trade_partner_rank_changes": TRADE_PARTNER_RANK_CHANGES_SQL,
}
