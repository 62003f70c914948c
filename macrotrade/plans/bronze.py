"""Bronze builds: landed payloads to typed, labelled rows.

Each build has a DataFrame-level function (input frames in, output frame out)
and a ``(spark, root)`` entry that reads the landed tables under ``root``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotrade.functions.dates import (
    ANNUAL_COLUMN_UA, date_spine, extract_first_date, folder_name, month_from_name,
    month_start_from_period, period_from_filename,
)
from macrotrade.functions.text import blank_to_null, coerce_numeric, parse_decimal_comma
from macrotrade.operators.loads import bucketed
from macrotrade.operators.sheets import (
    CELLS, FILE, LANDED, ROW, TOTAL_MARKER, any_cell_contains, fill_section_header, gather_sheets,
    latest_landing, mark_detail_rows, promote_header, quarantine_bad_files, sheet_verdicts, unpivot_cells,
)
from macrotrade.operators.timeseries import asof_join
from macrotrade.sources.html import extract_html_table
from macrotrade.sources.ratefeed import flatten_rate_feed, latest_usable_payloads
from macrotrade.sources.tables import landed

TRADE_WIDTH = 7
TRADE_VALUE_COLUMNS = [
    "export_value_th_dol_usa", "export_percent_to_period_of_prev_year",
    "export_percent_of_total_volume", "import_value_th_dol_usa",
    "import_percent_to_period_of_prev_year", "import_percent_of_total_volume",
]


# The cells of a trade sheet row as text: its label, then its values.
TRADE_CELLS = ["label", *(f"{name}_cell" for name in TRADE_VALUE_COLUMNS)]
SHEET = ["series", "year", FILE, LANDED]


# ------------------------------------------------------------------ trade sheets

def trade_sheet_cells(sheet_rows: DataFrame, announced: DataFrame | None = None) -> DataFrame:
    """Sheet rows as named cells, with their workbook's series and year.

    ``announced`` says how many rows each landing has; it adds a row per landing, above
    the sheet's own, that holds this ``row_count``.
    """
    period = period_from_filename(FILE)
    place = [folder_name(FILE).alias("series"),
             F.when(period != "unknown", F.substring(period, 1, 4)).cast("int").alias("year"), FILE, LANDED]
    rows = sheet_rows.select(
        *place, ROW, *[F.get(F.col(CELLS), i).alias(name) for i, name in enumerate(TRADE_CELLS)],
        (F.size(CELLS) != TRADE_WIDTH).alias("odd_width"), any_cell_contains(CELLS, TOTAL_MARKER).alias("marked"))
    if announced is None:
        return rows
    return rows.unionByName(announced.select(*place, F.lit(-1).cast("long").alias(ROW), "row_count"), True)


def trade_sheet_verdicts(sheet_rows: DataFrame, landing: str | None = "latest") -> DataFrame:
    """The verdicts on landed sheet rows; see :func:`verdicts_from_cells`."""
    return verdicts_from_cells(trade_sheet_cells(sheet_rows), landing)


def verdicts_from_cells(rows: DataFrame, landing: str | None = "latest", gathered: bool = False) -> DataFrame:
    """Named cells with the section they are in and their workbook's reject reason.

    Of every workbook the ``latest`` or ``first`` landing, or all where that is None. The
    workbooks of a series' year are gathered once, unless they are ``gathered`` already, and
    monthly values are worked out in the same place. Only cells that a reader of the result
    uses are shuffled.

    Where cells come with announced row counts, landings that were not announced, or that
    have not arrived whole, do not count.
    """
    rows = gather_sheets(rows, gathered=gathered)
    if "row_count" in rows.columns:
        sheet = Window.partitionBy(*SHEET)
        whole = F.count_if(F.col(ROW) >= 0).over(sheet) >= F.max("row_count").over(sheet)
        rows = rows.withColumn("_whole", whole).filter(F.col("_whole") & (F.col(ROW) >= 0)).drop("_whole", "row_count")
    if landing:
        pick = {"latest": F.max, "first": F.min}[landing]
        rows = rows.withColumn("_landing", pick(LANDED).over(Window.partitionBy(*SHEET[:-1])))
        rows = rows.filter(F.col(LANDED) == F.col("_landing")).drop("_landing")
    rows = sheet_verdicts(rows.withColumn("period", period_from_filename(FILE)), file_cols=SHEET).drop("odd_width", "marked")
    below = F.when(F.col(ROW) >= F.col("_first_marker"), blank_to_null("label"))
    return fill_section_header(rows.withColumn("name_complex", below), "name_complex", "group_label", SHEET)


def trade_rows_kept(sheet_rows: DataFrame) -> DataFrame:
    """Rows of accepted workbooks from the total-row marker on, with parsed values."""
    return kept_from_verdicts(trade_sheet_verdicts(sheet_rows))


def accepted_rows(verdicts: DataFrame) -> DataFrame:
    """Rows of accepted workbooks from the marker on, with their cells as text."""
    return verdicts.filter(F.col("reject_reason").isNull() & (F.col(ROW) >= F.col("_first_marker")))


def kept_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """Accepted rows from the marker on, with parsed value cells."""
    return accepted_rows(verdicts).withColumns({name: coerce_numeric(f"{name}_cell") for name in TRADE_VALUE_COLUMNS})


def trade_raw_from_kept(rows: DataFrame, year: int | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Kept rows with a numeric export value, in the trade_raw layout and with ``extra`` columns."""
    rows = rows.filter(F.col("export_value_th_dol_usa").isNotNull())
    out = rows.select(
        "series", FILE, ROW, "name_complex", *TRADE_VALUE_COLUMNS, "period", "year",
        month_start_from_period("period").alias("date"), "group_label",
        mark_detail_rows("name_complex").alias("product_name"), *extra)
    if year is not None:
        out = out.filter(F.col("year") == year)
    return out


def trade_raw_from_rows(sheet_rows: DataFrame, year: int | None = None) -> DataFrame:
    """Landed trade workbook rows to typed, labelled trade rows.

    Per workbook: the latest landing, each sheet row once; files without a
    period, with a row of other than 7 cells, or without the total marker are
    rejected whole. Rows before the marker are cut. Detail rows (label starts
    with a digit) get the trimmed label of the section above them as
    ``group_label`` and their raw label as ``product_name``. Value cells
    become doubles when they are plain numbers. Rows without a numeric export
    value are dropped (see ``trade_value_rejects``).
    """
    return trade_raw_from_kept(trade_rows_kept(sheet_rows), year)


def trade_raw_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed trade rows of every accepted workbook (all years)."""
    return trade_raw_from_rows(landed(spark, root, "trade_sheet_rows"))


@contextmanager
def gathered_trade_raw(sheet_rows: DataFrame) -> Iterator[DataFrame]:
    """Trade rows as :func:`trade_raw_from_rows` gives them, for tables written before the block ends.

    Sheets are gathered in files that take a fraction of the room their shuffle does.
    """
    with bucketed(trade_sheet_cells(sheet_rows), ["series", "year"], "trade-cells") as cells:
        yield trade_raw_from_kept(kept_from_verdicts(verdicts_from_cells(cells, gathered=True)))


def quarantine_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """One row per rejected workbook landing with its reason and row count."""
    _, rejects = quarantine_bad_files(verdicts)
    return rejects.select(FILE, LANDED, "rows", "reason")


def sheet_file_quarantine_from_rows(sheet_rows: DataFrame) -> DataFrame:
    """Workbooks the trade load rejects whole, with the first reason that applies."""
    return quarantine_from_verdicts(trade_sheet_verdicts(sheet_rows))


def sheet_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return sheet_file_quarantine_from_rows(landed(spark, root, "trade_sheet_rows"))


def rejects_from_kept(rows: DataFrame) -> DataFrame:
    """Kept rows whose export cell is not a plain number, with the raw cells."""
    return (rows.filter(F.col("export_value_th_dol_usa").isNull())
            .select(FILE, ROW, F.col("label").alias("name_complex"),
                    F.col("export_value_th_dol_usa_cell").alias("export_cell"),
                    F.col("import_value_th_dol_usa_cell").alias("import_cell")))


def trade_value_rejects_from_rows(sheet_rows: DataFrame) -> DataFrame:
    """Kept trade rows whose export cell is not a plain number, with the raw cells."""
    return rejects_from_kept(trade_rows_kept(sheet_rows))


def trade_value_rejects(spark: SparkSession, root: str) -> DataFrame:
    return trade_value_rejects_from_rows(landed(spark, root, "trade_sheet_rows"))


# ------------------------------------------------------------------ rate feed

def fx_daily_from_feed(feed: DataFrame) -> DataFrame:
    """One row per currency and load date from the day's latest usable payload."""
    return flatten_rate_feed(latest_usable_payloads(feed))


def fx_daily_load(spark: SparkSession, root: str) -> DataFrame:
    return fx_daily_from_feed(landed(spark, root, "rate_feed"))


# ------------------------------------------------------------------ statistics pages

def latest_page(pages: DataFrame, url_part: str) -> DataFrame:
    """The page whose url contains ``url_part`` with the greatest ``fetched_at``."""
    hits = pages.filter(F.col("url").contains(url_part))
    newest = hits.agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    return hits.join(newest, "page_id", "left_semi")


def inflation_cells(table_rows: DataFrame) -> DataFrame:
    """Price-index grid rows ``(page_id, row_idx, cells)`` to one row per year and month cell.

    Keeps the raw text as ``value_text`` and the parsed number as ``inflation``.
    """
    rows = promote_header(table_rows).withColumn("year_text", F.get(F.col(CELLS), 0))
    long = unpivot_cells(rows, keep=["page_id", "row_idx", "year_text"],
                         name_col="month_ua", value_col="value_text")
    return long.select(
        "page_id", "row_idx", F.col("year_text").try_cast("int").alias("year"), "month_ua",
        "value_text", parse_decimal_comma("value_text").alias("inflation"))


def inflation_from_table(table_rows: DataFrame, year: int | None = None) -> DataFrame:
    """Monthly price index, one row per parsed month cell of the grid.

    The annual-total column is dropped; empty or junk cells give no row.
    """
    cells = inflation_cells(table_rows).filter(F.col("month_ua") != ANNUAL_COLUMN_UA)
    cells = cells.filter(F.col("inflation").isNotNull())
    if year is not None:
        cells = cells.filter(F.col("year") == year)
    month = month_from_name("month_ua")
    date = F.make_date(F.col("year"), month, F.lit(1))
    return cells.select("year", "month_ua", "inflation", month.alias("month"),
                        date.alias("date"), F.date_format(date, "dd.MM.yyyy").alias("date_s"))


def inflation_monthly_from_pages(pages: DataFrame, year: int | None = None) -> DataFrame:
    return inflation_from_table(extract_html_table(latest_page(pages, "/inflation/")), year)


def inflation_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index from the latest price-index page, all years."""
    return inflation_monthly_from_pages(landed(spark, root, "table_pages"))


def inflation_rejects_from_pages(pages: DataFrame) -> DataFrame:
    """Month cells of the latest price-index page that do not parse (reported)."""
    cells = inflation_cells(extract_html_table(latest_page(pages, "/inflation/")))
    return cells.filter((F.col("month_ua") != ANNUAL_COLUMN_UA) & F.col("inflation").isNull())


def policy_rate_changes_from_table(table_rows: DataFrame, valid_only: bool = False) -> DataFrame:
    """Rate-change rows after the header: ``row_idx, start, rate_pct, change_pct``.

    ``start`` is the first dd.mm.yyyy date of the period text (with
    ``valid_only`` the first real calendar date). Rates use a decimal comma.
    """
    body = table_rows.filter(F.col(ROW) > 0)
    return body.select(
        "page_id", ROW,
        extract_first_date(F.get(F.col(CELLS), 0), valid_only).alias("start"),
        parse_decimal_comma(F.get(F.col(CELLS), 1)).alias("rate_pct"),
        parse_decimal_comma(F.get(F.col(CELLS), 2)).alias("change_pct"))


def policy_rate_daily_from_pages(pages: DataFrame, start: dt.date | str = "2025-01-01",
                                 end: dt.date | str = "2025-12-31",
                                 since_year: int | None = 2024) -> DataFrame:
    """The policy rate in force on each calendar day from ``start`` to ``end``.

    Changes without a usable start date or rate are dropped; ``since_year``
    keeps changes starting that year or later. Each day takes the change
    with the latest start on or before it (ties: the row listed last). Days
    before any kept change give no row; future days are included.
    """
    spark = pages.sparkSession
    changes = policy_rate_changes_from_table(
        extract_html_table(latest_page(pages, "/policy-rate/")))
    changes = changes.filter(F.col("start").isNotNull() & F.col("rate_pct").isNotNull())
    if since_year is not None:
        changes = changes.filter(F.year("start") >= since_year)
    days = date_spine(spark, start, end, "date")
    rated = asof_join(days, changes.select("start", ROW, "rate_pct"), on="date", right_on="start",
                      tiebreak=[ROW], how="inner")
    return rated.select("date", "rate_pct")


def policy_rate_daily_load(spark: SparkSession, root: str) -> DataFrame:
    return policy_rate_daily_from_pages(landed(spark, root, "table_pages"))


def policy_rate_rejects_from_pages(pages: DataFrame) -> DataFrame:
    """Rate-change rows without a usable date or rate (reported, not loaded)."""
    changes = policy_rate_changes_from_table(
        extract_html_table(latest_page(pages, "/policy-rate/")))
    return changes.filter(F.col("start").isNull() | F.col("rate_pct").isNull())


# ------------------------------------------------------------------ product dictionary

DICT_WIDTH = 8


def product_dict_raw_from_rows(dict_rows: DataFrame, year: int | None = None) -> DataFrame:
    """Dictionary workbook rows labelled with their product group.

    Per file: the latest landing; row 0 is the header. A non-null label whose
    trimmed text starts with a non-digit opens a group (and gets no group);
    other labelled rows get the trimmed label of the latest group above them in
    the same file. Files never leak groups into each other.
    """
    rows = dict_rows
    if year is not None:
        rows = rows.filter(F.col("year") == year)
    rows = latest_landing(rows.select(FILE, LANDED, ROW, CELLS, "year"))
    rows = rows.filter(F.col(ROW) != 0)
    rows = rows.withColumn("name_complex", blank_to_null(F.get(F.col(CELLS), 0)))
    rows = fill_section_header(rows, "name_complex", "group_name")
    return rows.select(FILE, ROW, "name_complex",
                       F.get(F.col(CELLS), 7).alias("name_complex_eng"), "year", "group_name")


def product_dict_raw_load(spark: SparkSession, root: str) -> DataFrame:
    return product_dict_raw_from_rows(landed(spark, root, "dict_sheet_rows"))


def dict_file_quarantine_from_rows(dict_rows: DataFrame) -> DataFrame:
    """Dictionary workbooks that cannot yield subgroups, with the first reason that applies."""
    rows = latest_landing(dict_rows.select(FILE, LANDED, ROW, CELLS, "year"))
    body = F.col(ROW) != 0
    label = blank_to_null(F.get(F.col(CELLS), 0))
    eng = F.get(F.col(CELLS), 7)
    opens_group = label.isNotNull() & ~label.rlike(r"(?U)^\s*\d")
    agg = rows.groupBy(FILE, LANDED).agg(
        F.max("year").alias("year"),
        F.count_if(body).alias("rows"),
        F.count_if(body & (F.size(CELLS) >= DICT_WIDTH)).alias("_wide"),
        F.count_if(body & eng.isNotNull() & ~eng.rlike(r"(?U)^\s*$")).alias("_eng"),
        F.count_if(body & opens_group).alias("_groups"))
    reason = (F.when(F.col("rows") == 0, "no_rows").when(F.col("_wide") == 0, "narrow")
              .when(F.col("_eng") == 0, "no_english").when(F.col("_groups") == 0, "no_group"))
    return (agg.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(FILE, "year", F.col("rows").cast("bigint").alias("rows"), "reason"))


def dict_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return dict_file_quarantine_from_rows(landed(spark, root, "dict_sheet_rows"))
