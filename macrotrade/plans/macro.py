"""Macro indicators: rate calendars, price-index and policy-rate analyses, the monthly panel."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotrade.functions.dates import ANNUAL_COLUMN_UA, date_spine, month_from_name, month_spine
from macrotrade.operators.sheets import ROW
from macrotrade.operators.timeseries import asof_join
from macrotrade.plans import bronze, gold, silver, trade_reports
from macrotrade.sources.html import extract_html_table
from macrotrade.sources.tables import landed

PANEL_START, PANEL_END = dt.date(2023, 1, 1), dt.date(2025, 12, 1)
CALENDAR_START, CALENDAR_END = dt.date(2023, 1, 1), dt.date(2025, 12, 31)
PANEL_INDICATORS = ["export_value", "import_value", "usd_median", "eur_median", "inflation",
                    "policy_rate_pct"]


# ------------------------------------------------------------------ exchange rates

def fx_daily_calendar_from(fx_daily: DataFrame, end: dt.date = CALENDAR_END) -> DataFrame:
    """Each currency's latest official rate carried onto every day up to ``end``.

    Days run from the currency's first load date. ``rate_date`` is the latest
    load date on or before the day; when several rows share it the greatest
    non-null rate wins, and a matched null stays null.
    """
    spark = fx_daily.sparkSession
    per_day = (fx_daily.groupBy("currency_code", "date")
               .agg(F.max("rate").alias("rate")))
    days = (per_day.groupBy("currency_code").agg(F.min("date").alias("_first"))
            .select("currency_code",
                    F.explode(F.sequence("_first", F.lit(end).cast("date"))).alias("date")))
    right = per_day.select("currency_code", F.col("date").alias("rate_date"), "rate")
    out = asof_join(days, right, on="date", by=["currency_code"], right_on="rate_date")
    return out.select("currency_code", "date", "rate_date", "rate")


def fx_daily_calendar(spark: SparkSession, root: str) -> DataFrame:
    return fx_daily_calendar_from(bronze.fx_daily_load(spark, root))


def feed_gap_days_from(fx_daily: DataFrame, feed: DataFrame, start=CALENDAR_START,
                       end=CALENDAR_END, currency: str = "USD") -> DataFrame:
    """Days without a usable rate for ``currency``, with how many payloads landed that day."""
    spark = fx_daily.sparkSession
    have = (fx_daily.filter((F.col("currency_code") == currency) & F.col("rate").isNotNull())
            .select("date").distinct())
    gaps = date_spine(spark, start, end).join(have, "date", "left_anti")
    counts = feed.groupBy(F.col("load_date").alias("date")).agg(F.count(F.lit(1)).alias("payloads"))
    return (gaps.join(counts, "date", "left")
            .select("date", F.coalesce("payloads", F.lit(0)).cast("bigint").alias("payloads")))


def feed_gap_days(spark: SparkSession, root: str) -> DataFrame:
    feed = landed(spark, root, "rate_feed")
    return feed_gap_days_from(bronze.fx_daily_from_feed(feed), feed)


def currency_renames_from(fx_daily: DataFrame) -> DataFrame:
    """Currencies with more than one name, and the span of each name."""
    named = fx_daily.filter(F.col("currency_name").isNotNull())
    spans = named.groupBy("currency_code", "currency_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"))
    names = Window.partitionBy("currency_code")
    return (spans.withColumn("_names", F.count(F.lit(1)).over(names))
            .filter(F.col("_names") > 1).drop("_names"))


def currency_rename_report(spark: SparkSession, root: str) -> DataFrame:
    return currency_renames_from(bronze.fx_daily_load(spark, root))


def fx_monthly_key_check_from(fx_monthly: DataFrame) -> DataFrame:
    """Currency-months with more than one monthly row, and the names involved."""
    return (fx_monthly.groupBy("currency_code", "month_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("currency_name")).alias("names"))
            .filter(F.col("rows") > 1))


def fx_monthly_key_check(spark: SparkSession, root: str) -> DataFrame:
    return fx_monthly_key_check_from(silver.fx_monthly_build(spark, root))


def approx_fx_monthly_median_from(fx_daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate monthly median per currency code (names ignored).

    ``percentile_approx`` keeps a fixed-size quantile sketch per group, so a
    long history costs bounded memory; with ``accuracy`` 10,000 the returned
    value's rank is within n/10,000 of the middle.
    """
    rates = fx_daily.filter(F.col("rate").isNotNull())
    return (rates.groupBy("currency_code", F.trunc("date", "month").alias("month_date"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("rate", 0.5, accuracy).alias("approx_median")))


def approx_fx_monthly_median(spark: SparkSession, root: str) -> DataFrame:
    return approx_fx_monthly_median_from(bronze.fx_daily_load(spark, root))


# ------------------------------------------------------------------ policy rate

def policy_rate_changes_from_pages(pages: DataFrame) -> DataFrame:
    """The latest page's rate changes as intervals ``[start_date, end_date]``.

    ``end_date`` is the day before the next greater start date, null for the
    latest change; rows sharing a start share the end.
    """
    changes = bronze.policy_rate_changes_from_table(
        extract_html_table(bronze.latest_page(pages, "/policy-rate/")), valid_only=True)
    changes = changes.filter(F.col("start").isNotNull() & F.col("rate_pct").isNotNull())
    starts = changes.select("page_id", "start").distinct()
    nxt = Window.partitionBy("page_id").orderBy("start")
    bounds = starts.withColumn("end_date", F.date_sub(F.lead("start").over(nxt), 1))
    return (changes.join(bounds, ["page_id", "start"], "left")
            .select(F.col("start").alias("start_date"), "end_date", "rate_pct", "change_pct"))


def policy_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    return policy_rate_changes_from_pages(landed(spark, root, "table_pages"))


def month_end_policy_rate(pages: DataFrame, start=PANEL_START, end=PANEL_END) -> DataFrame:
    """``(month_date, policy_rate_pct)``: the rate in force on each month's last day.

    Uses every change of the latest page with a usable date and rate; null
    before the first change.
    """
    spark = pages.sparkSession
    changes = bronze.policy_rate_changes_from_table(
        extract_html_table(bronze.latest_page(pages, "/policy-rate/")))
    changes = changes.filter(F.col("start").isNotNull() & F.col("rate_pct").isNotNull())
    months = month_spine(spark, start, end).withColumn("_day", F.last_day("month_date"))
    rated = asof_join(months, changes.select("start", ROW, "rate_pct"), on="_day",
                      right_on="start", tiebreak=[ROW], bucket="year")
    return rated.select("month_date", F.col("rate_pct").alias("policy_rate_pct"))


def policy_rate_monthly_average_from(pages: DataFrame, start=CALENDAR_START,
                                     end=CALENDAR_END) -> DataFrame:
    """Day-weighted average policy rate per month, with the days it covers.

    Every day of the calendar takes the change in force on it (all usable
    changes of the latest page, ties to the row listed last); days before the
    first change are left out, so ``days`` shows how much of the month is covered.
    """
    spark = pages.sparkSession
    changes = bronze.policy_rate_changes_from_table(
        extract_html_table(bronze.latest_page(pages, "/policy-rate/")))
    changes = changes.filter(F.col("start").isNotNull() & F.col("rate_pct").isNotNull())
    days = asof_join(date_spine(spark, start, end), changes.select("start", ROW, "rate_pct"),
                     on="date", right_on="start", tiebreak=[ROW], how="inner")
    return (days.groupBy(F.trunc("date", "month").alias("month_date"))
            .agg(F.avg("rate_pct").alias("avg_rate_pct"), F.count(F.lit(1)).alias("days"),
                 F.min("rate_pct").alias("min_rate_pct"), F.max("rate_pct").alias("max_rate_pct")))


def policy_rate_monthly_average(spark: SparkSession, root: str) -> DataFrame:
    return policy_rate_monthly_average_from(landed(spark, root, "table_pages"))


# ------------------------------------------------------------------ price index

def inflation_annual_from_pages(pages: DataFrame) -> DataFrame:
    """Published annual index against the chained product of the monthly indices."""
    cells = bronze.inflation_cells(extract_html_table(bronze.latest_page(pages, "/inflation/")))
    annual = cells.filter((F.col("month_ua") == ANNUAL_COLUMN_UA) & F.col("inflation").isNotNull())
    monthly = cells.filter((F.col("month_ua") != ANNUAL_COLUMN_UA) & F.col("inflation").isNotNull())
    chained = monthly.groupBy("page_id", "row_idx").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        (F.product(F.col("inflation") / 100) * 100).alias("_chain"))
    j = annual.select("page_id", "row_idx", "year", F.col("inflation").alias("annual")) \
        .join(chained, ["page_id", "row_idx"], "left")
    chain = F.when(F.col("months") >= 12, F.col("_chain"))
    return j.select("year", "annual", F.coalesce("months", F.lit(0)).alias("months"),
                    chain.alias("chained"), (F.col("annual") - chain).alias("diff"))


def inflation_annual_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return inflation_annual_from_pages(landed(spark, root, "table_pages"))


def inflation_revisions_from_pages(pages: DataFrame) -> DataFrame:
    """Monthly index values that changed between successive price-index snapshots.

    Every snapshot is parsed; each is compared with the one fetched just
    before it on (year, month), months present on one side only included.
    """
    snaps = pages.filter(F.col("url").contains("/inflation/"))
    # One row per snapshot page: the ordering window runs over the page list only.
    order = Window.orderBy("fetched_at", "page_id")
    seq = (snaps.select("page_id", "fetched_at")
           .withColumn("prev_page", F.lag("page_id").over(order)))
    cells = bronze.inflation_cells(extract_html_table(snaps))
    cells = cells.filter((F.col("month_ua") != ANNUAL_COLUMN_UA) & F.col("inflation").isNotNull())
    values = cells.select("page_id", "year", month_from_name("month_ua").alias("month"),
                          "inflation")
    pairs = seq.filter(F.col("prev_page").isNotNull())
    cur = values.join(pairs.select("page_id"), "page_id", "left_semi")
    prev = (values.join(pairs.select(F.col("prev_page").alias("page_id"),
                                     F.col("page_id").alias("_next")), "page_id")
            .select(F.col("_next").alias("page_id"), "year", "month",
                    F.col("inflation").alias("previous_value")))
    both = cur.join(prev, ["page_id", "year", "month"], "full_outer")
    changed = both.filter(~F.col("inflation").eqNullSafe(F.col("previous_value")))
    return (changed.join(seq.select("page_id", "fetched_at"), "page_id", "left")
            .select("page_id", "fetched_at", "year", "month", "previous_value",
                    F.col("inflation").alias("value")))


def inflation_revisions(spark: SparkSession, root: str) -> DataFrame:
    return inflation_revisions_from_pages(landed(spark, root, "table_pages"))


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def _month_factors(inflation: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar of months with the index as a factor (``inflation / 100``), null when missing."""
    spark = inflation.sparkSession
    idx = inflation.groupBy(F.col("date").alias("month_date")).agg(
        F.max("inflation").alias("inflation"))
    return (month_spine(spark, start, end).join(idx, "month_date", "left")
            .withColumn("_factor", F.col("inflation") / 100))


def real_policy_rate_from(pages: DataFrame, start=PANEL_START, end=PANEL_END) -> DataFrame:
    """Month-end policy rate net of twelve-month inflation.

    The twelve-month rate is the chained product of the last twelve monthly
    indices; it is null if any of them is missing.
    """
    inflation = bronze.inflation_monthly_from_pages(pages)
    f = _month_factors(inflation, _add_months(start, -11), end)
    # The window runs over the month calendar (one row per month), not over facts.
    w = Window.orderBy("month_date").rowsBetween(-11, 0)
    f = f.withColumn("_n", F.count("_factor").over(w)).withColumn(
        "inflation_12m_pct", F.when(F.col("_n") == 12, (F.product("_factor").over(w) - 1) * 100))
    rate = month_end_policy_rate(pages, start, end)
    j = rate.join(f.select("month_date", "inflation_12m_pct"), "month_date", "left")
    return j.select("month_date", "policy_rate_pct", "inflation_12m_pct",
                    (F.col("policy_rate_pct") - F.col("inflation_12m_pct")).alias("real_rate_pct"))


def real_policy_rate(spark: SparkSession, root: str) -> DataFrame:
    return real_policy_rate_from(landed(spark, root, "table_pages"))


def price_level(inflation: DataFrame, start=PANEL_START, end=PANEL_END) -> DataFrame:
    """Cumulative price level relative to ``start`` (1 in the base month).

    Null from the first month whose index is missing onwards.
    """
    f = _month_factors(inflation, start, end).withColumn(
        "_factor", F.when(F.col("month_date") == F.lit(start), F.lit(1.0)).otherwise(F.col("_factor")))
    # The window runs over the month calendar (one row per month), not over facts.
    w = Window.orderBy("month_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    missing = F.count_if(F.col("_factor").isNull()).over(w)
    return f.select("month_date", F.when(missing == 0, F.product("_factor").over(w))
                    .alias("price_level"))


def real_trade_values_from(in_uah: DataFrame, inflation: DataFrame, start=PANEL_START,
                           end=PANEL_END) -> DataFrame:
    """Monthly trade in hryvnia deflated to the base month's prices."""
    spark = in_uah.sparkSession
    sums = in_uah.groupBy(F.col("date").alias("month_date")).agg(
        F.sum("export_uah").alias("export_uah"), F.sum("import_uah").alias("import_uah"))
    months = month_spine(spark, start, end)
    j = months.join(sums, "month_date", "left").join(price_level(inflation, start, end),
                                                      "month_date", "left")
    return j.select("month_date", "export_uah", "import_uah", "price_level",
                    (F.col("export_uah") / F.col("price_level")).alias("real_export"),
                    (F.col("import_uah") / F.col("price_level")).alias("real_import"))


def real_trade_values(spark: SparkSession, root: str) -> DataFrame:
    return real_trade_values_from(trade_reports.trade_in_uah(spark, root),
                                  bronze.inflation_monthly_load(spark, root))


# ------------------------------------------------------------------ monthly panel

def macro_panel_from(summary: DataFrame, fx_monthly: DataFrame, inflation: DataFrame,
                     pages: DataFrame, start=PANEL_START, end=PANEL_END) -> DataFrame:
    """Trade, exchange rates, price index and policy rate on one monthly grain."""
    spark = summary.sparkSession
    trade = summary.groupBy(F.col("date").alias("month_date")).agg(
        F.sum("export_value_month").alias("export_value"),
        F.sum("import_value_month").alias("import_value"))
    fx = (fx_monthly.filter(F.col("currency_code").isin("USD", "EUR"))
          .groupBy("month_date").pivot("currency_code", ["USD", "EUR"])
          .agg(F.avg("median_rate_to_uah"))
          .select("month_date", F.col("USD").alias("usd_median"), F.col("EUR").alias("eur_median")))
    idx = inflation.groupBy(F.col("date").alias("month_date")).agg(
        F.max("inflation").alias("inflation"))
    panel = (month_spine(spark, start, end)
             .join(trade, "month_date", "left").join(fx, "month_date", "left")
             .join(idx, "month_date", "left")
             .join(month_end_policy_rate(pages, start, end), "month_date", "left"))
    return panel.select("month_date", *PANEL_INDICATORS)


def macro_panel(spark: SparkSession, root: str) -> DataFrame:
    pages = landed(spark, root, "table_pages")
    return macro_panel_from(gold.trade_summary_build_unsorted(spark, root),
                            silver.fx_monthly_build(spark, root),
                            bronze.inflation_monthly_from_pages(pages), pages)


def indicator_correlations_from(panel: DataFrame, cols=PANEL_INDICATORS) -> DataFrame:
    """Pearson correlation of every pair of indicators over months where both are set.

    All pairs are computed in a single aggregation over the panel.
    """
    aggs = []
    for i, (a, b) in enumerate(combinations(cols, 2)):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(x, y).alias(f"c{i}"),
                 F.var_samp(x).alias(f"vx{i}"), F.var_samp(y).alias(f"vy{i}")]
    stats = panel.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(combinations(cols, 2)):
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0)
        rows.append(F.struct(F.lit(a).alias("indicator_a"), F.lit(b).alias("indicator_b"),
                             F.col(f"n{i}").cast("bigint").alias("n"),
                             F.when(ok, F.col(f"c{i}")).alias("corr")))
    return stats.select(F.inline(F.array(*rows)))


def indicator_correlations(spark: SparkSession, root: str) -> DataFrame:
    return indicator_correlations_from(macro_panel(spark, root))
