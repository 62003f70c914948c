"""Trade analytics over the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotrade.functions.dates import folder_name, period_from_filename
from macrotrade.functions.text import normalize_label, product_code, strip_unicode
from macrotrade.operators.relational import (
    MART_EXCLUDED_LABELS, MISC_SECTION, exclude_labels, join_dimension, resolve_alias,
)
from macrotrade.operators.sheets import FILE, LANDED, TOTAL_MARKER, split_hierarchy
from macrotrade.operators.timeseries import decumulate
from macrotrade.plans import bronze, gold, silver
from macrotrade.sources.tables import landed


# ------------------------------------------------------------------ per country and month

def trade_balance_from_summary(summary: DataFrame) -> DataFrame:
    """Exports, imports and balance per canonical country and month, across series.

    Rows without a resolved country form one group per month. Partial
    aggregation runs before the shuffle, so a dominant partner costs no more
    than any other key.
    """
    # Series first, then country-month: the distinct series count becomes a plain
    # count of the first level's rows, with no row expansion for a distinct aggregate.
    per_series = summary.groupBy("country_id", "date", "series").agg(
        F.sum("export_value_month").alias("e"), F.sum("import_value_month").alias("i"))
    out = per_series.groupBy("country_id", "date").agg(
        F.sum("e").alias("export_value"), F.sum("i").alias("import_value"),
        F.count("series").alias("series_count"))
    return out.select("country_id", "date", "export_value", "import_value",
                      (F.col("export_value") - F.col("import_value")).alias("balance"),
                      "series_count")


def trade_balance_monthly(spark: SparkSession, root: str) -> DataFrame:
    return trade_balance_from_summary(gold.country_trade_build(spark, root))


def trade_in_uah_from_summary(summary: DataFrame) -> DataFrame:
    """Country-month trade in hryvnia: thousand USD x 1000 x the month's USD median."""
    rate = F.col("median_rate_to_uah")
    return summary.select(
        "series", "country", "country_id", "date", "export_value_month", "import_value_month",
        "median_rate_to_uah",
        (F.col("export_value_month") * 1000 * rate).alias("export_uah"),
        (F.col("import_value_month") * 1000 * rate).alias("import_uah"))


def trade_in_uah(spark: SparkSession, root: str) -> DataFrame:
    return trade_in_uah_from_summary(gold.trade_summary_build_unsorted(spark, root))


def top_export_partners_from(summary: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest export partners per year (ties by country id).

    The window is partitioned by year over one row per country and year, so
    each window partition holds at most the number of countries.
    """
    per = (summary.filter(F.col("country_id").isNotNull())
           .groupBy("year", "country_id").agg(F.sum("export_value_month").alias("export_value"))
           .filter(F.col("export_value").isNotNull()))
    w = Window.partitionBy("year").orderBy(F.col("export_value").desc(), F.col("country_id"))
    top = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    top = join_dimension(top, countries.select("country_id", "name_en"), "country_id", "left")
    return top.select("year", F.col("rank").cast("int"), "country_id", "name_en", "export_value")


def top_export_partners(spark: SparkSession, root: str) -> DataFrame:
    return top_export_partners_from(gold.country_trade_build(spark, root),
                                    landed(spark, root, "country_list"))


def partner_rank_changes_from(summary: DataFrame, countries: DataFrame) -> DataFrame:
    """Every partner's export rank per year and its move against the previous year.

    Ranks follow ``top_export_partners`` (export value descending, ties by
    country id). ``rank_change`` is previous rank minus rank, so a positive
    value is a move up; null for a partner absent the year before.
    """
    per = (summary.filter(F.col("country_id").isNotNull())
           .groupBy("year", "country_id").agg(F.sum("export_value_month").alias("export_value"))
           .filter(F.col("export_value").isNotNull()))
    w = Window.partitionBy("year").orderBy(F.col("export_value").desc(), F.col("country_id"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    before = Window.partitionBy("country_id").orderBy("year").rangeBetween(-1, -1)
    out = ranked.withColumns({"prev_rank": F.first("rank").over(before), "prev_export": F.first("export_value").over(before)})
    out = join_dimension(out, countries.select("country_id", "name_en"), "country_id", "left")
    return out.select("year", "country_id", "name_en", "rank", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
                      "export_value", "prev_export")


def trade_partner_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return partner_rank_changes_from(gold.country_trade_build(spark, root),
                                     landed(spark, root, "country_list"))


def yoy_from_balance(balance: DataFrame) -> DataFrame:
    """Year-over-year growth of each country's monthly exports and imports."""
    cur = balance.filter(F.col("country_id").isNotNull())
    before = Window.partitionBy("country_id").orderBy(F.year("date") * 12 + F.month("date")).rangeBetween(-12, -12)
    j = cur.withColumns({f"prev_{v}": F.when(F.col("date").isNotNull(), F.first(f"{v}_value").over(before))
                         for v in ("export", "import")})

    def growth(v: str, p: str) -> F.Column:
        return F.when(F.col(p) != 0, F.col(v) / F.col(p) - 1)

    return j.select("country_id", "date", "export_value", "prev_export",
                    growth("export_value", "prev_export").alias("export_growth"),
                    "import_value", "prev_import",
                    growth("import_value", "prev_import").alias("import_growth"))


def yoy_trade_growth(spark: SparkSession, root: str) -> DataFrame:
    return yoy_from_balance(trade_balance_monthly(spark, root))


def concentration_from_balance(balance: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of exports across partner countries, per month.

    One aggregation: with ``T = sum(v)``, ``HHI = 10000 * sum(v^2) / T^2`` and
    the top share is ``max(v) / T``.
    """
    rows = balance.filter(F.col("country_id").isNotNull() & (F.col("export_value") > 0))
    agg = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("countries"), F.sum("export_value").alias("total_export"),
        F.sum(F.col("export_value") * F.col("export_value")).alias("_sq"),
        F.max("export_value").alias("_max"))
    total = F.col("total_export")
    return agg.select("date", "countries", "total_export",
                      (F.col("_sq") / (total * total) * 10000).alias("hhi"),
                      (F.col("_max") / total).alias("top_share"))


def trade_concentration(spark: SparkSession, root: str) -> DataFrame:
    return concentration_from_balance(trade_balance_monthly(spark, root))


def coverage_from_summary(summary: DataFrame) -> DataFrame:
    """Per month, the share of trade that resolves to a canonical country."""
    resolved = F.col("country_id").isNotNull()
    agg = summary.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(resolved).alias("resolved_rows"),
        F.sum("export_value_month").alias("export_value"),
        F.sum(F.when(resolved, F.col("export_value_month"))).alias("resolved_export"))
    return agg.select("date", "rows", "resolved_rows", "export_value", "resolved_export",
                      F.when(F.col("export_value") != 0,
                             F.col("resolved_export") / F.col("export_value"))
                      .alias("resolved_share"))


def country_resolution_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage_from_summary(gold.country_trade_build(spark, root))


# ------------------------------------------------------------------ per series

def country_annual_from_monthly(country_monthly: DataFrame) -> DataFrame:
    """Annual exports and imports per series, country label and year."""
    agg = country_monthly.groupBy("series", "country", "year").agg(
        F.sum("export_value_month").alias("export_value"),
        F.sum("import_value_month").alias("import_value"),
        F.count_distinct("period").alias("months"),
        F.max("period").alias("last_period"),
        F.max(F.struct("period", "export_value_th_dol_usa_runtotal")).alias("_last"))
    return agg.select("series", "country", "year", "export_value", "import_value", "months",
                      "last_period",
                      F.col("_last.export_value_th_dol_usa_runtotal").alias("last_export_runtotal"))


def country_annual_totals(spark: SparkSession, root: str) -> DataFrame:
    return country_annual_from_monthly(silver.trade_country_monthly_build(spark, root))


def product_share_from(trade_raw: DataFrame) -> DataFrame:
    """Each product row's share of its country's monthly exports in the same series.

    Country and product rows stay side by side, so that a country's exports reach its
    products without a join. The year follows from the period.
    """
    is_country = F.col("group_label").isNull() & F.col("product_name").isNull()
    named = exclude_labels(trade_raw, "name_complex", [MISC_SECTION], keep_null=True)
    rows = named.select(
        "series", "year", "period", "row_idx", "name_complex", "product_name", "export_value_th_dol_usa",
        F.col("group_label").alias("_group"), F.coalesce("group_label", F.when(is_country, strip_unicode("name_complex")))
        .alias("group_label"))
    rows = decumulate(rows, ["series", "year", "_group", "name_complex"], ["period", "row_idx"],
                      {"export_value_th_dol_usa": "export_value_month"})
    of_country = Window.partitionBy("series", "year", "period", "group_label")
    country_value = F.when(F.col("product_name").isNull(), F.col("export_value_month"))
    shares = rows.withColumn("country_export", F.sum(country_value).over(of_country)).filter(
        F.col("_group").isNotNull() & F.col("product_name").isNotNull())
    return shares.select("series", "group_label", normalize_label("product_name").alias("product_name"),
                         product_code("product_name").alias("product_id"), "period",
                         "export_value_month", "country_export",
                         F.when(F.col("country_export") != 0,
                                F.col("export_value_month") / F.col("country_export")).alias("share"))


def product_share_of_country(spark: SparkSession, root: str) -> DataFrame:
    return product_share_from(bronze.trade_raw_load(spark, root))


def group_trade_from_location(location: DataFrame) -> DataFrame:
    """Monthly exports and imports per product group (null group is its own group)."""
    return location.groupBy("group_name", "date").agg(
        F.sum("export_value_month").alias("export_value"),
        F.sum("import_value_month").alias("import_value"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("rows"))


def group_trade_monthly(spark: SparkSession, root: str) -> DataFrame:
    return group_trade_from_location(gold.trade_product_location_build(spark, root))


def negative_values_from(country_monthly: DataFrame, product_monthly: DataFrame) -> DataFrame:
    """Monthly values below zero: downward revisions of year-to-date totals."""
    neg = (F.col("export_value_month") < 0) | (F.col("import_value_month") < 0)
    c = country_monthly.filter(neg).select(
        F.lit("country").alias("level"), "series", F.col("country").alias("label"),
        F.lit(None).cast("string").alias("product_name"), "period",
        "export_value_month", "import_value_month")
    p = product_monthly.filter(neg).select(
        F.lit("product").alias("level"), "series", F.col("group_label").alias("label"),
        "product_name", "period", "export_value_month", "import_value_month")
    return c.unionByName(p)


def negative_month_values(spark: SparkSession, root: str) -> DataFrame:
    raw = bronze.trade_raw_load(spark, root)
    return negative_values_from(silver.trade_country_monthly_from_raw(raw),
                                silver.trade_product_monthly_from_raw(raw))


def product_label_map_from_raw(trade_raw: DataFrame) -> DataFrame:
    """Every raw product label with its normalised label, code, frequency and variants."""
    labels = (trade_raw.filter(F.col("product_name").isNotNull())
              .groupBy(F.col("product_name").alias("raw_label"))
              .agg(F.count(F.lit(1)).alias("rows")))
    labels = labels.select("raw_label", normalize_label("raw_label").alias("normalized"),
                           product_code("raw_label").alias("product_id"), "rows")
    variants = labels.groupBy("normalized").agg(F.count(F.lit(1)).alias("variants"))
    return labels.join(variants, "normalized", "left").select(
        "raw_label", "normalized", "product_id", "rows", "variants")


def product_label_map(spark: SparkSession, root: str) -> DataFrame:
    return product_label_map_from_raw(bronze.trade_raw_load(spark, root))


def approx_distinct_from_product_monthly(product_monthly: DataFrame,
                                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised labels per series and year.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps
    the estimate well within a few percent while each partial aggregate stays
    a fixed-size sketch regardless of data volume.
    """
    return product_monthly.groupBy("series", "year").agg(
        F.approx_count_distinct("product_name", rsd).cast("double").alias("distinct_products"),
        F.count(F.lit(1)).alias("rows"))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_from_product_monthly(silver.trade_product_monthly_build(spark, root))


# ------------------------------------------------------------------ partners and products

def partner_mix_from(product_monthly: DataFrame, subgroups: DataFrame, groups: DataFrame,
                     spellings: DataFrame, countries: DataFrame) -> DataFrame:
    """Each product group's share of a partner country's yearly exports.

    Trade is summed per label, product and year before it meets the dictionary, so a
    subgroup spelled twice does not count its trade twice within a group. Products
    without a group form one group.
    """
    facts = exclude_labels(product_monthly, "group_label", MART_EXCLUDED_LABELS)
    yearly = facts.groupBy("group_label", "product_id", "year").agg(
        F.sum("export_value_month").alias("value"))
    placed = resolve_alias(gold.lookup_group(gold.lookup_subgroup(yearly, subgroups), groups),
                           "group_label", spellings, countries)
    once = placed.filter(F.col("country_id").isNotNull()).select(
        "group_label", "product_id", "year", "country_id", "name_en", "group_name", "value").distinct()
    mix = once.groupBy("country_id", "name_en", "year", "group_name").agg(
        F.sum("value").alias("export_value"))
    total = F.sum("export_value").over(Window.partitionBy("country_id", "year"))
    mix = mix.withColumn("total", total).withColumn(
        "share", F.when(F.col("total") != 0, F.col("export_value") / F.col("total")))
    before = Window.partitionBy("country_id", "group_name").orderBy("year")
    return mix.select("country_id", "name_en", "year", "group_name", "export_value", "share", F.when(
        F.lag("year").over(before) == F.col("year") - 1, F.lag("share").over(before)).alias("previous_share"))


def partner_product_mix(spark: SparkSession, root: str) -> DataFrame:
    groups, subgroups = silver.dictionary_tables(spark, root)
    return partner_mix_from(silver.trade_product_monthly_build(spark, root), subgroups, groups,
                            landed(spark, root, "country_spellings"), landed(spark, root, "country_list"))


def summary_gaps_from(summary: DataFrame) -> DataFrame:
    """Trade that the dashboard can't place or convert, per country label and month."""
    no_country, no_rate = F.col("country_id").isNull(), F.col("median_rate_to_uah").isNull()
    return summary.filter(no_country | no_rate).groupBy("country", "date").agg(
        F.count_if(no_country).alias("without_country"), F.count_if(no_rate).alias("without_rate"),
        F.sum("export_value_month").alias("export_value"), F.sum("import_value_month").alias("import_value"))


def trade_summary_gaps(spark: SparkSession, root: str) -> DataFrame:
    return summary_gaps_from(gold.trade_summary_build_unsorted(spark, root))


def trade_vintages_from(sheet_rows: DataFrame) -> DataFrame:
    """Monthly trade totals as known at the end of each month in which workbooks landed.

    By then each workbook counts with its latest landing, even a rejected one. A report
    series' year is worked out anew only for the months that brought one of its workbooks;
    its totals, one row per month of trade, then hold until the next of these.
    """
    landings = (sheet_rows.groupBy(FILE, F.trunc(LANDED, "month").alias("since"))
                .agg(F.max(LANDED).alias(LANDED))
                .withColumn("until", F.lead("since").over(Window.partitionBy(FILE).orderBy("since")))
                .withColumns({"_series": folder_name(FILE),
                              "_year": F.substring(period_from_filename(FILE), 1, 4)}))
    changes = landings.select("_series", "_year", F.col("since").alias("known")).distinct()
    in_force = landings.join(changes, ["_series", "_year"]).filter(
        (F.col("known") >= F.col("since")) & (F.col("until").isNull() | (F.col("known") < F.col("until"))))

    kept = bronze.kept_from_verdicts(bronze.trade_sheet_verdicts(sheet_rows, landing=None))
    countries, _ = split_hierarchy(bronze.trade_raw_from_kept(kept, extra=[LANDED]))
    states = countries.join(in_force.select(FILE, LANDED, "known"), [FILE, LANDED])
    monthly = silver.trade_country_monthly_from_raw(states, by=["known"])
    label = F.coalesce(strip_unicode("country"), F.lit(""))
    totals = (monthly.filter(label != TOTAL_MARKER.strip()).groupBy("series", "year", "known", "date")
              .agg(F.sum("export_value_month").alias("exports"), F.sum("import_value_month").alias("imports")))

    spans = changes.select(
        F.col("_series").alias("series"), F.col("_year").try_cast("int").alias("year"), "known",
        F.lead("known").over(Window.partitionBy("_series", "_year").orderBy("known")).alias("next"))
    vintages = landings.select(F.col("since").alias("vintage")).distinct()
    held = totals.join(spans, ["series", "year", "known"]).join(
        F.broadcast(vintages),  # calendar months
        (F.col("vintage") >= F.col("known")) & (F.col("next").isNull() | (F.col("vintage") < F.col("next"))))
    return held.groupBy("vintage", "date").agg(
        F.sum("exports").alias("export_value"), F.sum("imports").alias("import_value"),
        F.count(F.lit(1)).alias("series_count"))


def trade_vintages(spark: SparkSession, root: str) -> DataFrame:
    return trade_vintages_from(landed(spark, root, "trade_sheet_rows"))
