"""Silver builds: monthly rates, monthly trade, and the product dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotrade.functions.dates import format_period
from macrotrade.functions.text import normalize_label, product_code
from macrotrade.operators.loads import stage
from macrotrade.operators.relational import MISC_SECTION, assign_surrogate_ids, exclude_labels, join_dimension
from macrotrade.operators.sheets import split_hierarchy
from macrotrade.operators.timeseries import change_ratio, decumulate, monthly_median
from macrotrade.plans import bronze

RUNTOTALS = {
    "export_value_th_dol_usa": "export_value_th_dol_usa_runtotal",
    "import_value_th_dol_usa": "import_value_th_dol_usa_runtotal",
}
MONTHLY = {
    "export_value_th_dol_usa_runtotal": "export_value_month",
    "import_value_th_dol_usa_runtotal": "import_value_month",
}
FX_MONTHLY_COLUMNS = ["currency_code", "currency_name", "month_date", "mon_01date", "period",
                      "median_rate_to_uah", "median_rate_change_ratio"]


# ------------------------------------------------------------------ rates

def fx_monthly_from_daily(fx_daily: DataFrame) -> DataFrame:
    """Monthly median rate per currency code and name, and its ratio to the previous month.

    The median is exact (interpolated for an even count) over non-null rates.
    The ratio compares with the same code's latest earlier month; it is null
    for the first month, after a zero median, and after a month with several
    rows (a currency renamed within that month).
    """
    m = monthly_median(fx_daily, ["currency_code", "currency_name"], "date", "rate",
                       out_col="median_rate_to_uah")
    m = change_ratio(m, "currency_code", "month_date", "median_rate_to_uah",
                     out_col="median_rate_change_ratio")
    return m.select(
        "currency_code", "currency_name", "month_date",
        format_period("month_date", "day").alias("mon_01date"),
        format_period("month_date", "month").alias("period"),
        "median_rate_to_uah", "median_rate_change_ratio")


def fx_monthly_build(spark: SparkSession, root: str) -> DataFrame:
    return fx_monthly_from_daily(bronze.fx_daily_load(spark, root))


# ------------------------------------------------------------------ trade

def trade_country_monthly_from_raw(trade_raw: DataFrame, year: int | None = None,
                                   by: Sequence[str] = ()) -> DataFrame:
    """Per country row: year-to-date totals and the monthly values recovered from them.

    Country rows are section rows (no group, no product) other than the
    miscellaneous-goods section; a row without a label stays. The running totals are decumulated per series,
    country label (as given) and year, in period order. Columns ``by`` keep apart
    several states of the same trade rows.
    """
    if year is not None:
        trade_raw = trade_raw.filter(F.col("year") == year)
    parents, _ = split_hierarchy(trade_raw)
    parents = exclude_labels(parents, "name_complex", [MISC_SECTION], keep_null=True)
    rows = parents.select("series", F.col("name_complex").alias("country"),
                          *[F.col(s).alias(t) for s, t in RUNTOTALS.items()],
                          "year", "period", "date", "row_idx", *by)
    rows = decumulate(rows, ["series", "country", "year", *by], ["period", "row_idx"], MONTHLY)
    return rows.select("series", "country", *RUNTOTALS.values(), "year", "period", "date",
                       *MONTHLY.values(), *by)


def trade_country_monthly_build(spark: SparkSession, root: str) -> DataFrame:
    return trade_country_monthly_from_raw(bronze.trade_raw_load(spark, root))


def trade_product_monthly_from_raw(trade_raw: DataFrame, year: int | None = None,
                                   normalized_key: bool = False) -> DataFrame:
    """Per product row: running totals, monthly values, product code and normalised label.

    The monthly values are decumulated per series, country, raw product label
    and year, so a respelled label restarts its series; ``normalized_key=True``
    decumulates on the normalised label instead. The label is normalised after.
    """
    if year is not None:
        trade_raw = trade_raw.filter(F.col("year") == year)
    _, details = split_hierarchy(trade_raw)
    rows = details.select("series", "group_label", "product_name",
                          *[F.col(s).alias(t) for s, t in RUNTOTALS.items()],
                          "year", "period", "date", "row_idx")
    key = "product_name"
    if normalized_key:
        rows = rows.withColumn("_norm", normalize_label("product_name"))
        key = "_norm"
    rows = decumulate(rows, ["series", "group_label", key, "year"], ["period", "row_idx"], MONTHLY)
    return rows.select(
        "series", "group_label", normalize_label("product_name").alias("product_name"),
        product_code("product_name").alias("product_id"), *RUNTOTALS.values(),
        "year", "period", "date", *MONTHLY.values())


def trade_product_monthly_build(spark: SparkSession, root: str) -> DataFrame:
    return trade_product_monthly_from_raw(bronze.trade_raw_load(spark, root))


# ------------------------------------------------------------------ dictionaries

def _dictionary_rows(dict_raw: DataFrame) -> DataFrame:
    return dict_raw.filter(F.col("group_name").isNotNull() & F.col("name_complex_eng").isNotNull())


def product_groups_from_raw(dict_raw: DataFrame) -> DataFrame:
    """Distinct (group_name, year), numbered 1.. over all years by name then year.

    Names compare as binary text (code point order), as do the ids.
    """
    groups = _dictionary_rows(dict_raw).select("group_name", "year").distinct()
    return assign_surrogate_ids(groups, ["group_name", "year"], "id_group") \
        .select("group_name", "year", "id_group")


def product_groups_build(spark: SparkSession, root: str) -> DataFrame:
    return product_groups_from_raw(bronze.product_dict_raw_load(spark, root))


def product_subgroups_from_raw(dict_raw: DataFrame, groups: DataFrame) -> DataFrame:
    """Coded, normalised subgroups with English names, linked to their group per year.

    Respelled subgroups stay as extra rows; rows whose group is unknown drop.
    """
    rows = _dictionary_rows(dict_raw).select(
        "group_name", normalize_label("name_complex").alias("subgroup"),
        F.trim("name_complex_eng").alias("subgroup_eng"),
        product_code("name_complex").alias("product_id"), "year").distinct()
    return attach_group_id(rows, groups).select("subgroup", "subgroup_eng", "product_id",
                                                "id_group", "year")


def attach_group_id(subgroups: DataFrame, groups: DataFrame) -> DataFrame:
    """Inner join of the group id on (group_name, year); unmatched subgroups drop."""
    return join_dimension(subgroups, groups.select("group_name", "year", "id_group"),
                          ["group_name", "year"], "inner")


def dictionary_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Product groups and subgroups, written once and read back.

    Joins onto the facts then see their real, small size and broadcast them; estimated
    through the joins that make them they would look far larger.
    """
    raw = stage(bronze.product_dict_raw_load(spark, root), "product-dictionary")
    groups = stage(product_groups_from_raw(raw), "product-groups")
    return groups, stage(product_subgroups_from_raw(raw, groups), "product-subgroups")


def product_subgroups_build(spark: SparkSession, root: str) -> DataFrame:
    raw = bronze.product_dict_raw_load(spark, root)
    return product_subgroups_from_raw(raw, product_groups_from_raw(raw))
