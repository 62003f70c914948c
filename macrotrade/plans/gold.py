"""Gold builds: the country-month summary and the product-country-month star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotrade.operators.relational import (
    MART_EXCLUDED_LABELS, exclude_labels, join_dimension, resolve_alias, select_series, sort_rows,
)
from macrotrade.plans import bronze, silver
from macrotrade.sources.tables import landed

TRADE_SUMMARY_COLUMNS = [
    "series", "country", "year", "period", "date", "export_value_month", "import_value_month",
    "name_en", "country_id", "median_rate_to_uah", "median_rate_change_ratio",
]
TRADE_PRODUCT_LOCATION_COLUMNS = [
    "series", "group_label", "product_name", "subgroup_eng", "product_id", "group_name",
    "id_group", "export_value_th_dol_usa_runtotal", "import_value_th_dol_usa_runtotal", "year",
    "period", "date", "export_value_month", "import_value_month", "name_en", "country_id",
]


def attach_monthly_rate(facts: DataFrame, fx_monthly: DataFrame, currency: str = "USD",
                        date_col: str = "date") -> DataFrame:
    """Left join of one currency's monthly median and ratio on the first of the month.

    The currency is selected before the join, so months without a rate keep
    their rows with nulls. Amounts are not converted.
    """
    rate = (select_series(fx_monthly, "currency_code", currency)
            .select(F.col("month_date").alias(date_col), "median_rate_to_uah",
                    "median_rate_change_ratio"))
    return join_dimension(facts, rate, date_col, "left")


def lookup_subgroup(facts: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Left join of subgroup English name and group id on (product_id, year); codes with
    several subgroups fan out."""
    sub = subgroups.select("product_id", "year", "subgroup_eng", "id_group")
    return join_dimension(facts, sub, ["product_id", "year"], "left")


def lookup_group(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Left join of the group name on (id_group, year); null when the subgroup missed."""
    return join_dimension(facts, groups.select("id_group", "year", "group_name"),
                          ["id_group", "year"], "left")


def resolved_country_trade(country_monthly: DataFrame, spellings: DataFrame,
                           countries: DataFrame) -> DataFrame:
    """Country-month trade with the canonical country, before any rate is attached.

    The total row and two unmapped labels are left out (compared trimmed); rows without
    a label stay, without a country.
    """
    facts = exclude_labels(country_monthly, "country", MART_EXCLUDED_LABELS, keep_null=True)
    return resolve_alias(facts, "country", spellings, countries)


def country_trade_build(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the trade summary without its rates, for reports that need none.

    As in the summary, a row counts once for each name the dollar had in its month.
    """
    trade = resolved_country_trade(
        silver.trade_country_monthly_build(spark, root),
        landed(spark, root, "country_spellings"), landed(spark, root, "country_list"))
    rates = select_series(bronze.fx_daily_load(spark, root), "currency_code", "USD").dropna(subset=["rate"])
    names = rates.select("currency_name", F.trunc("date", "month").alias("date")).distinct().select("date")
    return join_dimension(trade, names, "date", "left")


def trade_summary_from(country_monthly: DataFrame, spellings: DataFrame, countries: DataFrame,
                       fx_monthly: DataFrame, sort: bool = True,
                       collation: str | None = None) -> DataFrame:
    """Country-month trade with the canonical country and the monthly USD rate.

    The total row and two unmapped labels are left out (compared trimmed).
    The country resolves through its exact spelling; the USD median and ratio
    attach on the first of the month. Unmatched rows keep nulls; a repeated
    spelling or a renamed currency fans rows out. Amounts are not converted.
    Rows are ordered by country then date (nulls last), in binary text order
    unless a ``collation`` such as 'uk' is given.
    """
    facts = resolved_country_trade(country_monthly, spellings, countries)
    facts = attach_monthly_rate(facts, fx_monthly, "USD")
    out = facts.select(*TRADE_SUMMARY_COLUMNS)
    return sort_rows(out, ["country", "date"], collation) if sort else out


def trade_summary_build(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: country-month exports and imports with country and USD rate."""
    return trade_summary_from(
        silver.trade_country_monthly_build(spark, root),
        landed(spark, root, "country_spellings"), landed(spark, root, "country_list"),
        silver.fx_monthly_build(spark, root))


def trade_summary_build_unsorted(spark: SparkSession, root: str) -> DataFrame:
    """The trade summary without its final ordering, as input to further aggregation."""
    return trade_summary_from(
        silver.trade_country_monthly_build(spark, root),
        landed(spark, root, "country_spellings"), landed(spark, root, "country_list"),
        silver.fx_monthly_build(spark, root), sort=False)


def trade_product_location_from(product_monthly: DataFrame, subgroups: DataFrame,
                                groups: DataFrame, spellings: DataFrame,
                                countries: DataFrame) -> DataFrame:
    """Product-country-month star: trade values with subgroup, group and country.

    Subgroups attach on (product_id, year) and fan out when a code has several;
    the group on (id_group, year); the country through its exact spelling.
    Misses keep nulls.
    """
    facts = exclude_labels(product_monthly, "group_label", MART_EXCLUDED_LABELS)
    facts = lookup_group(lookup_subgroup(facts, subgroups), groups)
    facts = resolve_alias(facts, "group_label", spellings, countries)
    return facts.select(*TRADE_PRODUCT_LOCATION_COLUMNS)


def trade_product_location_build(spark: SparkSession, root: str) -> DataFrame:
    groups, subgroups = silver.dictionary_tables(spark, root)
    return trade_product_location_from(
        silver.trade_product_monthly_build(spark, root), subgroups, groups,
        landed(spark, root, "country_spellings"), landed(spark, root, "country_list"))
