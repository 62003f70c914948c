"""Plan shape: what the optimizer must do for these queries to hold up at scale."""

import re

from pyspark.sql import functions as F

from macrotrade.plans import bronze, gold, macro, silver, trade_reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()   # let adaptive execution settle the plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_dimensions_and_stays_in_the_jvm(spark, root_small):
    plan = _plan(gold.trade_summary_build(spark, root_small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "MapInPandas" not in plan and "ArrowEval" not in plan


def test_sheet_windows_are_partitioned_by_file(spark, root_small):
    df = bronze.trade_raw_load(spark, root_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", text)
    assert windows and all("source_file" in w for w in windows)


def test_no_fact_window_without_partition_keys(spark, root_small):
    for df in [silver.trade_country_monthly_build(spark, root_small),
               silver.trade_product_monthly_build(spark, root_small),
               trade_reports.top_export_partners(spark, root_small)]:
        physical = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in physical


def test_approx_median_rank_bound(spark, root_small):
    daily = bronze.fx_daily_load(spark, root_small).filter(F.col("rate").isNotNull()) \
        .withColumn("month_date", F.trunc("date", "month"))
    approx = macro.approx_fx_monthly_median_from(bronze.fx_daily_load(spark, root_small))
    joined = daily.join(approx, ["currency_code", "month_date"])
    ranks = joined.groupBy("currency_code", "month_date", "n", "approx_median").agg(
        F.min(F.when(F.col("rate") == F.col("approx_median"), 1)).alias("present"),
        F.count_if(F.col("rate") < F.col("approx_median")).alias("below"),
        F.count_if(F.col("rate") == F.col("approx_median")).alias("equal"))
    for r in ranks.collect():
        assert r.present == 1
        lo, hi = r.below + 1, r.below + r.equal        # ranks the value occupies
        bound = 0.01 * r.n + 1
        assert min(abs(k - r.n / 2) for k in range(lo, hi + 1)) <= bound


def test_approx_distinct_within_five_percent(spark, root_small):
    pm = silver.trade_product_monthly_build(spark, root_small)
    exact = {(r.series, r.year): r.c for r in
             pm.groupBy("series", "year").agg(F.count_distinct("product_name").alias("c")).collect()}
    for r in trade_reports.approx_distinct_from_product_monthly(pm).collect():
        assert abs(r.distinct_products - exact[(r.series, r.year)]) <= 0.05 * exact[(r.series, r.year)]


def test_product_star_broadcasts_every_dimension(spark, root_small):
    plan = _plan(gold.trade_product_location_build(spark, root_small))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
