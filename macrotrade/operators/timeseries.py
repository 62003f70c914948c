"""Time-series operators: decumulation, medians, change ratios, as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decumulate(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               values: dict[str, str]) -> DataFrame:
    """Year-to-date totals to per-period values.

    ``values`` maps each running-total column to its output column; the output
    is ``value - coalesce(previous value, 0)`` within ``keys`` ordered by
    ``order``. A skipped period rolls into the next one, a null predecessor
    counts as zero and downward revisions give negative values. All value
    columns share one window, so Spark sorts once.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({
        out: F.col(src) - F.coalesce(F.lag(src).over(w), F.lit(0.0))
        for src, out in values.items()
    })


def monthly_median(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                   month_col: str = "month_date", out_col: str = "median") -> DataFrame:
    """Exact interpolated median per key and calendar month; null values are ignored.

    Rows with a null value are dropped first, so every output group has at
    least one value. The median keeps every value of one group in memory; a
    group is one currency's month of daily rates.
    """
    return (df.filter(F.col(value_col).isNotNull())
            .withColumn(month_col, F.trunc(date_col, "month"))
            .groupBy(*keys, month_col)
            .agg(F.median(value_col).alias(out_col)))


def change_ratio(df: DataFrame, series_key: str, period_col: str, value_col: str,
                 out_col: str = "ratio") -> DataFrame:
    """``value / value of the series' latest earlier period``.

    Null for a series' first period, when the previous value is 0, and when
    the previous period holds more than one row (for example a currency that
    was renamed within that month, which makes "the" previous value
    ambiguous). Periods are compared as month ordinals, so the frame is a
    range frame over strictly earlier months.
    """
    ordinal = F.year(period_col) * 12 + F.month(period_col)
    rows_in_period = F.count(F.lit(1)).over(Window.partitionBy(series_key, period_col))
    earlier = (Window.partitionBy(series_key).orderBy("_mo")
               .rangeBetween(Window.unboundedPreceding, -1))
    prev = F.last(F.struct(F.col("_mo").alias("mo"), F.col("_n").alias("n"),
                           F.col(value_col).alias("v")), ignorenulls=True).over(earlier)
    # One exchange by series serves both windows (by series+period and by series).
    return (df.repartition(series_key).withColumn("_mo", ordinal)
            .withColumn("_n", rows_in_period)
            .withColumn("_prev", prev)
            .withColumn(out_col, F.when((F.col("_prev.n") == 1) & (F.col("_prev.v") != 0),
                                        F.try_divide(F.col(value_col), F.col("_prev.v"))))
            .drop("_mo", "_n", "_prev"))


def asof_join(left: DataFrame, right: DataFrame, on: str, by: Sequence[str] = (),
              right_on: str | None = None, tiebreak: Sequence[str] = (),
              bucket: str = "month", how: str = "left") -> DataFrame:
    """For each left row, the latest right row with ``right_on <= on`` and equal ``by`` keys.

    No tolerance. Among right rows tied on time the last by ``tiebreak`` wins.
    A matched row whose values are null stays matched (values are carried as
    one struct). ``how='left'`` keeps unmatched left rows with nulls,
    ``how='inner'`` drops them.

    Scale: both sides are split into time buckets (``bucket`` is a
    ``date_trunc`` unit), so the work spreads over ``by`` keys *and* time even
    when there is no ``by`` key or one key holds most rows. Matches inside a
    left row's own bucket come from a window over that bucket; matches from
    earlier buckets come from a per-bucket summary (the last right row of each
    bucket) carried forward over buckets - one row per key and bucket, tiny
    next to the data.
    """
    right_on = right_on or on
    by = list(by)
    tiebreak = list(tiebreak)
    right_vals = [c for c in right.columns if c not in by]
    left_cols = left.columns
    payload = F.struct(*[F.col(c) for c in right_vals])
    bkt_l = F.date_trunc(bucket, F.col(on))
    bkt_r = F.date_trunc(bucket, F.col(right_on))
    ts_type = F.col(on).cast("timestamp")

    l = left.select(*[F.col(c) for c in left_cols], bkt_l.alias("_bkt"),
                    ts_type.alias("_t"), F.lit(1).alias("_side"),
                    *[F.lit(None).alias(f"_tb{i}") for i in range(len(tiebreak))],
                    F.lit(None).cast(payload_type(right, right_vals)).alias("_r"))
    r = right.select(*[F.col(c) for c in by], bkt_r.alias("_bkt"),
                     F.col(right_on).cast("timestamp").alias("_t"), F.lit(0).alias("_side"),
                     *[F.col(t).alias(f"_tb{i}") for i, t in enumerate(tiebreak)],
                     payload.alias("_r"))
    order = ["_t", "_side"] + [f"_tb{i}" for i in range(len(tiebreak))]
    w = (Window.partitionBy(*by, "_bkt").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = l.unionByName(r, allowMissingColumns=True)
    inside = (both.withColumn("_in", F.last("_r", ignorenulls=True).over(w))
              .filter(F.col("_side") == 1)
              .drop("_r", "_side", *[f"_tb{i}" for i in range(len(tiebreak))]))

    # Last right row of every bucket, carried to the buckets after it.
    sort_key = F.struct(F.col(right_on).cast("timestamp"), *[F.col(t) for t in tiebreak])
    last_in_bucket = (right.groupBy(*by, bkt_r.alias("_bkt"))
                      .agg(F.max_by(payload, sort_key).alias("_r")))
    left_buckets = left.select(*by, bkt_l.alias("_bkt")).distinct() \
        .withColumn("_r", F.lit(None).cast(payload_type(right, right_vals)))
    summary = last_in_bucket.unionByName(left_buckets)
    wb = (Window.partitionBy(*by).orderBy("_bkt")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = (summary.groupBy(*by, "_bkt").agg(F.max("_r").alias("_r"))
             .withColumn("_carry", F.last("_r", ignorenulls=True).over(wb))
             .select(*by, "_bkt", "_carry"))
    joined = inside.join(carry, [*by, "_bkt"], "left")
    match = F.coalesce(F.col("_in"), F.col("_carry"))
    out = joined.withColumn("_m", match)
    if how == "inner":
        out = out.filter(F.col("_m").isNotNull())
    return out.select(*[F.col(c) for c in left_cols],
                      *[F.col(f"_m.{c}").alias(c) for c in right_vals])


def payload_type(df: DataFrame, cols: Sequence[str]):
    from pyspark.sql import types as T
    fields = {f.name: f for f in df.schema.fields}
    return T.StructType([T.StructField(c, fields[c].dataType, True) for c in cols])
