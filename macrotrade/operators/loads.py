"""Re-runnable loads onto plain Parquet tables.

Each incremental load has a pure core, ``(target, batch) -> DataFrame``, that
states the resulting table, and a writer. Plain Parquet has no transactions:
the writers are single-writer and not atomic. They stage the batch first, so a
failure before the final overwrite leaves the target untouched, and they only
ever overwrite whole partitions, so re-running a step gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from macrotrade.session import new_work_dir, remove_work_dir

# Partitions that a task writes side by side: a few years, or the months of some.
OPEN_PARTITIONS = 36


# ---------------------------------------------------------------- pure cores

def replace_slice(target: DataFrame, batch: DataFrame, col: str, value) -> DataFrame:
    """Target without the slice ``col == value``, plus the batch."""
    kept = target.filter(~F.col(col).eqNullSafe(F.lit(value)))
    return kept.unionByName(batch)


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the batch.

    Batch duplicates survive, null keys never match (they are never deleted)
    and unmatched target rows stay.
    """
    batch_keys = batch.select(*keys).dropna().distinct()
    return target.join(batch_keys, list(keys), "left_anti").unionByName(batch)


def signed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``new`` with ``change`` 1 and those of ``old`` with -1; columns go by name."""
    signed = lambda df, sign: df.select(*new.columns, F.lit(sign).alias("change"))
    return signed(new, 1).unionByName(signed(old, -1))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that changed from ``old`` to ``new``; see :func:`changes_of_signed`."""
    return changes_of_signed(signed_rows(old, new))


def changes_of_signed(signed: DataFrame) -> DataFrame:
    """Rows that two tables hold a different number of times, from their :func:`signed_rows`.

    ``change`` is how many more of them the new table holds, below zero for those it
    lacks. Nulls equal nulls.
    """
    return (signed.groupBy(*[c for c in signed.columns if c != "change"])
            .agg(F.sum("change").alias("change")).filter(F.col("change") != 0))


def load_new_periods(target: DataFrame, batch: DataFrame, period_col: str,
                     keys: Sequence[str]) -> DataFrame:
    """Load only the periods the target lacks, then upsert them by ``keys``."""
    fresh = batch.join(target.select(period_col).dropna().distinct(), period_col, "left_anti")
    return upsert_by_key(target, fresh, keys)


# ---------------------------------------------------------------- writers

def observed(df: DataFrame, *counts: Column) -> tuple[DataFrame, Observation]:
    """``df`` with an observation of its number of rows, and other counts, during its first write."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), seen


def observed_counts(seen: Observation) -> dict[str, int]:
    """The counts that a finished write of an :func:`observed` table left, by name.

    Spark cuts a part of a plan that turns out to be empty, observation included, and
    then has no figures to give: such a write had no rows, and there are no counts.
    """
    try:
        return dict(seen.get)
    except Py4JJavaError:
        return {}


def observed_rows(seen: Observation) -> int:
    """Rows that a finished write of an :func:`observed` table had."""
    return observed_counts(seen).get("rows", 0)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where there is none. A damaged table is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def loaded_values(spark: SparkSession, location: str, partition_col: str) -> set[str]:
    """The partitions that a table has, by their names alone; no row is read.

    A slice that was loaded without rows counts too. Names are as in the folder, so
    years come as text.
    """
    table = read_if_written(spark, location)
    folders = (part for file in (table.inputFiles() if table else []) for part in file.split("/"))
    return {unquote(f.partition("=")[2]) for f in folders if f.startswith(f"{partition_col}=")}


def append_table(df: DataFrame, location: str, partition_by: Sequence[str] = (), gather: bool = True) -> None:
    """Add rows to a table. ``gather`` shuffles them so that a partition gets few files; rows
    that come straight from large files need no such shuffle."""
    w = df.write.mode("append")
    if partition_by:
        rows = df.hint("rebalance", *partition_by) if gather else df
        w = rows.write.mode("append").partitionBy(*partition_by)
    w.option("compression", "zstd").parquet(location)


def replace_table(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Full refresh. ``df`` must not read ``location`` itself (stage it first)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.option("compression", "zstd").parquet(location)


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    This cuts lineage (a lost executor does not recompute the sources) and
    lets a later step overwrite tables that ``df`` was computed from.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task that writes keep the files of ``most`` partitions or buckets open.

    It then need not sort its rows by them first; only a task that meets more sorts the rest.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, "0")
    try:
        spark.conf.set(setting, str(most + 1))  # a task sorts as soon as it has this many open
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def bucketed(df: DataFrame, by: Sequence[str], purpose: str) -> Iterator[DataFrame]:
    """``df`` written in buckets of ``by`` and read back, deleted when the block ends.

    Tasks write their rows straight into the buckets, and windows, groups and joins whose
    keys include ``by`` then run in place. Rows take far less room in these files than in
    a shuffle, where each repeats its texts.
    """
    spark = df.sparkSession
    path, buckets = new_work_dir(spark, purpose), int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = path.rpartition("/")[2].replace("-", "_")
    try:
        with open_files(spark, buckets):
            (df.write.bucketBy(buckets, *by).option("path", path).option("compression", "zstd")
             .saveAsTable(table, format="parquet"))
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_work_dir(spark, path)


@contextmanager
def staged(df: DataFrame, purpose: str = "stage") -> Iterator[DataFrame]:
    """``df`` written and read back as by :func:`stage`, deleted when the block ends."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    try:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        yield spark.read.parquet(path)
    finally:
        remove_work_dir(spark, path)


def overwrite_partitions(batch: DataFrame, location: str, partition_col: str,
                         allowed_values: Sequence | None = None,
                         allow_empty: bool = False, stage_batch: bool = True, gather: bool | None = None) -> int:
    """Replace every partition of ``location`` that the batch is for.

    These are ``allowed_values``, or the values in the batch when None. A slice
    that gets no rows is emptied; rows outside the slices are an error. An empty
    batch raises before anything is written unless ``allow_empty``. Returns the
    number of rows written, counted while writing.

    The batch is staged first (``stage_batch``) so that a batch computed from
    the target itself, or one whose sources may change, is fixed before any
    partition is replaced; a batch derived only from immutable landed inputs
    may skip it.

    ``gather`` shuffles the batch so that a partition gets few files. Staged rows are read
    in large pieces, which give few files anyway, so by default only others are gathered.
    """
    with staged(batch, "batch") if stage_batch else nullcontext(batch) as rows:
        if allowed_values is not None:
            outside = rows.filter(~F.col(partition_col).isin(list(allowed_values))
                                  | F.col(partition_col).isNull())
            if outside.limit(1).count():
                raise ValueError(f"batch has {partition_col} values outside {list(allowed_values)}")
        if not allow_empty and rows.isEmpty():
            raise ValueError("empty batch: nothing to replace the slice with")
        counted, seen = observed(rows)
        # A large partition is still split over tasks.
        gather = not stage_batch if gather is None else gather
        placed = counted.hint("rebalance", partition_col) if gather else counted
        with open_files(batch.sparkSession, OPEN_PARTITIONS):
            (placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition_col).option("compression", "zstd").parquet(location))
        filled = {r[0] for r in rows.select(partition_col).distinct().collect()} if allowed_values else set()
        for value in set(allowed_values or ()) - filled:
            (rows.limit(0).drop(partition_col).write.mode("overwrite")
             .parquet(f"{location}/{partition_col}={value}"))
        return observed_rows(seen)


def upsert_partitions(batch: DataFrame, location: str, keys: Sequence[str], partition_col: str,
                      gone: DataFrame | None = None) -> int:
    """Upsert ``batch`` by ``keys``, reading and writing only the partitions that its keys lie in.

    Rows of one key must lie in one partition, as when a month is part of the key. Target
    rows whose key is in the batch, or in ``gone``, are deleted, then the batch is
    inserted; null keys never match. Both need ``keys`` and ``partition_col``. Returns the
    number of rows that these partitions hold now.
    """
    with staged(batch, "upsert") as rows:
        places = [*keys, *({partition_col} - set(keys))]
        touched = rows.select(*places) if gone is None else rows.select(*places).unionByName(gone.select(*places))
        values = [r[0] for r in touched.select(partition_col).distinct().collect()]
        if not values:
            return 0
        table = read_if_written(batch.sparkSession, location)
        old = rows.limit(0) if table is None else table.select(*rows.columns).filter(F.col(partition_col).isin(values))
        # Only what stays of the table is read from it, so only that is staged again.
        with staged(old.join(touched.select(*keys).dropna().distinct(), list(keys), "left_anti"), "kept") as kept:
            return overwrite_partitions(kept.unionByName(rows), location, partition_col, allowed_values=values,
                                        allow_empty=True, stage_batch=False, gather=False)
