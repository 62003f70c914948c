"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotrade.session import new_work_dir

# The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
BREAKS = " \t\n\x0b\x0c\r"
BREAK_PATTERN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    What follows then starts from files that every executor can reach, so the
    loss of an executor does not repeat the work before this point.
    """
    path = new_work_dir(df.sparkSession, purpose) + "/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(BREAKS))
    return (F.when(F.length(trimmed) > 0, F.split(trimmed, BREAK_PATTERN))
            .otherwise(F.array().cast("array<string>")))
