"""Reading landed and built tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from macrotrade import schemas


def scan_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given.

    A declared schema skips footer inference; Catalyst still prunes columns and
    pushes filters into the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def landed_files(root: str, name: str) -> str:
    """A stream's path to a landed table, whether that is one file or a folder of files.

    Streams read folders or patterns, so the name is given as a pattern that only it matches.
    """
    return f"{root.rstrip('/')}/{name}[.]parquet"


def landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the landed input tables under ``root`` (``<root>/<name>.parquet``)."""
    return scan_table(spark, f"{root.rstrip('/')}/{name}.parquet", schemas.LANDED.get(name))
