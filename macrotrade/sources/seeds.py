"""Seed lists as semicolon CSV: UTF-8 with a byte-order mark, CRLF line ends, doubled quotes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrotrade import schemas
from macrotrade.operators.audit import audited_write
from macrotrade.operators.loads import replace_table
from macrotrade.session import new_work_dir

BOM = "﻿"
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "header": "true", "encoding": "UTF-8"}


def write_seed_csv(df: DataFrame, location: str) -> None:
    """Write ``df`` as seed CSV files.

    Fields holding ';', quotes or line breaks are quoted with inner quotes
    doubled; nulls and empty strings are written empty. The first header
    name carries the byte-order mark, so every file starts with one.
    """
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first)
    (out.write.mode("overwrite").options(**CSV_OPTIONS).option("lineSep", "\r\n")
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(location))


def read_seed_csv(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read seed CSV files with declared types.

    The header line is skipped (names come from ``schema``, so the byte-order
    mark never reaches a column name); quoted fields may span lines; empty
    fields read as null while a text such as 'NA' stays a value.
    """
    df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
          .option("nullValue", "").option("enforceSchema", "true")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(location))
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in strings})


def load_country_seeds(spark: SparkSession, countries: DataFrame, aliases: DataFrame, wh,
                       run_date: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Write both seed lists as CSV, read them back typed, and load them as tables."""
    folder = new_work_dir(spark, "seeds")
    write_seed_csv(countries.select(*schemas.COUNTRY_LIST.names), f"{folder}/country_list")
    write_seed_csv(aliases.select(*schemas.COUNTRY_SPELLINGS.names), f"{folder}/country_spellings")
    c = read_seed_csv(spark, f"{folder}/country_list", schemas.COUNTRY_LIST)
    a = read_seed_csv(spark, f"{folder}/country_spellings", schemas.COUNTRY_SPELLINGS)
    log = wh.path("load_log") if wh is not None else None
    if wh is not None:
        audited_write(c, "seed_countries", lambda d: replace_table(d, wh.path("countries")), log,
                      run_date)
        audited_write(a, "seed_country_aliases",
                      lambda d: replace_table(d, wh.path("country_aliases")), log, run_date)
    return c, a
