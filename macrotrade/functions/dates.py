"""Calendar helpers: periods from file names, month names, date parsing."""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotrade.functions.text import col_

# Ukrainian month names (lower case, nominative) in calendar order, January first.
MONTHS_UA = [
    "січень", "лютий", "березень", "квітень", "травень", "червень",
    "липень", "серпень", "вересень", "жовтень", "листопад", "грудень",
]

# Header of the annual-total column in the price-index table ("for the year").
ANNUAL_COLUMN_UA = "За рік"


def base_name(c: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(col_(c), "/", -1)


def folder_name(c: Column | str) -> Column:
    """The part of a path before its last '/', null when there is none."""
    c = col_(c)
    return F.when(c.contains("/"), F.regexp_extract(c, r"^(.*)/[^/]*$", 1))


def period_from_filename(c: Column | str) -> Column:
    """'YYYY-MM' from the first MM_YYYY in the base name, else the first MM_YY as 20YY.

    A name with neither gives 'unknown'.
    """
    base = base_name(c)
    long_form = r"(\d{2})_(\d{4})"
    short_form = r"(\d{2})_(\d{2})"
    return (
        F.when(base.rlike(long_form),
               F.concat(F.regexp_extract(base, long_form, 2), F.lit("-"),
                        F.regexp_extract(base, long_form, 1)))
        .when(base.rlike(short_form),
              F.concat(F.lit("20"), F.regexp_extract(base, short_form, 2), F.lit("-"),
                       F.regexp_extract(base, short_form, 1)))
        .otherwise(F.lit("unknown"))
    )


def month_start_from_period(c: Column | str) -> Column:
    """First day of a 'YYYY-MM' period; null for anything else."""
    return F.try_to_date(F.concat(col_(c), F.lit("-01")), "yyyy-MM-dd")


def month_from_name(c: Column | str, names: list[str] = MONTHS_UA) -> Column:
    """1-12 for an exact month name, else null."""
    mapping = F.create_map(*chain.from_iterable(
        (F.lit(n), F.lit(i + 1)) for i, n in enumerate(names)))
    return F.try_element_at(mapping, col_(c))


def month_start_from_parts(year: Column | str, month: Column | str) -> Column:
    """First of the month from numeric parts; null when either part is null."""
    return F.make_date(col_(year), col_(month), F.lit(1))


def extract_first_date(c: Column | str, valid_only: bool = False) -> Column:
    """First dd.mm.yyyy date in free text.

    With ``valid_only=False`` the first match is parsed and an impossible date
    (31.02) gives null. With ``valid_only=True`` the first match that is a real
    calendar date is taken.
    """
    pattern = r"(\d{2}\.\d{2}\.\d{4})"
    if not valid_only:
        return F.try_to_date(F.regexp_extract(col_(c), pattern, 1), "dd.MM.yyyy")
    parsed = F.transform(F.regexp_extract_all(col_(c), F.lit(pattern), 1),
                         lambda s: F.try_to_date(s, "dd.MM.yyyy"))
    return F.get(F.filter(parsed, lambda d: d.isNotNull()), 0)


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
               name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(name))


def month_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
                name: str = "month_date") -> DataFrame:
    """One row per first-of-month from ``start`` to ``end``, both included."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"),
        F.expr("INTERVAL 1 MONTH"))).alias(name))


def truncate_date(c: Column | str, unit: str) -> Column:
    """'month' gives the first of the month (a date), 'day' midnight's date, 'year' the year."""
    c = col_(c)
    if unit == "month":
        return F.trunc(c, "month")
    if unit == "day":
        return F.to_date(c)
    if unit == "year":
        return F.year(c)
    raise ValueError(f"unknown unit {unit!r}")


# Label formats used by the tables: ISO day, year-month, and day.month.year.
PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "dotted": "dd.MM.yyyy"}


def format_period(c: Column | str, pattern: str = "month") -> Column:
    """A date as a text label; ``pattern`` is a key of ``PERIOD_FORMATS`` or a format."""
    return F.date_format(col_(c), PERIOD_FORMATS.get(pattern, pattern))
