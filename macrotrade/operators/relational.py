"""Relational operators: projections, dimension joins, surrogate ids, ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotrade.functions.text import strip_unicode

# Labels the marts leave out: the report's total row, and two partner labels
# the dashboard does not map (Eswatini, and "countries not determined").
MART_EXCLUDED_LABELS = ["ВСЬОГО:", "ЕСВАТІНІ", "НЕВИЗНАЧЕНІ КРАЇНИ"]

# Section of the country report holding miscellaneous goods; not a country.
MISC_SECTION = "Різне"


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns: ``{source: target}``."""
    return df.select(*[F.col(s).alias(t) for s, t in mapping.items()])


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def filter_years(df: DataFrame, col: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Keep ``lo <= col <= hi``; a missing bound is open. Prunes year partitions."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.filter(cond) if (lo is not None or hi is not None) else df


def exclude_labels(df: DataFrame, col: str, labels: Sequence[str], keep_null: bool = False) -> DataFrame:
    """Drop rows whose trimmed label is in ``labels``; like SQL ``NOT IN``, nulls go too unless kept."""
    return df.filter(~F.coalesce(strip_unicode(col).isin(list(labels)), F.lit(not keep_null)))


def select_series(df: DataFrame, col: str, value) -> DataFrame:
    """Keep one series (for example one currency) before an outer join."""
    return df.filter(F.col(col) == value)


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a dimension table onto facts.

    No hint is given: the planner broadcasts a side whose scanned size is below
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans a
    shuffled join as a broadcast once it has measured the dimension. A dimension
    that turns out large keeps the shuffled join, split for skew.
    """
    return facts.join(dim, on, how)


def resolve_alias(facts: DataFrame, col: str, aliases: DataFrame, canonical: DataFrame) -> DataFrame:
    """Exact spelling to ``country_id`` and then to the canonical ``name_en``.

    Unmatched rows stay with nulls; a spelling listed twice fans out.
    """
    spell = aliases.select(F.col("name_for_stg").alias("_spelling"), "country_id")
    names = canonical.select("country_id", "name_en")
    out = join_dimension(facts, spell, facts[col] == spell["_spelling"], "left").drop("_spelling")
    return join_dimension(out, names, "country_id", "left")


def anti_join_periods(batch: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Batch rows whose period is absent from the target (``NOT IN`` for non-null keys)."""
    return batch.join(target.select(col).distinct(), col, "left_anti")


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, cols: Sequence[str], collation: str | None = None) -> DataFrame:
    """Ascending with nulls last; a range-partitioned distributed sort.

    Text sorts in binary (code point) order by default, which puts Є, І and Ї
    before А. ``collation='uk'`` sorts text columns by the Ukrainian alphabet
    (an ICU collation) instead.
    """
    types = dict(df.dtypes)

    def key(c: str):
        col = F.col(c)
        if collation and types.get(c) == "string":
            col = F.collate(col, collation)
        return col.asc_nulls_last()

    return df.orderBy(*[key(c) for c in cols])


def assign_surrogate_ids(df: DataFrame, order: Sequence[str], out_col: str = "id",
                         start: int = 1, prefix: int = 3) -> DataFrame:
    """1-based position of each row in the global order of ``order`` (a total order).

    Rows are numbered within groups that follow each other in that order: those whose
    first column begins with the same ``prefix`` characters, or is equal where it isn't
    text. A group's first number comes from a running total over the groups, one small
    row each. Nothing runs before an action on the result.
    """
    text = dict(df.dtypes)[order[0]] == "string"
    rows = df.withColumn("_group", F.substring(order[0], 1, prefix) if text else F.col(order[0]))
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_rows")).select(
        F.col("_group").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(*order))
    return (rows.withColumn("_place", place).join(groups, F.col("_group").eqNullSafe(F.col("_of")))
            .withColumn(out_col, (F.col("_before") + F.col("_place") + (start - 1)).cast("long"))
            .drop("_group", "_of", "_before", "_place"))
