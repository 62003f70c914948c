"""Declarative data checks. Each check returns its violating rows; empty is a pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotrade.operators.loads import observed, observed_counts


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null key values seen more than once, with their count."""
    return (df.dropna(subset=list(cols)).groupBy(*cols).count()
            .filter(F.col("count") > 1))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-null ``col`` that no parent ``key`` matches."""
    keys = parent.select(F.col(key).alias(col)).dropna().distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")


@dataclass
class TableChecks:
    """The checks declared on one table."""
    table: str
    not_null: list[str] = field(default_factory=list)
    unique: list[list[str]] = field(default_factory=list)
    relationships: list[tuple[str, str, str]] = field(default_factory=list)  # (col, parent, key)


def write_checked(df: DataFrame, spec: TableChecks, write: Callable[[DataFrame], None]) -> dict[str, int]:
    """Run ``write(df)`` and return the nulls in each not-null column, counted by the write itself."""
    counted, seen = observed(df, *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.not_null])
    write(counted)
    counts = observed_counts(seen)
    return {c: counts.get(f"null_{c}", 0) for c in spec.not_null}


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], specs: Sequence[TableChecks],
               nulls: dict[str, dict[str, int]]) -> DataFrame:
    """Failure counts per declared check as ``(table_name, check, columns, failures)``.

    ``nulls`` has what :func:`write_checked` counted, by table. ``tables`` are read for the
    other checks: ``unique`` counts distinct non-null keys seen more than once,
    ``relationship`` child rows with a non-null key absent from the parent.
    """
    layout = "table_name string, check string, columns string, failures bigint"
    out = spark.createDataFrame([(s.table, "not_null", c, nulls[s.table][c]) for s in specs for c in s.not_null], layout)

    def add(spec: TableChecks, check: str, columns: str, bad: DataFrame) -> None:
        nonlocal out
        out = out.union(bad.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(spec.table), F.lit(check), F.lit(columns), "failures"))

    for spec in specs:
        for cols in spec.unique:
            add(spec, "unique", ",".join(cols), check_unique(tables[spec.table], cols))
        for col, parent, key in spec.relationships:
            add(spec, "relationship", col, check_relationship(tables[spec.table], col, tables[parent], key))
    return out
