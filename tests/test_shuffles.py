"""Whole trade sheets are shuffled once, however many steps a report has."""

import pytest
from pyspark.sql import DataFrameWriter

from macrotrade.operators import sheets as sheet_steps
from macrotrade.operators.loads import bucketed, changes_of_signed, overwrite_partitions, row_changes, signed_rows
from macrotrade.plans import bronze, trade_reports
from macrotrade.sources.tables import landed
from tests.helpers import assert_same_rows, rows_of_spark


def test_rows_do_not_depend_on_the_number_of_tasks(spark, root_smoke, monkeypatch):
    few = rows_of_spark(trade_reports.negative_month_values(spark, root_smoke))
    monkeypatch.setattr(sheet_steps, "SORTED_ROWS", 100)
    assert_same_rows(rows_of_spark(trade_reports.negative_month_values(spark, root_smoke)), few)


def _shuffles(table) -> int:
    return table._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_loads_judge_workbooks_without_a_shuffle(spark, root_smoke):
    sheets = landed(spark, root_smoke, "trade_sheet_rows")
    with bucketed(bronze.trade_sheet_cells(sheets), ["series", "year"], "cells") as cells:
        verdicts = bronze.verdicts_from_cells(cells, gathered=True)
        got = rows_of_spark(verdicts)
        assert _shuffles(verdicts) == 0
    assert_same_rows(got, rows_of_spark(bronze.trade_sheet_verdicts(sheets), verdicts.columns))


def test_tables_are_compared_without_a_shuffle(spark):
    old = spark.createDataFrame([("a", 2024, 1), ("a", 2025, 2), ("b", None, 3)], "series string, year int, v int")
    new = spark.createDataFrame([("a", 2024, 1), ("a", 2025, 4), ("b", None, 3), ("b", None, 3)], old.schema)
    with bucketed(signed_rows(old, new), ["series", "year"], "compared") as both:
        changes = changes_of_signed(both)
        got = rows_of_spark(changes)
        assert _shuffles(changes) == 0
    assert_same_rows(got, rows_of_spark(row_changes(old, new)))


def test_partitions_are_written_side_by_side(spark, tmp_path, monkeypatch):
    """A task that may keep a file open for each partition need not sort its rows by them."""
    writers, write, setting = [], DataFrameWriter.parquet, "spark.sql.maxConcurrentOutputFileWriters"

    def watched(self, path, *args, **kwargs):
        writers.append(int(spark.conf.get(setting, "0")))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    rows = spark.createDataFrame([(2023, 1), (2024, 2), (2025, 3)], "year int, v int")
    overwrite_partitions(rows, str(tmp_path / "t"), "year", stage_batch=False)
    assert writers[-1] > 3
    assert int(spark.conf.get(setting, "0")) == 0
    assert_same_rows(rows_of_spark(spark.read.parquet(str(tmp_path / "t")), ["year", "v"]), rows_of_spark(rows))
