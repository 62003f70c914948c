"""The scheduled jobs write the same tables the direct builds return, and log each load."""

import datetime as dt
import tempfile

import pytest
from macrotrade.plans.warehouse import Warehouse
from tests.helpers import assert_same_rows, rows_of_spark

RUN = dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def wh():
    return Warehouse(tempfile.mkdtemp(prefix="wh-jobs-"))


def _same(spark, wh, name, want):
    got = spark.read.parquet(wh.path(name))
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want), label=name)


def test_replaced_slice_without_rows_is_emptied(spark, tmp_path):
    from macrotrade.operators.loads import overwrite_partitions
    path = str(tmp_path / "t")
    overwrite_partitions(spark.createDataFrame([(1, 2023), (2, 2024), (3, 2025)], "v int, year int"), path, "year")
    batch = spark.createDataFrame([(4, 2024)], "v int, year int")
    overwrite_partitions(batch, path, "year", allowed_values=[2024, 2025])
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(1, 2023), (4, 2024)}
    with pytest.raises(ValueError):
        overwrite_partitions(batch, path, "year", allowed_values=[2025])
