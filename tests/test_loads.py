"""Loads onto stored tables touch only the partitions, periods and keys they are for."""

import datetime as dt
import os
import random
from statistics import median

from pyspark.sql import functions as F

from macrotrade import schemas
from macrotrade.operators.loads import loaded_values, overwrite_partitions, row_changes, upsert_partitions
from macrotrade.plans import  silver

D = dt.date


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_upsert_writes_only_the_months_of_its_keys(spark, tmp_path):
    path, layout = str(tmp_path / "t"), "k string, month date, v int"
    months = [D(2024, m, 1) for m in (1, 2, 3)]
    assert upsert_partitions(spark.createDataFrame([(k, m, 1) for m in months for k in ("a", "b", None)], layout),
                             path, ["k", "month"], "month") == 9
    before = _files(path)
    batch = spark.createDataFrame([("a", months[1], 2), ("a", months[1], 3), ("c", months[1], 4)], layout)
    gone = spark.createDataFrame([("b", months[1])], "k string, month date")
    assert upsert_partitions(batch, path, ["k", "month"], "month", gone=gone) == 4
    assert {f for f in before ^ _files(path)} == {f for f in before | _files(path) if "2024-02-01" in f}
    found = sorted((r.k or "", r.month.month, r.v) for r in spark.read.parquet(path).collect())
    assert found == [("", 1, 1), ("", 2, 1), ("", 3, 1), ("a", 1, 1), ("a", 2, 2), ("a", 2, 3), ("a", 3, 1),
                     ("b", 1, 1), ("b", 3, 1), ("c", 2, 4)]
    assert upsert_partitions(batch.limit(0), path, ["k", "month"], "month") == 0


def test_row_changes_count_repeated_rows(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    new = spark.createDataFrame([(1, "a"), (None, "b"), (4, "c"), (4, "c")], "v int, k string")
    assert {(r.k, r.v, r.change) for r in row_changes(old, new).collect()} == {("a", 1, -1), ("c", 3, -1), ("c", 4, 2)}


def test_loaded_years_are_read_from_folder_names(spark, tmp_path):
    path = str(tmp_path / "t")
    assert loaded_values(spark, path, "year") == set()
    overwrite_partitions(spark.createDataFrame([(1, 2023)], "v int, year int"), path, "year", allowed_values=[2023, 2024])
    assert loaded_values(spark, path, "year") == {"2023", "2024"}


def _dictionary(spark):
    """Made-up archive pages of three years, one of them with a malformed link, and their workbooks."""
    at = dt.datetime(2025, 1, 1)
    pages = spark.createDataFrame(
        [(y, f"https://stat.example.org/operativ{y}/zd/tsztt/arh.htm", at,
          f"<a href='d_{y}.xlsx'>d</a>" + "<a href='http://[x.xls'>broken</a>" * (y == 2024)) for y in (2023, 2024, 2025)],
        schemas.LINK_PAGES)
    cells = [["head"], ["I Group"], ["01 food", *[None] * 6, "Food"]]
    rows = spark.createDataFrame([(f"d_{y}.xlsx", y, at, i, c) for y in (2023, 2024, 2025) for i, c in enumerate(cells)],
                                 "source_file string, year int, landed_at timestamp, row_idx long, cells array<string>")
    return pages, rows


def test_trade_without_a_label_stays(spark):
    rows = spark.createDataFrame([("s", label, None, None, 5., 6., 2024, "2024-01", D(2024, 1, 1), i)
                                  for i, label in enumerate([None, "Різне ", "Польща"])],
                                 "series string, name_complex string, group_label string, product_name string, "
                                 "export_value_th_dol_usa double, import_value_th_dol_usa double, year int, period string, "
                                 "date date, row_idx long")
    found = silver.trade_country_monthly_from_raw(rows)
    assert {r.country for r in found.collect()} == {None, "Польща"}
    assert found.filter(F.col("country").isNull()).first().export_value_month == 5.
