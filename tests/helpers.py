"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["trade_sheet_rows", "trade_landings", "dict_sheet_rows", "link_pages", "table_pages", "rate_feed",
          "run_reports", "etl_log", "country_list", "country_spellings"]


def data_root(scale: str) -> str:
    """Folder of one scale of the landed tables (``TEST_DATA_DIR``/``scale``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    """Comparable form of a value; floats keep ``digits`` significant digits for sorting."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, digits: int = 6, label: str = ""):
    """Multiset equality of row tuples; floats equal within a relative 1e-9.

    Rows are paired after sorting on a coarse form (floats to ``digits``
    significant digits), then compared field by field.
    """
    def prep(rows):
        full = [tuple(_norm(v, 17) for v in r) for r in rows]
        return sorted(full, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))

    a, e = prep(actual), prep(expected)
    if len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)):
        return
    coarse_a = [tuple(_norm(v, digits) for v in r) for r in a]
    coarse_e = [tuple(_norm(v, digits) for v in r) for r in e]
    sa, se = set(coarse_a), set(coarse_e)
    only_a = [r for r in coarse_a if r not in se][:5]
    only_e = [r for r in coarse_e if r not in sa][:5]
    raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected\n"
                         f"only in actual: {only_a}\nonly in expected: {only_e}")
