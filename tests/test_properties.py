"""Property checks: the as-of join equals pandas.merge_asof, decumulation inverts a running
sum, surrogate ids are consecutive, and results do not depend on the partitioning."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macrotrade.operators.relational import assign_surrogate_ids
from macrotrade.operators.timeseries import asof_join, decumulate

DAY0 = dt.date(2024, 12, 1)
days = st.integers(min_value=0, max_value=120)


@settings(max_examples=8, deadline=None)
@given(left=st.lists(st.tuples(st.sampled_from(["a", "b"]), days), min_size=1, max_size=25),
       right=st.lists(st.tuples(st.sampled_from(["a", "b"]), days,
                                st.one_of(st.none(), st.integers(0, 9))), max_size=25))
def test_asof_join_matches_merge_asof(spark, left, right):
    lrows = [(i, k, DAY0 + dt.timedelta(d)) for i, (k, d) in enumerate(left)]
    rrows = [(k, DAY0 + dt.timedelta(d), j, v) for j, (k, d, v) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "id int, k string, t date")
    rdf = spark.createDataFrame(rrows, "k string, rt date, seq int, v int")
    got = {r.id: (r.rt, r.v) for r in
           asof_join(ldf, rdf, on="t", by=["k"], right_on="rt", tiebreak=["seq"]).collect()}
    lp = pd.DataFrame(lrows, columns=["id", "k", "t"]).assign(t=lambda d: pd.to_datetime(d.t))
    rp = pd.DataFrame(rrows, columns=["k", "rt", "seq", "v"])
    rp["rt"] = pd.to_datetime(rp["rt"])
    rp = rp.sort_values(["rt", "seq"])
    want = pd.merge_asof(lp.sort_values("t"), rp, left_on="t", right_on="rt", by="k",
                         direction="backward", allow_exact_matches=True)
    for row in want.itertuples():
        rt = None if pd.isna(row.rt) else row.rt.date()
        v = None if pd.isna(row.v) else int(row.v)
        assert got[row.id] == (rt, v)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-50, 500), min_size=1, max_size=12))
def test_decumulate_inverts_running_sum(spark, monthly):
    running = [sum(monthly[: i + 1]) for i in range(len(monthly))]
    df = spark.createDataFrame([("x", i, float(v)) for i, v in enumerate(running)],
                               "k string, p int, total double")
    out = decumulate(df.repartition(3), ["k"], ["p"], {"total": "month"}).orderBy("p")
    assert [r.month for r in out.collect()] == [float(v) for v in monthly]


def test_surrogate_ids_are_consecutive_in_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("x")).repartition(5)
    out = assign_surrogate_ids(df, ["x"], "n").orderBy("x").collect()
    assert [r.n for r in out] == list(range(1, 501))
    assert [r.x for r in out] == list(range(500))


def test_surrogate_ids_follow_names_of_one_beginning(spark):
    names = [None, "", "I", "I a", "IV b", "II c", "II c", "Єва", "Їжак", "Яна"]
    df = spark.createDataFrame([(n, y) for n in names for y in (2024, 2023)], "name string, year int").distinct()
    out = [tuple(r) for r in assign_surrogate_ids(df, ["name", "year"], "n", start=5, prefix=2).orderBy("n").collect()]
    ordered = sorted({(n, y) for n in names for y in (2023, 2024)}, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert out == [(*row, 5 + i) for i, row in enumerate(ordered)]
