"""Hand-made cases for each rule, with the expected values worked out by hand."""

import datetime as dt

import pytest

from macrotrade import schemas
from macrotrade.functions import dates, text
from macrotrade.operators import loads
from macrotrade.plans import bronze, silver

D = dt.date
TS = dt.datetime(2025, 3, 1, 8, 0)


def _sheet(spark, name, rows):
    """Trade sheet rows with the four percentage cells left empty."""
    out = []
    for i, (label, exp, imp) in enumerate(rows):
        out.append((name, TS, i, [label, exp, None, None, imp, None, None]))
    return out


@pytest.fixture(scope="module")
def trade_rows(spark):
    jan = _sheet(spark, "s1/t_01_2025.xlsx", [
        ("Звіт", None, None), (" ВСЬОГО:", "1000", "900"), ("ЛИТВА", "100", "80"),
        ("01 Живi тварини", "60", "50"), (None, None, None), ("2 М’ясо", "40", None),
        ("Різне", "5", "1"), ("ПОЛЬЩА", "-", "70"), ("10 Зерно", "30", "20")])
    feb = _sheet(spark, "s1/t_02_25.xlsx", [
        (" ВСЬОГО:", "2500", "2000"), ("ЛИТВА", "250", "200"), ("01 Живі тварини", "150", "110"),
        ("2 М’ясо", "100", "90"), ("ПОЛЬЩА", "75", "160"), ("10 Зерно", "25", "45")])
    no_marker = _sheet(spark, "s1/t_03_2025.xlsx", [("ЛИТВА", "1", "1")])
    narrow = [("s1/t_04_2025.xlsx", TS, 0, [" ВСЬОГО:", "1", None, None, "1", None])]
    no_period = _sheet(spark, "s1/notes.xlsx", [(" ВСЬОГО:", "1", "1")])
    rows = jan + feb + no_marker + narrow + no_period
    return spark.createDataFrame(rows + rows[:3], schemas.TRADE_SHEET_ROWS)


def test_trade_raw_labels_and_cut(trade_rows):
    raw = bronze.trade_raw_from_rows(trade_rows)
    got = {(r.source_file.split("/")[-1], r.row_idx): (r.group_label, r.product_name)
           for r in raw.collect()}
    assert ("t_01_2025.xlsx", 0) not in got                      # before the marker
    assert got[("t_01_2025.xlsx", 1)] == (None, None)            # the total row stays
    assert got[("t_01_2025.xlsx", 3)] == ("ЛИТВА", "01 Живi тварини")
    assert got[("t_01_2025.xlsx", 5)] == ("ЛИТВА", "2 М’ясо")    # a null row keeps the section
    assert ("t_01_2025.xlsx", 7) not in got                      # '-' export drops the row
    assert got[("t_01_2025.xlsx", 8)] == ("ПОЛЬЩА", "10 Зерно")
    assert {r.source_file for r in raw.collect()} == {"s1/t_01_2025.xlsx", "s1/t_02_25.xlsx"}
    assert raw.count() == 12


def test_quarantine_reasons(trade_rows):
    q = {r.source_file: (r.reason, r.rows)
         for r in bronze.sheet_file_quarantine_from_rows(trade_rows).collect()}
    assert q == {"s1/t_03_2025.xlsx": ("no_marker", 1), "s1/t_04_2025.xlsx": ("bad_width", 1),
                 "s1/notes.xlsx": ("no_period", 1)}


def test_monthly_values_from_year_to_date(trade_rows):
    raw = bronze.trade_raw_from_rows(trade_rows)
    c = {(r.country.strip(), r.period): (r.export_value_month, r.import_value_month)
         for r in silver.trade_country_monthly_from_raw(raw).collect()}
    assert c[("ВСЬОГО:", "2025-02")] == (1500, 1100)
    assert c[("ЛИТВА", "2025-01")] == (100, 80)
    assert c[("ЛИТВА", "2025-02")] == (150, 120)
    assert ("ПОЛЬЩА", "2025-01") not in c
    assert c[("ПОЛЬЩА", "2025-02")] == (75, 160)
    assert not any(k[0] == "Різне" for k in c)
    p = {(r.group_label, r.product_id, r.period): (r.export_value_month, r.import_value_month)
         for r in silver.trade_product_monthly_from_raw(raw).collect()}
    # The two '01' labels differ by a Latin letter, so February restarts its series.
    assert p[("ЛИТВА", "01", "2025-02")] == (150, 110)
    assert p[("ЛИТВА", "02", "2025-01")] == (40, None)
    assert p[("ЛИТВА", "02", "2025-02")] == (60, 90)
    assert p[("ПОЛЬЩА", "10", "2025-02")] == (-5, 25)
    normalized = silver.trade_product_monthly_from_raw(raw, normalized_key=True)
    p2 = {(r.group_label, r.product_id, r.period): r.export_value_month
          for r in normalized.collect()}
    assert p2[("ЛИТВА", "01", "2025-02")] == 90


def test_monthly_median_and_ratio(spark):
    rows = [("USD", "Долар", r, d) for d, r in [
        (D(2025, 1, 2), 40.0), (D(2025, 1, 3), 41.0), (D(2025, 1, 4), 42.0), (D(2025, 1, 5), 45.0),
        (D(2025, 2, 1), 41.0), (D(2025, 2, 2), 42.0), (D(2025, 2, 3), 46.0),
        (D(2025, 4, 1), 44.1)]] + [("EUR", "Євро", 43.0, D(2025, 1, 2)),
                                   ("EUR", "Євро", None, D(2025, 1, 3))]
    daily = spark.createDataFrame(rows, "currency_code string, currency_name string, "
                                        "rate double, date date")
    m = {(r.currency_code, r.period): (r.median_rate_to_uah, r.median_rate_change_ratio)
         for r in silver.fx_monthly_from_daily(daily).collect()}
    assert m[("USD", "2025-01")] == (41.5, None)
    assert m[("USD", "2025-02")][0] == 42.0
    assert m[("USD", "2025-02")][1] == pytest.approx(42 / 41.5)
    assert m[("USD", "2025-04")][1] == pytest.approx(44.1 / 42)
    assert m[("EUR", "2025-01")] == (43.0, None)


def test_ratio_null_after_renamed_month(spark):
    rows = [("USD", "A", 10.0, D(2025, 1, 2)), ("USD", "B", 12.0, D(2025, 1, 20)),
            ("USD", "B", 11.0, D(2025, 2, 2))]
    daily = spark.createDataFrame(rows, "currency_code string, currency_name string, "
                                        "rate double, date date")
    feb = [r for r in silver.fx_monthly_from_daily(daily).collect() if r.period == "2025-02"]
    assert len(feb) == 1 and feb[0].median_rate_change_ratio is None


def _pages(spark, url, table_html):
    html = f"<html><body><table>{table_html}</table><table><tr><td>x</td></tr></table></body></html>"
    return spark.createDataFrame([(1, url, TS, html)], schemas.TABLE_PAGES)


def test_policy_rate_calendar(spark):
    rows = ("<tr><th>Період дії</th><th>Ставка, %</th><th>Зміна</th></tr>"
            "<tr><td>з 24.01.2025</td><td>14,50</td><td>1,00</td></tr>"
            "<tr><td>з 13.12.2024 по 23.01.2025</td><td>13,50</td><td>0,00</td></tr>"
            "<tr><td>Примітка</td><td>–</td><td></td></tr>")
    pages = _pages(spark, "https://x/ua/policy-rate/", rows)
    daily = bronze.policy_rate_daily_from_pages(pages)
    counts = {r.rate_pct: r["count"] for r in daily.groupBy("rate_pct").count().collect()}
    assert daily.count() == 365 and counts == {13.5: 23, 14.5: 342}
    later = bronze.policy_rate_daily_from_pages(pages, since_year=2025)
    assert later.count() == 342


def test_inflation_grid(spark):
    head = "".join(f"<th>{m}</th>" for m in ["Рік"] + dates.MONTHS_UA + ["За рік"])
    cells = ["2025", "101,2", "100,8"] + [""] * 10 + ["102,0"]
    body = "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    pages = _pages(spark, "https://x/ua/inflation/", f"<tr>{head}</tr>{body}")
    got = [(r.date_s, r.inflation, r.month)
           for r in bronze.inflation_monthly_from_pages(pages).orderBy("month").collect()]
    assert got == [("01.01.2025", 101.2, 1), ("01.02.2025", 100.8, 2)]


def test_scalars(spark):
    df = spark.createDataFrame([(" 02  М’ЯСО\t«Х» ",)], "s string")
    assert df.select(text.normalize_label("s")).first()[0] == "02 м'ясо 'х'"
    codes = spark.createDataFrame([(v,) for v in ["01 a", "1 a", " 1 a", " 12 a", "  12 a",
                                                  "101 a"]], "s string")
    assert [r[0] for r in codes.select(text.product_code("s")).collect()] == \
        ["01", "01", "01", "01", "00", "10"]
    names = spark.createDataFrame([("a/t_01_2025.xlsx",), ("t_02_25.xlsx",), ("notes.xlsx",)],
                                  "s string")
    assert [r[0] for r in names.select(dates.period_from_filename("s")).collect()] == \
        ["2025-01", "2025-02", "unknown"]
    comma = spark.createDataFrame([("1 234,5",), ("-",)], "s string")
    assert [r[0] for r in comma.select(text.parse_decimal_comma("s")).collect()] == [1234.5, None]
    nums = spark.createDataFrame([(v,) for v in [" 12 ", "1e3", "1,5", "1 234", "-", "1d", "NaN"]],
                                 "s string")
    assert [r[0] for r in nums.select(text.coerce_numeric("s")).collect()] == \
        [12.0, 1000.0, None, None, None, None, None]
    dts = spark.createDataFrame([("з 24.01.2025 по 06.03.2025",), ("31.02.2025",)], "s string")
    assert [r[0] for r in dts.select(dates.extract_first_date("s")).collect()] == \
        [D(2025, 1, 24), None]


def test_slice_upsert_and_new_periods(spark):
    schema = "k string, v string"
    t = spark.createDataFrame([("2024", "a"), ("2025", "b"), ("2025", "c")], schema)
    b = spark.createDataFrame([("2025", "d")], schema)
    assert sorted(loads.replace_slice(t, b, "k", "2025").collect()) == \
        sorted(spark.createDataFrame([("2024", "a"), ("2025", "d")], schema).collect())
    t = spark.createDataFrame([("1", "a"), ("2", "b"), (None, "c")], schema)
    b = spark.createDataFrame([("2", "x"), ("2", "y"), (None, "z")], schema)
    got = sorted(loads.upsert_by_key(t, b, ["k"]).collect(), key=str)
    want = sorted(spark.createDataFrame([("1", "a"), (None, "c"), ("2", "x"), ("2", "y"),
                                         (None, "z")], schema).collect(), key=str)
    assert got == want
    t = spark.createDataFrame([("Jan", "a")], schema)
    b = spark.createDataFrame([("Jan", "x"), ("Feb", "y")], schema)
    assert sorted(loads.load_new_periods(t, b, "k", ["k"]).collect()) == \
        sorted(spark.createDataFrame([("Jan", "a"), ("Feb", "y")], schema).collect())


def test_html_table_cells_first_table_only(spark):
    from macrotrade.sources.html import extract_html_table
    html = ("<p>x</p><table><tr><th> A </th><th>B&amp;C</th></tr>"
            "<tr><td><b>1</b>,5</td><td></td></tr></table><table><tr><td>2nd</td></tr></table>")
    pages = spark.createDataFrame([(1, "u", TS, html), (2, "v", TS, "<p>none</p>")],
                                  schemas.TABLE_PAGES)
    got = [(r.page_id, r.row_idx, list(r.cells))
           for r in extract_html_table(pages).orderBy("page_id", "row_idx").collect()]
    assert got == [(1, 0, ["A", "B&C"]), (1, 1, ["1,5", ""])]


def test_model_checks_counts(spark):
    from macrotrade.operators.checks import TableChecks, run_checks, write_checked
    t = spark.createDataFrame([(1, None, "a"), (1, 2, None), (None, 3, "c")],
                              "k int, x int, y string")
    parent = spark.createDataFrame([(2,)], "x int")
    spec = TableChecks("t", not_null=["k", "x", "y"], unique=[["k"]], relationships=[("x", "p", "x")])
    discard = lambda df: df.write.format("noop").mode("overwrite").save()
    nulls = write_checked(t, spec, discard)
    assert write_checked(t.limit(0), spec, discard) == {"k": 0, "x": 0, "y": 0}
    got = {(r.table_name, r.check, r.columns): r.failures
           for r in run_checks(spark, {"t": t, "p": parent}, [spec], {"t": nulls}).collect()}
    assert got == {("t", "not_null", "k"): 1, ("t", "not_null", "x"): 1,
                   ("t", "not_null", "y"): 1, ("t", "unique", "k"): 1,
                   ("t", "relationship", "x"): 1}
