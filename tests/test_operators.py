"""Small hand-built cases for the general-purpose operators."""

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from macrotrade.functions import dates
from macrotrade.operators import loads, relational, sheets
from macrotrade.sources import workbooks

TS = dt.datetime(2025, 1, 5, 9, 0)


def test_projection_filters_and_periods(spark):
    df = spark.createDataFrame([(2023, "a", 1.0), (2024, None, 2.0), (2025, "c", None)],
                               "year int, name string, v double")
    assert relational.project_rename(df, {"name": "label", "v": "value"}).columns == \
        ["label", "value"]
    assert relational.drop_missing(df, ["name", "v"]).count() == 1
    assert [r.year for r in relational.filter_years(df, "year", 2024).collect()] == [2024, 2025]
    assert [r.year for r in relational.filter_years(df, "year", None, 2023).collect()] == [2023]
    target = spark.createDataFrame([(2023,), (None,)], "year int")
    # A null period in the target does not hide every batch row (unlike NOT IN).
    assert sorted(r.year for r in relational.anti_join_periods(df, target, "year").collect()) == \
        [2024, 2025]
    assert relational.distinct_rows(df.unionByName(df), ["year"]).count() == 3


def test_append_and_replace(spark):
    folder = tempfile.mkdtemp(prefix="append-")
    df = spark.range(3)
    loads.append_table(df, folder)
    loads.append_table(df, folder)
    assert spark.read.parquet(folder).count() == 6
    loads.replace_table(df, folder)
    assert spark.read.parquet(folder).count() == 3


def test_sheet_helpers(spark):
    rows = spark.createDataFrame(
        [("s9/t_03_24.xls", TS, 0, ["title", None]), ("s9/t_03_24.xls", TS, 1, [" ВСЬОГО:", "5"]),
         ("s9/t_03_24.xls", TS, 2, ["A", "1"]), ("s9/other.xls", TS, 0, ["x", "y"])],
        "source_file string, landed_at timestamp_ntz, row_idx long, cells array<string>")
    cut = sheets.cut_at_marker(rows)
    assert sorted((r.source_file, r.row_idx) for r in cut.collect()) == \
        [("s9/t_03_24.xls", 1), ("s9/t_03_24.xls", 2)]
    named = sheets.name_by_position(cut, ["label", None]).select("label").collect()
    assert sorted(r.label for r in named) == [" ВСЬОГО:", "A"]
    tagged = {r.source_file: (r.series, r.period, r.year, r.date)
              for r in sheets.tag_source(rows).collect()}
    assert tagged["s9/t_03_24.xls"] == ("s9", "2024-03", 2024, dt.date(2024, 3, 1))
    assert tagged["s9/other.xls"] == ("s9", "unknown", None, None)
    both = sheets.union_files([rows.select("source_file"), rows.select("row_idx")])
    assert both.columns == ["source_file", "row_idx"] and both.count() == 8


def test_unpivot_months_keeps_nulls(spark):
    wide = spark.createDataFrame([(2025, "101,2", None, "102,0")],
                                 "year int, `січень` string, `лютий` string, `За рік` string")
    long = sheets.unpivot_months(wide, "year")
    got = sorted(((r.month_ua, r.value) for r in long.collect()), key=str)
    assert got == sorted([("січень", "101,2"), ("лютий", None)], key=str)


def test_date_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 17, 13, 5),)], "t timestamp_ntz")
    r = df.select(dates.truncate_date("t", "month").alias("m"), dates.truncate_date("t", "day")
                  .alias("d"), dates.truncate_date("t", "year").alias("y")).first()
    assert (r.m, r.d, r.y) == (dt.date(2025, 2, 1), dt.date(2025, 2, 17), 2025)
    f = df.select(dates.format_period(F.to_date("t"), "dotted").alias("s"),
                  dates.format_period(F.to_date("t"), "month").alias("p")).first()
    assert (f.s, f.p) == ("17.02.2025", "2025-02")


def _xlsx(rows):
    """A minimal one-sheet workbook with shared strings, built for the test."""
    strings = sorted({v for r in rows for v in r if v is not None})
    idx = {v: i for i, v in enumerate(strings)}
    sheet = "".join(
        f'<row r="{i + 1}">' + "".join(
            f'<c r="{chr(65 + j)}{i + 1}" t="s"><v>{idx[v]}</v></c>'
            for j, v in enumerate(r) if v is not None) + "</row>" for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   '2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(
            f"<si><t>{v}</t></si>" for v in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")
    return buf.getvalue()


def test_read_sheet_rows_from_files(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    with open(os.path.join(folder, "t_01_2025.xlsx"), "wb") as fh:
        fh.write(_xlsx([["Звіт", None, None], [" ВСЬОГО:", "10", "20"], ["ЛИТВА", None, "3"]]))
    with open(os.path.join(folder, "t_02_25.xls"), "wb") as fh:
        fh.write(b"not a real legacy workbook: made up for the test")
    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip: made up for the test")
    decoded = workbooks.read_sheet_rows(spark, folder)
    good, bad = workbooks.split_decoded(decoded)
    rows = sorted((r.row_idx, list(r.cells)) for r in good.collect())
    assert rows == [(0, ["Звіт", None, None]), (1, [" ВСЬОГО:", "10", "20"]),
                    (2, ["ЛИТВА", None, "3"])]
    assert sorted(os.path.basename(r.source_file) for r in bad.collect()) == \
        ["broken.xlsx", "t_02_25.xls"]


def test_sort_rows_binary_and_ukrainian(spark):
    df = spark.createDataFrame([("ЄГИПЕТ",), ("АВСТРІЯ",), (None,), ("ІТАЛІЯ",), ("БЕЛЬГІЯ",)],
                               "country string")
    assert [r.country for r in relational.sort_rows(df, ["country"]).collect()] == \
        ["ЄГИПЕТ", "ІТАЛІЯ", "АВСТРІЯ", "БЕЛЬГІЯ", None]
    assert [r.country for r in relational.sort_rows(df, ["country"], "uk").collect()] == \
        ["АВСТРІЯ", "БЕЛЬГІЯ", "ЄГИПЕТ", "ІТАЛІЯ", None]
