"""Workbook bytes to rows; the workbooks are made up for the tests."""

import datetime as dt
import io
import zipfile

from macrotrade import schemas
from macrotrade.sources.workbooks import decode_workbooks, split_decoded

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PARTS = {
    # The data sheet comes first in the workbook but is stored under the second name.
    "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="data" sheetId="2" r:id="r2"/>'
                       '<sheet name="notes" sheetId="1" r:id="r1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                  '<Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                                  '<Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>',
    "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><r><t>two </t></r><r><t>runs</t></r></si></sst>',
    "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
    "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>'
                                '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>0.10000000000000001</v></c></row>'
                                '<row r="3"><c r="B3" t="inlineStr"><is><t>1,5</t></is></c><c r="C3"><v>85</v></c></row>'
                                '</sheetData></worksheet>',
}


def _package():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in PARTS.items():
            z.writestr(name, text)
    return out.getvalue()


def test_rows_come_back_in_place_and_bad_files_as_errors(spark):
    at, good = dt.datetime(2024, 1, 1), _package()
    files = [(1, "a/good.xls", at, good), (2, "a/cut.xlsx", at, good[:200]), (3, "a/empty.xlsx", at, b""),
             (4, "a/page.xlsx", at, b"<html></html>"), (5, "a/old.xlsx", at, b"\xd0\xcf\x11\xe0rest"),
             (6, "a/null.xlsx", at, None)]
    rows, bad = split_decoded(decode_workbooks(spark.createDataFrame(files, schemas.WORKBOOK_FILES)))
    assert [(r.source_file, r.landed_at, r.row_idx, r.cells) for r in rows.orderBy("row_idx").collect()] == [
        ("a/good.xls", at, 0, ["two runs", None, "0.1"]),
        ("a/good.xls", at, 1, [None, None, None]),
        ("a/good.xls", at, 2, [None, "1,5", "85"])]
    errors = {r.source_file: r.error for r in bad.collect()}
    assert set(errors) == {f[1] for f in files[1:]}
    assert "legacy" in errors["a/old.xlsx"] and "empty" in errors["a/null.xlsx"]
