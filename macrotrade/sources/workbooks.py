"""Workbook bytes to ordered sheet rows, decoded on the executors.

Each partition decodes its files in ``mapInPandas``: Office Open XML workbooks with
the standard library (zip + XML). Any other file, legacy ``.xls`` workbooks included,
yields one row with its ``error`` and no cells, so the load can quarantine it instead
of failing.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrotrade.session import ship_package
from macrotrade.sources.tables import landed

DECODED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _number(text: str) -> str:
    """The shortest text of a stored number; files may hold 17 digits of it."""
    value = float(text)
    return str(int(value)) if value.is_integer() and abs(value) < 1e15 else repr(value)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError("first sheet not found")


def _elements(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """Each ``tag`` element of a part in order, forgotten once the next one is read."""
    with z.open(part) as stream:
        steps = ET.iterparse(stream, events=("start", "end"))
        parents: list[ET.Element] = []
        for event, element in steps:
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == f"{{{_NS['m']}}}{tag}":
                yield element
                parents[-1].remove(element)


def _row_cells(row: ET.Element, shared: Sequence[str]) -> dict[int, str | None]:
    """A sheet row's cell texts by column."""
    cells: dict[int, str | None] = {}
    column = 0
    for c in row.findall("m:c", _NS):
        ref = c.get("r")
        column = _col_index(_REF.match(ref).group(1)) if ref else column
        kind, v = c.get("t"), c.find("m:v", _NS)
        if kind == "inlineStr":
            cells[column] = _text(c.find("m:is", _NS))
        elif v is None:
            cells[column] = None
        elif kind == "s":
            cells[column] = shared[int(v.text)]
        else:
            cells[column] = _number(v.text) if kind in (None, "n") else v.text
        column += 1
    return cells


def decode_xlsx(content: bytes) -> Iterator[list[str | None]]:
    """Cell texts of the first sheet, one list per row, padded to the sheet's width.

    Row positions follow the sheet: rows missing from the file come back as all-null
    rows, so a row's index is its position in the sheet. The sheet is read twice, row by
    row: once for its width, which also finds any damage before the first row is given.
    Only the workbook's distinct texts are kept in memory.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in z.namelist() else []
        sheet, width = _first_sheet_path(z), 0
        for row in _elements(z, sheet, "row"):
            span = row.get("spans")
            width = max(width, 1 + max(_row_cells(row, shared), default=-1), int(span.split(":")[1]) if span else 0)
        at = 0
        for row in _elements(z, sheet, "row"):
            place = int(row.get("r", at + 1)) - 1
            for _ in range(at, place):
                yield [None] * width
            cells = _row_cells(row, shared)
            yield [cells.get(i) for i in range(width)]
            at = place + 1


def decode_workbook(content: bytes) -> Iterator[list[str | None]]:
    """Cell texts of a workbook; its format shows in its first bytes, not in its name."""
    if content.startswith(b"PK"):
        return decode_xlsx(content)
    if content.startswith(b"\xd0\xcf\x11\xe0"):
        raise ValueError("legacy .xls workbook")
    raise ValueError("not a workbook" if content else "empty file")


def decode_workbooks(files: DataFrame, batch_rows: int = 5000) -> DataFrame:
    """``(source_file, landed_at, row_idx, cells, error)`` for every row of every workbook.

    ``files`` has ``source_file``, ``landed_at`` and ``content``. Rows leave a task
    ``batch_rows`` at a time, so its memory doesn't grow with the sheets.
    """
    def rows(batches):
        for batch in batches:
            for name, landed_at, content in batch.itertuples(index=False):
                at = 0
                try:
                    grid = decode_workbook(bytes(content or b""))
                    while some := list(islice(grid, batch_rows)):
                        yield pd.DataFrame({"source_file": name, "landed_at": landed_at,
                                            "row_idx": pd.Series(range(at, at + len(some)), dtype="Int64"),
                                            "cells": pd.Series(some, dtype="object"), "error": None})
                        at += len(some)
                except Exception as exc:  # a bad file becomes one error row
                    yield pd.DataFrame({"source_file": name, "landed_at": landed_at, "row_idx": pd.Series([None], dtype="Int64"),
                                        "cells": pd.Series([None], dtype="object"), "error": f"{type(exc).__name__}: {exc}"})

    ship_package(files.sparkSession)
    return files.select("source_file", "landed_at", "content").mapInPandas(rows, DECODED_SCHEMA)


def read_sheet_rows(spark: SparkSession, location: str,
                    pattern: str = "*.xls*") -> DataFrame:
    """Decode every workbook under ``location`` (Spark's ``binaryFile`` source)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(location))
    return decode_workbooks(files.select(
        F.col("path").alias("source_file"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), "content"))


def decoded_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Decode the landed workbooks; a file that cannot be read gives one row with its error."""
    return decode_workbooks(landed(spark, root, "workbook_files"))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of decoded files, one row per file that failed with its error)."""
    good = decoded.filter(F.col("error").isNull()).drop("error")
    bad = decoded.filter(F.col("error").isNotNull()).select("source_file", "error")
    return good, bad
