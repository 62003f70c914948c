"""HTML pages to rows, parsed on the executors.

Pages arrive as rows of a table; each partition parses its pages with the
standard library's ``html.parser`` inside ``mapInPandas`` (Arrow batches in,
Arrow batches out). Only the page key and the HTML column enter Python.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrotrade.session import ship_package

TABLE_CELLS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

LINKS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("href", T.StringType()),
    T.StructField("link", T.StringType()),
])


class _TableRows(HTMLParser):
    """Collects the rows of the ``table_idx``-th top-level <table> of a page."""

    def __init__(self, table_idx: int = 0):
        super().__init__(convert_charrefs=True)
        self.table_idx = table_idx
        self.tables_seen = 0
        self.depth = 0          # nesting depth inside the wanted table
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.done = False

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
                return
            if self.tables_seen == self.table_idx:
                self.depth = 1
            self.tables_seen += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if not self.depth:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.depth and self.cell is not None:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).strip())
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None


def parse_table(html: str, table_idx: int = 0) -> list[list[str]]:
    """Rows of cell texts of the ``table_idx``-th table; [] when there is none."""
    p = _TableRows(table_idx)
    p.feed(html or "")
    p.close()
    if p.depth:
        p._close_row()
    return p.rows


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href" and v is not None:
                    self.hrefs.append(v)


def parse_hrefs(html: str) -> list[str]:
    """Every href of an <a> element, character references decoded."""
    p = _Anchors()
    p.feed(html or "")
    p.close()
    return p.hrefs


def extract_html_table(pages: DataFrame, table_idx: int = 0, key: str = "page_id",
                       html_col: str = "html") -> DataFrame:
    """One row per <tr> of each page's ``table_idx``-th table: ``(page_id, row_idx, cells)``.

    Cell text has character references decoded, inner tags removed and
    surrounding whitespace trimmed; an empty cell is ''.
    """
    def rows(batches):
        for pdf in batches:
            out_ids, out_idx, out_cells = [], [], []
            for pid, html in zip(pdf[key], pdf[html_col]):
                for i, r in enumerate(parse_table(html, table_idx)):
                    out_ids.append(int(pid))
                    out_idx.append(i)
                    out_cells.append(r)
            yield pd.DataFrame({"page_id": pd.Series(out_ids, dtype="int64"),
                                "row_idx": pd.Series(out_idx, dtype="int64"),
                                "cells": pd.Series(out_cells, dtype="object")})

    ship_package(pages.sparkSession)
    return pages.select(F.col(key).cast("long").alias(key), html_col).mapInPandas(
        rows, TABLE_CELLS_SCHEMA)


def resolve(url: str, href: str) -> str | None:
    """The absolute address of a link on the page at ``url``; None if either is malformed."""
    try:
        return urljoin(url, href)
    except ValueError:
        return None


def extract_file_links(pages: DataFrame, suffixes=(".xls", ".xlsx"), key: str = "page_id",
                       url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Anchor hrefs ending exactly in one of ``suffixes``, resolved against the page URL.

    The suffix test is case-sensitive and a query string after the extension
    defeats it. One row per anchor; ``link`` is null where the address can't be resolved.
    """
    suffixes = tuple(suffixes)

    def links(batches):
        for pdf in batches:
            ids, hrefs, resolved = [], [], []
            for pid, url, html in zip(pdf[key], pdf[url_col], pdf[html_col]):
                for h in parse_hrefs(html):
                    if h.endswith(suffixes):
                        ids.append(int(pid))
                        hrefs.append(h)
                        resolved.append(resolve(url or "", h))
            yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"),
                                "href": pd.Series(hrefs, dtype="object"),
                                "link": pd.Series(resolved, dtype="object")})

    ship_package(pages.sparkSession)
    return (pages.select(F.col(key).cast("long").alias(key), url_col, html_col)
            .mapInPandas(links, LINKS_SCHEMA))
