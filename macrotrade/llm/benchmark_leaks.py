"""Benchmark passages inside documents, found by shared q-grams and banded alignment.

A passage of m characters that occurs in a text with up to k edits still shares at
least m + 1 - q * (k + 1) of its q-grams with it, and these lie within k diagonals
of each other (the q-gram lemma). So shared q-grams are counted in overlapping bands
of diagonals, and only bands that reach the bound are aligned.

Texts are compared by their letters and digits alone, in lower case, so that layout
and punctuation do not hide a passage. Passages shorter than one q-gram must occur as
whole words, without edits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written
from macrotrade.session import ship_package

Q = 8  # one machine word
EDIT_RATE = 0.1
BLOCK_CHARS = 8_000_000
PIECE_BYTES = 2_000_000
HITS_AT_ONCE = 2_000_000

KEEP = bytes(c for c in range(256) if c >= 128 or chr(c).isalnum())
DROP = bytes(c for c in range(256) if c not in KEEP)
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SPACED = bytes(c if c in KEEP else 32 for c in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def squeeze(text: str | None) -> bytes:
    """Letters and digits of a text in lower case, as UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(LOWER, DROP)


def whole_words(text: str | None) -> list[bytes]:
    """The runs of letters and digits of a text in lower case, as UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(SPACED).split()


def grams(data: bytes) -> np.ndarray:
    """The q-gram that starts at every byte, as a number."""
    n = max(0, len(data) - Q + 1)
    return np.ndarray(n, "<u8", data, strides=(1,)).copy() if n else np.zeros(0, "<u8")


class Passages:
    """Search index of some benchmark passages; those without a letter or digit never match."""

    def __init__(self, items: Iterable[tuple[int, str | None]], edit_rate: float = EDIT_RATE):
        kept = []
        # Short passages by their number of words, then by these.
        self.short: dict[int, dict[tuple[bytes, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, text in items:
            if len(data := squeeze(text)) >= Q:
                kept.append((i, data))
            elif words := whole_words(text):
                self.short[len(words)][tuple(words)].append(i)
        self.short = {n: dict(of) for n, of in self.short.items()}
        self.ids = [i for i, _ in kept]
        self.texts = [b for _, b in kept]
        self.sizes = np.array([len(b) for b in self.texts], np.int64)
        # No more edits than leave one shared q-gram to count.
        self.edits = np.minimum((self.sizes * edit_rate).astype(np.int64), (self.sizes - Q) // Q)
        self.least = self.sizes + 1 - Q * (self.edits + 1)
        codes = [grams(b) for b in self.texts]
        code = np.concatenate([np.zeros(0, "<u8"), *codes])
        order = np.argsort(code, kind="stable")
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(c)) for c in codes)])[order]
        self.codes, first = np.unique(code[order], return_index=True)
        self.first = np.append(first, len(code))
        self.shift = np.uint64(64 - max(10, int(len(code) * 16).bit_length()))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[(self.codes * MIX) >> self.shift] = True

    def hits(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Passage and diagonal of every q-gram that ``data`` shares with a passage, some at a time."""
        code = grams(data)
        at = np.flatnonzero(self.seen[(code * MIX) >> self.shift])
        slot = np.searchsorted(self.codes, code[at])
        slot[slot == len(self.codes)] = 0
        real = self.codes[slot] == code[at] if len(self.codes) else np.zeros(0, bool)
        at, slot = at[real], slot[real]
        times = self.first[slot + 1] - self.first[slot]
        parts = np.flatnonzero(np.diff(np.cumsum(times) // HITS_AT_ONCE)) + 1
        for at, slot, times in zip(*(np.split(x, parts) for x in (at, slot, times))):
            entry = np.repeat(self.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
            yield self.item[entry], np.repeat(at, times) - self.offset[entry]

    def regions(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Passages and first diagonals of the bands that share enough q-grams.

        Bands are 2 * (edits + 1) diagonals wide and start every edits + 1, so one of
        them holds all q-grams of an occurrence. Only their counts are kept, so a phrase
        that many passages share takes little memory.
        """
        longest = int(self.sizes.max(initial=0))
        stride = len(data) + longest + 2
        bands = [np.unique(item * stride + (diagonal + longest) // (self.edits[item] + 1), return_counts=True)
                 for item, diagonal in self.hits(data)]
        every, own = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*bands)) if bands else (np.zeros(0, np.int64),) * 2
        keys, place = np.unique(every, return_inverse=True)
        counts = np.bincount(place, own, len(keys)).astype(np.int64)
        # A band holds the counts of its own step and of the next one.
        following = np.searchsorted(keys, keys + 1)
        both = counts + np.where(np.append(keys, -1)[following] == keys + 1, np.append(counts, 0)[following], 0)
        alone = np.append(keys, -1)[np.searchsorted(keys, keys - 1)] != keys - 1
        item, band = np.divmod(keys, stride)
        enough = (both >= self.least[item]) | alone & (counts >= self.least[item])
        item, band = item[enough], band[enough]
        return item, band * (self.edits[item] + 1) - longest

    def align(self, data: bytes, item: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each passage into a part of ``data``, and where it ends.

        Only the band of diagonals from ``low`` on is filled. All candidates are
        aligned side by side, one passage character at a time.
        """
        sizes = self.sizes[item]
        low = low - self.edits[item]
        column = np.arange(int((4 * self.edits[item] + 2).max()), dtype=np.int32)
        text = np.frombuffer(data, np.uint8)
        pattern = np.zeros((int(sizes.max()), len(item)), np.uint8)
        for row, i in enumerate(item):
            pattern[:sizes[row], row] = np.frombuffer(self.texts[i], np.uint8)
        far = np.int32(1 << 20)
        cost = np.zeros((len(item), len(column)), np.int32)
        skipped = np.full_like(cost, far)
        best, end = np.full(len(item), far), np.zeros(len(item), np.int64)
        first = low[:, None] + column
        for row, letters in enumerate(pattern):
            at = first + row
            inside = (at >= 0) & (at < len(text))
            other = text.take(at, mode="clip") != letters[:, None]
            skipped[:, :-1] = cost[:, 1:] + 1
            cost = np.minimum(np.where(inside, cost + other, far), skipped)
            cost = np.minimum.accumulate(cost - column, axis=1) + column
            if (done := sizes == row + 1).any():
                best[done] = cost[done].min(axis=1)
                end[done] = low[done] + row + cost[done].argmin(axis=1)
        return best, end

    def short_in(self, text: str | None) -> list[tuple[int, int]]:
        """(passage id, 0) of every short passage that a text holds."""
        words = whole_words(text) if self.short else []
        return [(i, 0) for n, of in self.short.items()
                for run in of.keys() & set(zip(*(words[k:] for k in range(n)))) for i in of[run]]

    def search(self, texts: Iterable[str | None]) -> list[list[tuple[int, int]]]:
        """For each text, (passage id, edits) of every passage it holds within its budget."""
        texts = list(texts)
        data = [squeeze(t) for t in texts]
        found: list[dict[int, int]] = [{} for _ in data]
        # Texts are searched joined; no passage can afford to cross the gap between two.
        gap = b"\0" * (int(self.edits.max(initial=0)) + Q)
        for rows in pieces(data) if self.ids else ():
            starts = np.cumsum([0, *(len(data[r]) + len(gap) for r in rows[:-1])])
            joined = gap.join(data[r] for r in rows)
            item, low = self.regions(joined)
            for i in range(0, len(item), 256):
                part = item[i:i + 256]
                edits, end = self.align(joined, part, low[i:i + 256])
                owner = np.searchsorted(starts, end, "right") - 1
                for j, d, r in zip(part.tolist(), edits.tolist(), owner.tolist()):
                    if d <= self.edits[j]:
                        hits = found[rows[max(r, 0)]]
                        hits[j] = min(d, hits.get(j, d))
        return [[(self.ids[j], d) for j, d in sorted(hits.items())] + self.short_in(t) for hits, t in zip(found, texts)]


def pieces(data: list[bytes]) -> Iterator[list[int]]:
    """Runs of row numbers whose texts together have about ``PIECE_BYTES``."""
    rows, size = [], 0
    for r, b in enumerate(data):
        rows.append(r)
        size += len(b)
        if size >= PIECE_BYTES:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, str | None]]]:
    """The benchmark's passages in blocks of at most ``BLOCK_CHARS`` or one passage."""
    block, size = [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        if block and size + len(row[1] or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def searches(text: Column, benchmark: DataFrame, item: str, passage: str, edit_rate: float) -> Iterator[Column]:
    """For each block of the benchmark, the array of (item_id, edits) that a text holds of it."""
    spark = benchmark.sparkSession
    ship_package(spark)

    def search(index) -> Column:
        @F.pandas_udf("array<struct<item_id: long, edits: int>>")
        def find(texts: pd.Series) -> pd.Series:
            return pd.Series([[{"item_id": i, "edits": e} for i, e in row]
                              for row in index.value.search(texts)], dtype=object)
        return find(text)

    for block in blocks(benchmark, item, passage):
        yield search(spark.sparkContext.broadcast(Passages(block, edit_rate)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, columns: Sequence[str], text: str = "text",
               item: str = "item_id", passage: str = "text", edit_rate: float = EDIT_RATE) -> DataFrame:
    """The benchmark passages in ``docs``: struct ``row`` of ``columns``, ``item_id`` and ``edits``.

    The benchmark is a query set: each of its blocks is searched for in every text, by
    tasks of its own, so that a worker holds one block at a time. Null and empty passages
    and texts match nothing; repeated passages and rows are each reported. Texts of any
    length are searched whole. Without documents or passages there are no rows.
    """
    row = F.struct(*columns).alias("row")
    return reduce(DataFrame.union, [docs.select(row, F.inline(found))
                                    for found in searches(F.col(text), benchmark, item, passage, edit_rate)])


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage; of a large benchmark, block after block."""
    rows = docs.select(F.struct("*").alias("row"))
    for i, found in enumerate(searches(F.col(f"row.{text}"), benchmark, "item_id", "text", EDIT_RATE)):
        rows = written(rows, "clean") if i else rows
        rows = rows.withColumn("leaks", found).filter(F.size("leaks") == 0).select("row")
    return rows.select("row.*")
