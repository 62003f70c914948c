"""Which tokens of two tokenizers cover the same bytes, and which pairs of ids do so most.

Both tokenizations of a text are sparse incidence matrices of tokens and bytes. The
product of the first with the transpose of the second, formed row by row, links every
two tokens that overlap. Offsets where both end a token cut the text into groups; the
product of the two incidence matrices of tokens and groups links tokens that share one.

Neither tokenizer lets a token reach over a single space between two words. So a text is
cut there, and the parts of a worker's texts are tokenized and linked once each.

A text counts as having no tokens when it is null or empty, or when a tokenizer does not
give its bytes back. Very long texts are processed whole; repeated rows count each.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written
from macrotrade.llm.pieces import tokenizer_path
from macrotrade.session import ship_package

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs of ids that make up more than one in this many links are common; there can't be more of them.
COMMON_PAIRS = 1_000_000
#: Links remembered before a worker starts anew, to bound its memory.
MOST_LINKS = 2_000_000
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class Incidence(NamedTuple):
    """A sparse matrix of zeros and ones: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.bincount(self.columns, minlength=width)
        return Incidence(np.append(0, np.cumsum(sizes)), rows[np.argsort(self.columns, kind="stable")])


def product(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the entries of ``left`` times ``right`` that aren't zero.

    Each row of the product gathers the rows of ``right`` that the row's ones name.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    before = np.cumsum(sizes) - sizes
    columns = right.columns[np.repeat(right.starts[left.columns] - before, sizes) + np.arange(sizes.sum())]
    width = int(columns.max(initial=0)) + 1
    entries = np.sort(rows * width + columns, kind="stable")
    return np.divmod(entries[np.diff(entries, prepend=-1) > 0], width)


def covering(lengths: np.ndarray) -> Incidence:
    """Tokens by bytes, for tokens of these lengths that follow each other."""
    return Incidence(np.append(0, np.cumsum(lengths)), np.arange(lengths.sum()))


def byte_of_character() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Two tokenizations of the parts of texts, remembered as they are first met."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.bytewise = Tokenizer.from_file(byte_path)
        self.bytewise.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        byte_of = byte_of_character()
        special = {t.content for t in self.bytewise.get_added_tokens_decoder().values()}
        vocabulary = self.bytewise.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = token.encode() if token in special else bytes(map(byte_of.__getitem__, token))
        named = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(named)]
        if any(re.search("[^▁]▁", p) for p in named):
            raise ValueError(f"{piece_path}: its pieces reach from one word into the next")
        self.first = self.pieces.encode("a")
        self.sizes = [np.array([len(x) for x in b]) for b in (self.bytes_a, self.bytes_b)]
        # An id with the sign after it: the next id of the group, the other tokenizer's ids, the next group.
        self.said = [np.array([f"{i}{sign}".encode() for sign in (",", after) for i in range(len(b))], object)
                     for b, after in ((self.bytes_a, "|"), (self.bytes_b, ";"))]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.totals = np.zeros((0, 6), np.int64)  # tokens of either, groups, links, group links, whether bytes differ
        self.starts, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = [e.ids for e in self.bytewise.encode_batch_fast(parts, add_special_tokens=False)]
        # With a letter before it, a part keeps its own leading space.
        b = [ids[len(self.first):] for ids in self.pieces.encode(["a" + p for p in parts], num_threads=1)]
        return a, b

    def learn(self, parts: list[str]) -> None:
        """Tokenize and link parts that are new, all in one pair of matrices."""
        a, b = self.encode(parts)
        differ = np.array([b"".join(map(self.bytes_a.__getitem__, x)) != (own := p.encode())
                           or b"".join(map(self.bytes_b.__getitem__, y)) != own for p, x, y in zip(parts, a, b)], bool)
        a, b = ([[] if bad else ids for ids, bad in zip(each, differ)] for each in (a, b))
        (part_a, id_a), (part_b, id_b) = map(flat, (a, b))
        len_a, len_b = self.sizes[0][id_a], self.sizes[1][id_b]
        n_bytes = int(len_a.sum())
        row, column = product(covering(len_a), covering(len_b).transposed(n_bytes))
        ends_a, ends_b = np.cumsum(len_a), np.cumsum(len_b)
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        shared, _ = product(Incidence(np.arange(len(id_a) + 1), group_a),
                            Incidence(np.arange(len(id_b) + 1), group_b).transposed(len(cuts)))
        count = lambda where: np.bincount(where, minlength=len(parts))
        last_a, last_b = np.isin(ends_a, cuts), np.isin(ends_b, cuts)
        links = count(part_a[row])
        # In each group the first tokenizer's ids stand before the second's.
        said = np.empty(len(id_a) + len(id_b), object)
        said[np.arange(len(id_a)) + np.searchsorted(group_b, group_a)] = self.said[0][id_a + last_a * len(self.bytes_a)]
        said[np.arange(len(id_b)) + np.searchsorted(group_a, group_b, "right")] = \
            self.said[1][id_b + last_b * len(self.bytes_b)]
        ends = np.cumsum(count(part_a) + count(part_b))
        said = said.tolist()
        self.groups += [b"".join(said[i:j]) for i, j in zip([0, *ends[:-1]], ends)]
        self.number.update(zip(parts, range(len(self.number), len(self.number) + len(parts))))
        self.totals = np.concatenate([self.totals, np.stack(
            [count(part_a), count(part_b), count(part_a[last_a]), links, count(part_a[shared]), differ], axis=1)])
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(links) - links)
        self.links = np.append(self.links, id_a[row] * len(self.bytes_b) + id_b[column])

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """Per text its tokens, groups and links in numbers, its groups' digest and its linked ids."""
        if len(self.links) > MOST_LINKS:
            self.forget()
        parts = [[" " + p for p in BETWEEN_WORDS.split(t)] if t else [] for t in texts]
        new = list(set().union(*parts).difference(self.number))
        if new:
            self.learn(new)
        out = []
        for own in parts:
            at = np.fromiter(map(self.number.__getitem__, own), np.int64, len(own))
            totals = self.totals[at].sum(axis=0)
            if not own or totals[5]:
                out.append((0, 0, 0, 0, 0, "", b""))
                continue
            digest = hashlib.sha256(b"".join(map(self.groups.__getitem__, at.tolist()))[:-1]).hexdigest()
            sizes = self.totals[at, 3]
            before = np.cumsum(sizes) - sizes
            links = self.links[np.repeat(self.starts[at] - before, sizes) + np.arange(sizes.sum())]
            out.append((*totals[:5].tolist(), digest, links.astype(self.stored).tobytes()))
        return pd.DataFrame(out, columns=["n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups_sha256", "links"])

    @property
    def stored(self) -> str:
        return link_type(len(self.bytes_a), len(self.bytes_b))


def link_type(ids_a: int, ids_b: int) -> str:
    """The smallest type that holds every pair of ids as one number."""
    return "<u4" if ids_a * ids_b < 1 << 32 else "<i8"


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """List number and value of every id."""
    return (np.repeat(np.arange(len(ids)), [len(x) for x in ids]),
            np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids))))


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """This process's ``Aligner`` for two tokenizer files."""
    return Aligner(byte_path, piece_path)


def aligned(text: Column, paths: tuple[str, str]) -> Column:
    """A text's tokens under both files, linked; ``links`` packs the linked ids as numbers."""
    @F.pandas_udf("struct<n_a: long, n_b: long, n_groups: long, n_links: long, n_group_links: long, "
                  "groups_sha256: string, links: binary>")
    def align(texts: pd.Series) -> pd.DataFrame:
        texts = [None if t is None else t.decode("utf-8", "replace") for t in texts]
        return pd.concat([aligner(*paths).align(texts[i:i + 200]) for i in range(0, max(1, len(texts)), 200)])

    return align(text.cast("binary"))


def count_pairs(stored: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packed links to pairs of ids, with the number of links that have each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                links = np.frombuffer(b"".join(batch.column(0).slice(i, 2000).to_pylist()), stored)
                pair, n = np.unique(links, return_counts=True)
                yield pa.record_batch([pa.array(pair.astype(np.int64)), pa.array(n)], ["pair", "n"])
    return run


def known_sums(links: Column, common: DataFrame, stored: str) -> Column:
    """Sums over a text's links of common pairs, and its other pairs as (pair, times)."""
    table = common.orderBy("pair").toArrow()
    known = common.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    @F.pandas_udf("struct<n_best: long, count_sum: long, others: array<struct<pair: long, times: long>>>")
    def look_up(packed: pd.Series) -> pd.DataFrame:
        pairs, n, best = known.value
        out = []
        for one in packed:
            pair, times = np.unique(np.frombuffer(one, stored).astype(np.int64), return_counts=True)
            at = np.searchsorted(pairs, pair)
            met = at < len(pairs)
            met[met] = pairs[at[met]] == pair[met]
            at = at[met]
            out.append(((times[met] * best[at]).sum(), (times[met] * n[at]).sum(),
                        [{"pair": p, "times": t} for p, t in zip(pair[~met].tolist(), times[~met].tolist())]))
        return pd.DataFrame(out, columns=["n_best", "count_sum", "others"])

    return look_up(links)


def link_tokens(docs: DataFrame, columns: Sequence[str], text: str = "text", byte_path: str | None = None,
                piece_path: str | None = None, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` of its ``columns``, with how its two tokenizations relate.

    ``n_a`` and ``n_b`` count the tokens of a space and the text under the byte-level and
    the piece file, ``n_groups`` the groups, ``n_links`` the overlapping and
    ``n_group_links`` the group-sharing pairs of tokens. A pair of ids counts as often as
    ``docs`` have it linked; ``count_sum`` adds that up over a text's links, ``n_best``
    are its links whose pair is the most frequent of its second id. ``groups_sha256`` is
    the digest of the groups' ids. An empty table gives an empty result.

    Few pairs make up most links. These are broadcast, of which there can be at most
    ``common_pairs`` at any size of the corpus; the others are shuffled to meet their counts.
    """
    ship_package(docs.sparkSession)
    paths = byte_path or tokenizer_path(name=BYTE_FILE), piece_path or tokenizer_path(name=PIECE_FILE)
    ids = aligner(*paths)
    n_ids, stored = len(ids.bytes_b), ids.stored
    linked = written(docs.select(F.monotonically_increasing_id().alias("at"),
                                 F.struct(*[F.col(c) for c in columns]).alias("row"), aligned(F.col(text), paths).alias("found"))
                     .select("at", "row", "found.*"), "token-links")
    counts = written(linked.select("links").mapInArrow(count_pairs(stored), "pair long, n long")
                     .groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    second = (F.col("pair") % n_ids).alias("second")
    highest = counts.groupBy(second).agg(F.max("n").alias("highest"))
    pairs = written(counts.withColumn("second", second).join(F.broadcast(highest), "second")
                    .select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")), "pairs")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * common_pairs > total
    summed = written(linked.select("at", known_sums(F.col("links"), pairs.filter(is_common), stored).alias("sums"))
                     .select("at", "sums.*"), "link-sums")
    others = (summed.select("at", F.inline("others")).join(pairs.filter(~is_common), "pair")
              .groupBy("at").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"),
                                 F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    plus = lambda one, more: (F.col(one) + F.coalesce(more, F.lit(0))).alias(one)
    return (linked.drop("links").join(summed.drop("others"), "at").join(others, "at", "left")
            .select("row", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"),
                    plus("count_sum", "more_sum"), "groups_sha256", "n_group_links"))
