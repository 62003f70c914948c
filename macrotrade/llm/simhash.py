"""Near-duplicate documents by SimHash, found with Hamming balls.

Two fingerprints that differ in up to three bits meet half way: there is a value
that one of them reaches by flipping at most one bit and the other by flipping at
most two. Every fingerprint emits the values it can reach, the values are shuffled,
and equal values bring the fingerprints together. Two facts keep the balls small:

* Fingerprints three bits apart differ in parity, so only those with an even number
  of set bits need to flip two.
* Of three differing bits two lie in the same half of the fingerprint, so only pairs
  within a half need to be flipped together.

A value reached by one flip or none is at most one bit away, so everything that meets
there is within three bits of it and is linked to it directly. No pairs inside a
group are formed, however large the group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written
from macrotrade.session import ship_package

SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")

ONE = np.uint64(1)
SINGLE = ONE << np.arange(64, dtype=np.uint64)
# Flips by number: none, one bit, then two bits of the same half.
FLIPS = np.array([0, *SINGLE, *(SINGLE[a] | SINGLE[b] for half in (0, 32)
                                for a in range(half, half + 32) for b in range(a + 1, half + 32))],
                 dtype=np.uint64)
NEAR = 64  # flips up to this number change one bit at most
VALUES_PER_BUCKET = 1_500_000
FINGERPRINTS_PER_TASK = 10_000


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words, repeats included; of all words if fewer."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    runs = zip(*(words[k:] for k in range(size))) if len(words) >= size else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED))
    return np.fromiter(hashes, np.uint64, max(1, len(words) - size + 1))


def majority_bits(groups: list[np.ndarray]) -> np.ndarray:
    """Per group of hashes, the bits set in more than half of them; 0 for none."""
    sizes = np.array([len(g) for g in groups])
    joined = np.concatenate(groups).astype("<u8").view(np.uint8).reshape(-1, 8)
    offset = np.repeat(np.arange(len(groups)) * 256, sizes)
    out = np.zeros((len(groups), 8), np.uint8)
    for k in range(8):
        seen = np.bincount(offset + joined[:, k], minlength=256 * len(groups)).reshape(-1, 256)
        out[:, k] = np.packbits(2 * (seen @ BITS) > sizes[:, None], axis=1, bitorder="little")[:, 0]
    return out.reshape(-1).view("<u8")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles as a long; 0 if it has no words."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        parts = [majority_bits([shingle_hashes(t, shingle) for t in texts.iloc[i:i + 64]])
                 for i in range(0, len(texts), 64)]
        return pd.Series(np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64))

    return simhash(text.cast("binary"))


def _emit(buckets: int):
    """Rows of fingerprints to one packed row per bucket with the values they reach."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for i in range(0, len(every), 4000):
                fp = every[i:i + 4000]
                odd = np.bitwise_count(fp) % 2 == 1
                kinds = [(fp[~odd], np.arange(len(FLIPS))), (fp[odd], np.arange(1, NEAR + 1))]
                value = np.concatenate([(f[:, None] ^ FLIPS[k]).ravel() for f, k in kinds])
                flip = np.concatenate([np.tile(k, len(f)) for f, k in kinds]).astype("<u2")
                bucket = ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint16 if buckets < 65536 else np.uint32),
                                   kind="stable")
                value, flip, bucket = value[order].astype("<u8"), flip[order], bucket[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] + ONE))
                ends = np.append(cuts[1:], len(bucket))
                yield pd.DataFrame({
                    "bucket": bucket[cuts].astype(np.int64),
                    "reached": [value[a:b].tobytes() for a, b in zip(cuts, ends)],
                    "flips": [flip[a:b].tobytes() for a, b in zip(cuts, ends)]})
    return run


def _link(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the fingerprints that meet at a value of this bucket."""
    value = np.frombuffer(b"".join(rows["reached"]), "<u8")
    flip = np.frombuffer(b"".join(rows["flips"]), "<u2")
    order = np.argsort(value)
    value, flip = value[order], flip[order]
    again = value[1:] == value[:-1]
    shared = np.append(again, False) | np.insert(again, 0, False)
    value, flip = value[shared], flip[shared]
    if not len(value):
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    owner, near = value ^ FLIPS[flip], flip <= NEAR
    starts = np.flatnonzero(np.insert(value[1:] != value[:-1], 0, True))
    sizes = np.diff(np.append(starts, len(value)))
    # The centre is a fingerprint at most one bit away; without one nothing is close enough.
    centre = np.repeat(np.minimum.reduceat(np.where(near, owner, ~np.uint64(0)), starts), sizes)
    linked = np.repeat(np.logical_or.reduceat(near, starts), sizes) & (centre != owner)
    pairs = np.unique(np.stack([centre[linked], owner[linked]], axis=1), axis=0)
    return pd.DataFrame({"a": pairs[:, 0].copy().view(np.int64), "b": pairs[:, 1].copy().view(np.int64)})


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` values up to three bits apart."""
    ship_package(fingerprints.sparkSession)
    n = fingerprints.count()
    buckets = n * (len(FLIPS) + NEAR) // 2 // VALUES_PER_BUCKET + 1
    # A fingerprint takes few bytes but reaches hundreds of values.
    spread = fingerprints.repartition(n // FINGERPRINTS_PER_TASK + 1, "fp")
    reached = spread.mapInPandas(_emit(buckets), "bucket long, reached binary, flips binary")
    return reached.groupBy("bucket").applyInPandas(_link, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each ``node`` with its smallest ``root``.

    Every round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until only stars are left.
    """
    links = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .filter("node != root").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("root")).alias("low"))
        larger = (both.join(least, "node").filter("root > node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (larger.join(low, "node").filter("root != low")
                   .select(F.col("root").alias("node"), F.col("low").alias("root")))
        links = written(smaller.union(low).distinct(), "links")


def groups(docs: DataFrame, shingle: int, text: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Each document's ``key`` and ``fp``; each ``fp`` with its group's ``root`` and smallest key."""
    ship_package(docs.sparkSession)
    marked = written(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fp")),
                     "fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("key").alias("first")), "distinct")
    links = close_fingerprints(distinct.select("fp"))
    roots = components(links).select(F.col("node").alias("fp"), "root")
    rooted = distinct.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return marked, rooted.join(firsts, "root").select("fp", "root", "component")


def near_duplicates(docs: DataFrame, shingle: int = 3, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Each document's ``key``, ``fp`` and ``component``, the smallest key it links to.

    Documents link when their fingerprints differ in at most three bits. Texts without
    words, null ones included, share the fingerprint 0 and link like any other. Very long
    texts are read whole. Rows with a null key take part but are never the smallest;
    repeated rows are one row each.
    """
    marked, named = groups(docs, shingle, text, key)
    return marked.join(named.drop("root"), "fp", "left").select(F.col("key").alias(key), "fp", "component")


def keep_one(docs: DataFrame, shingle: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each group, of its smallest key.

    Keys that several rows share, null among them, can't tell these apart. Such rows, few
    as a rule, are compared by their fingerprints again.
    """
    marked, named = groups(docs, shingle, text, key)
    named = written(named, "groups")
    found = marked.join(named, "fp")
    shared = written(marked.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 OR key IS NULL").select("key"),
                     "shared-keys")
    copies = found.filter("key != component").select("key").union(shared.dropna()).select(F.col("key").alias(key)).distinct()
    single = docs.filter(F.col(key).isNotNull()).join(copies, key, "left_anti")
    several = docs.join(shared, docs[key].eqNullSafe(shared["key"]), "left_semi")
    several = (several.select(F.struct("*").alias("row"), fingerprint(F.col(text), shingle).alias("fp")).join(named, "fp")
               .filter(F.col(f"row.{key}").eqNullSafe(F.col("component"))).dropDuplicates(["root"]))
    return single.select(*docs.columns).unionByName(several.select("row.*"))
