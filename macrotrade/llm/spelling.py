"""Groups of spelling variants: words one edit apart, and the common form of each.

Every word of the vocabulary generates the words one deletion or replacement away; an
insertion is a deletion seen from the other word. These edits are probed against Bloom
filters of the vocabulary, one filter for each word length. Only edits that a filter lets
pass are shuffled, to an exact join with the vocabulary that removes the false ones.

A filter's bits for one word all lie in one 64-bit block, so a probe reads memory once.
The filters grow with the vocabulary up to ``MOST_BLOCKS`` blocks together, 64 MB; beyond
that they let more false edits pass, and results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written
from macrotrade.session import ship_package

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABET = np.array([*map(ord, SMALL), *range(0xC0, 0x100)], np.uint64)
WORDS_PER_BLOCK = 4  # 16 bits a word
MOST_BLOCKS = 1 << 23
WORDS_AT_ONCE = 500

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def runs_of_letters(text: Column) -> Column:
    """The maximal runs of Latin letters in a text, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(LETTERS), F.lit(0))


def vocabulary(words: DataFrame, shortest: int = 6, rarest: int = 5) -> DataFrame:
    """Distinct values of ``word`` with their number ``n``, without short and rare ones."""
    return (words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= rarest))


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, FACTOR)))


def polynomial(letters: np.ndarray) -> np.ndarray:
    """A hash of each word that an edit changes by simple sums."""
    return (letters * powers(letters.shape[1] - 1)).sum(axis=1, dtype=np.uint64)


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and its bits there, five at most."""
    mixed = hashes ^ (hashes >> np.uint64(31))
    mixed = mixed * np.uint64(0xBF58476D1CE4E5B9)
    mixed = mixed ^ (mixed >> np.uint64(29))
    bits = np.zeros_like(mixed)
    for k in range(5):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def by_length(words: pd.Series) -> Iterator[tuple[int, list[str]]]:
    for length, own in words.groupby(words.str.len()):
        for i in range(0, len(own), WORDS_AT_ONCE):
            yield length, own.iloc[i:i + WORDS_AT_ONCE].tolist()


def fill(blocks: dict[int, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Words to the bits they set in the filter of their length."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in by_length(batch["word"]):
                block, bits = places(polynomial(letters_of(words)), blocks[length])
                yield pd.DataFrame({"length": length, "block": block.astype(np.int64), "bits": bits.view(np.int64)})
    return run


def filters(words: DataFrame, most_blocks: int = MOST_BLOCKS) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length, by length."""
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    share = min(1 / WORDS_PER_BLOCK, most_blocks / max(1, sum(sizes.values())))
    blocks = {length: int(n * share) + 1 for length, n in sizes.items()}
    bits = (words.select("word").mapInPandas(fill(blocks), "length int, block long, bits long")
            .groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))).toArrow()
    length, block, value = (bits[c].to_numpy() for c in ("length", "block", "bits"))
    out = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    for size, own in out.items():
        own[block[length == size]] = value[length == size].view(np.uint64)
    return out


def edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Place, changed length, hashes and letters (0: none) of all deletions and replacements.

    Of two words that differ in one letter, only that with the smaller letter is made to
    reach the other.
    """
    n, size = letters.shape
    power = powers(size - 1)
    terms = letters * power
    whole = terms.sum(axis=1, dtype=np.uint64)
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    for at in range(size):
        after = whole - before[:, at] - terms[:, at]
        yield at, -1, (before[:, at] + after * INVERSE)[:, None], np.zeros((n, 1), np.uint64)
        larger = np.where(ALPHABET > letters[:, at, None], ALPHABET, np.uint64(0))
        yield at, 0, (whole - terms[:, at])[:, None] + larger * power[at], larger


def probe(known) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Words to those of their edits that the filters let pass."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in by_length(batch["word"]):
                found: list[tuple[str, str]] = []
                for at, change, hashes, letters in edits(letters_of(words)):
                    own = known.value.get(length + change)
                    if own is None:
                        continue
                    block, bits = places(hashes, len(own))
                    passed = own[block] & bits == bits
                    if change == 0:
                        passed &= letters > 0
                    for i, j in zip(*map(np.ndarray.tolist, np.nonzero(passed))):
                        new = chr(int(letters[i, j])) if change == 0 else ""
                        found.append((words[i], words[i][:at] + new + words[i][at + 1:]))
                yield pd.DataFrame(found, columns=["word", "edit"], dtype=str)
    return run


def near_words(words: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """All pairs (word, near) of ``words`` that one edit turns into each other, both ways round."""
    ship_package(words.sparkSession)
    known = words.sparkSession.sparkContext.broadcast(filters(words, most_blocks))
    passed = words.select("word").repartition(F.col("word")).mapInPandas(probe(known), "word string, edit string").distinct()
    pairs = passed.join(words.select(F.col("word").alias("edit")), "edit")
    return pairs.select(F.inline(F.array(F.struct(F.col("word"), F.col("edit").alias("near")),
                                         F.struct(F.col("edit").alias("word"), F.col("word").alias("near")))))


def group_variants(words: DataFrame, times: int = 5, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Each word of ``words`` (word, n: distinct and not null) with its common form.

    ``form`` is the near word of largest ``n``, of equal ones the first in code point
    order, if it is at least ``times`` as frequent; ``root`` is where following forms
    ends. Words are of the letters a to z and À to ÿ. An empty table gives an empty result.
    """
    words = written(words.select("word", "n"), "vocabulary")
    near = near_words(words, most_blocks).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    best_n = -F.col("best.minus_n")
    is_form = best_n >= times * F.col("n")
    formed = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, best_n).alias("form_n")), "forms")
    # Each step to a form multiplies n, so no way is longer than this; every round doubles the steps taken.
    highest, steps = formed.agg(F.max("n")).first()[0] or 1, 1
    roots = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while times ** steps < highest:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        steps *= 2
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
