"""Token counts of whole texts without making their token ids.

A tokenizer that drops white space gives a stretch between white space, here a word,
the same pieces wherever it stands. So the pieces of every distinct word of the corpus
are counted once, joined to how often each document holds the word, and summed.

Few words make up most of a corpus. A word that lies in more than one in
``COMMON_WORDS`` of all (document, word) pairs is common; there can be no more than
``COMMON_WORDS`` of these, at any size of the corpus, so they are broadcast. The pairs
of all other words are shuffled to meet theirs, and no such word has many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written
from macrotrade.llm.pieces import tokenizer_path, word_pieces
from macrotrade.session import ship_package

COMMON_WORDS = 500_000
ROWS = 1000
# A letter and the ASCII punctuation after it never share a piece. The exception is İ: in lower
# case it is an i and a combining dot, and the dot belongs to what follows.
WORD_END = r"([^\PLİ])([!-/:-@\[-`{-~])"


def fold(texts: pa.Array, path: str) -> pa.Array:
    """Lower-case texts with punctuation set apart, as far as that changes no piece.

    Texts with a special string of the tokenizer stay as they are.
    """
    tokenizer = word_pieces(path)
    if not tokenizer.lowers or tokenizer.encode(["a,"])[0] != sum(tokenizer.encode(["a", ","]), []):
        return texts
    lower = pc.ascii_lower(texts)
    folded = pc.replace_substring_regex(lower, WORD_END, r"\1 \2")
    for special in tokenizer.special:
        folded = pc.if_else(pc.match_substring(lower, special.decode()), texts, folded)
    return folded


def word_frequencies(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Text number, word number and frequency of each distinct word of a text; the words."""
    split = pc.ascii_split_whitespace(fold(texts, path))
    coded = pc.list_flatten(split).dictionary_encode()
    width = max(1, len(coded.dictionary))
    pairs, times = np.unique(pc.list_parent_indices(split).to_numpy(zero_copy_only=False).astype(np.int64) * width
                             + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
    return *np.divmod(pairs, width), times, coded.dictionary


def document_counts(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to words, with the number of texts that hold each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                _, word, _, words = word_frequencies(batch.column(0).slice(i, ROWS), path)
                yield pa.record_batch([words, pa.array(np.bincount(word, minlength=len(words)))], ["word", "n_docs"])
    return run


def piece_count(word: Column, path: str) -> Column:
    """Number of ids that the tokenizer file at ``path`` gives a word."""
    @F.pandas_udf("int")
    def count(words: pd.Series) -> pd.Series:
        texts = [w.decode("utf-8", "replace") for w in words]
        return pd.Series([len(ids) for ids in word_pieces(path).encode(texts)], dtype="int32")

    return count(word.cast("binary"))


def common_pieces(text: Column, common: DataFrame, path: str) -> Column:
    """Pieces that a text's common words have together, and its other words as (word, n)."""
    known = common.sparkSession.sparkContext.broadcast(common.toArrow().combine_chunks())

    def look_up(texts: pa.Array) -> pa.Array:
        row, word, times, words = word_frequencies(texts, path)
        table = known.value
        place = pc.index_in(words, value_set=table["word"]).fill_null(-1).to_numpy(zero_copy_only=False)[word]
        met = place >= 0
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, row[met], times[met] * table["pieces"].to_numpy()[place[met]])
        others = pa.StructArray.from_arrays(
            [words.take(pa.array(word[~met])), pa.array(times[~met].astype(np.int64))], ["word", "n"])
        starts = np.searchsorted(row[~met], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(total), pa.ListArray.from_arrays(pa.array(starts), others)],
                                          ["n_tokens", "others"])

    @F.arrow_udf("struct<n_tokens: long, others: array<struct<word: string, n: long>>>")
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([look_up(texts.slice(i, ROWS)) for i in range(0, max(1, len(texts)), ROWS)])

    return count(text)


def count_tokens(docs: DataFrame, columns: Sequence[str], text: str = "text", path: str | None = None,
                 common_words: int = COMMON_WORDS) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` of its ``columns``, with ``n_tokens``.

    That is how many ids the tokenizer file at ``path`` gives the text, without begin,
    end or padding ids; special strings within a text count as the tokenizer has them
    by default. A null or blank text has 0. Repeated rows are counted one by one.
    """
    ship_package(docs.sparkSession)
    file = path or tokenizer_path()
    held = docs.select(text).mapInArrow(document_counts(file), "word string, n_docs long")
    words = written(held.groupBy("word").agg(F.sum("n_docs").alias("n_docs"))
                    .select("word", "n_docs", piece_count(F.col("word"), file).alias("pieces")), "words")
    n_pairs = words.agg(F.sum("n_docs")).first()[0] or 0
    is_common = F.col("n_docs") * common_words > n_pairs
    found = common_pieces(F.col(text), words.filter(is_common).select("word", "pieces"), file)
    counted = written(docs.select(F.monotonically_increasing_id().alias("at"),
                                  F.struct(*[F.col(c) for c in columns]).alias("row"), found.alias("found"))
                      .select("at", "row", "found.*"), "frequencies")
    others = (counted.select("at", F.inline("others")).join(words.filter(~is_common), "word")
              .groupBy("at").agg(F.sum(F.col("n") * F.col("pieces")).alias("n_others")))
    return (counted.drop("others").join(others, "at", "left")
            .select("row", (F.col("n_tokens") + F.coalesce("n_others", F.lit(0))).alias("n_tokens")))
