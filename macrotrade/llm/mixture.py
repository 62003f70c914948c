"""Mixing the sources of a corpus to target weights.

The words of each source form a stream that is cut into blocks of fixed length. The
mix is a sequence of slots, each filled with one block, in shards of equal size. How
many slots of a shard go to each source is drawn, given what all shards together take
from it, so that every source meets its target. A source's slots run through a pseudorandom permutation of its blocks, then
through another one, so no block is used again before all others were used.

Permutations are computed slot by slot, so nothing is sorted or held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotrade.llm.corpus import BREAK_PATTERN, written

WORD = r"[^\x20\x09-\x0D]+"
SHARD_SLOTS = 1024
SLOTS_PER_ROW = 4096
ROUNDS = 2
FACTORS = (1_000_003, 1_000_033, 1_000_037)  # primes
MOST_PASSES = 3


def shuffled(x: Column, n: Column, seed: int, *key: str) -> Column:
    """Place of ``x`` in a pseudorandom permutation of 0..n-1 that the columns ``key`` select.

    A multiplication without common divisor spreads neighbours over the range. Rounds of
    a swap-or-not shuffle follow: each pairs up all numbers and swaps the pairs that a
    hash picks. Both permute for every ``n``.
    """
    factor = F.lit(FACTORS[-1])
    for prime in FACTORS[:-1]:
        factor = F.when(n % prime != 0, F.lit(prime)).otherwise(factor)
    place = F.pmod(x * factor + F.pmod(F.xxhash64(F.lit(seed), *key), n), n)
    for turn in range(ROUNDS):
        salt = (F.lit(seed), F.lit(turn), *key)
        partner = F.pmod(F.pmod(F.xxhash64(*salt), n) - place, n)
        swap = F.xxhash64(F.greatest(place, partner), *salt).bitwiseAND(F.lit(1)) == 1
        place = F.when(swap, partner).otherwise(place)
    return place


def targets(sized: DataFrame, weights: Sequence[int], most_passes: int = MOST_PASSES) -> DataFrame:
    """One row per ``source``: its number, size and the words the mix shall take from it.

    Sources in order of their names, null last, get the weights in turn and share as
    many words as there are. No target exceeds ``most_passes`` times the source; what
    is over goes to the others by weight. With sources ordered by how soon they fill
    up, the share per weight that leaves none over is the largest of those computed
    with all earlier sources full.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", "source_no")
    everything = Window.partitionBy()
    numbered = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                .withColumn("source_no", F.row_number().over(named) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (F.col("source_no") % len(weights) + 1).cast("int")))
                .withColumn("cap", F.col("source_size") * most_passes)
                .withColumn("fill", F.col("cap") / F.col("weight")))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    return (numbered.withColumn("share", share)
            .withColumn("target", F.least(F.col("cap").cast("double"),
                                          F.col("weight") * F.max("share").over(everything)))
            .select("source", "source_no", "source_size", "target"))


def filled_slots(sources: DataFrame, n_slots: int, seed: int) -> DataFrame:
    """The block in every slot of the mix: (``shard``, ``slot``, ``source_no``, ``block``).

    The slots of all sources are dealt to the places of the mix by one permutation, which
    draws how many each shard has of each source.
    """
    first = F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots")
    step = F.lit(SLOTS_PER_ROW).cast("bigint")
    parts = (sources.filter("slots > 0").withColumn("first", first)
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, step)))
             .repartition(n_slots // 100_000 + 1, "source_no", "part"))
    turns = parts.withColumn("turn", F.explode(F.sequence(F.col("part"), F.least(F.col("part") + step, F.col("slots")) - 1)))
    place = shuffled(F.col("first") + F.col("turn"), F.lit(n_slots).cast("bigint"), seed)
    dealt = turns.select("source_no", "blocks", "turn", place.alias("place"), F.floor(F.col("turn") / F.col("blocks")).alias("pass"))
    return dealt.select(F.floor(F.col("place") / SHARD_SLOTS).alias("shard"), (F.col("place") % SHARD_SLOTS).alias("slot"), "source_no",
                        shuffled(F.col("turn") % F.col("blocks"), F.col("blocks"), seed, "source_no", "pass").alias("block"))


def lay_out(docs: DataFrame, weights: Sequence[int], block_words: int, seed: int, source: str, text: str,
            columns: Sequence[str] | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sized documents, the parts of them in each block, and the blocks in each slot."""
    kept = [F.col(c) for c in columns] if columns is not None else [F.col("*")]
    sized = written(docs.select(
        F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("row_id"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sized")
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = written(
        targets(sized, weights).withColumn("blocks", blocks)
        .withColumn("slots", F.when(F.col("source_size") > 0, F.round(
            F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("bigint")),
        "sources")
    n_docs = sized.count()
    n_slots = sources.agg(F.sum("slots")).first()[0] or 0

    # Streams are laid out in two steps, so that no source is summed up in one task.
    placed = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        sized["row"], "row_id", "source_no", "size", "source_size", "target",
        F.pmod(F.xxhash64("row_id"), F.lit(n_docs // 5000 + 1)).alias("part"))
    narrow = placed.select("row_id", "source_no", "part", "size").filter("size > 0")
    sums = narrow.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    offsets = sums.select("source_no", "part", (
        F.sum("part_size").over(Window.partitionBy("source_no").orderBy("part"))
        - F.col("part_size")).alias("offset"))
    inside = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("row_id"))
    spans = (narrow.withColumn("inside", inside - F.col("size"))
             .join(offsets, ["source_no", "part"])
             .withColumn("start", F.col("offset") + F.col("inside"))
             .withColumn("stop", F.col("start") + F.col("size")))
    pieces = spans.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("stop") - 1) / block_words)))).select(
        "source_no", "block", "row_id", "start",
        (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("begin"),
        (F.least("stop", (F.col("block") + 1) * block_words) - F.col("start")).alias("end"))
    return placed.drop("source_no", "part"), pieces, filled_slots(sources, n_slots, seed)


def plan_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), block_words: int = 128, seed: int = 7,
             source: str = "source", text: str = "text",
             columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Size every document and find which parts of it the mix takes, and how often.

    Returns the documents (struct ``row`` with ``columns``, all by default, ``row_id``,
    ``size``, ``source_size``, ``target``) and their parts (``row_id``, ``begin`` and
    ``end`` in words, ``uses``). Very long texts are cut into blocks like any. Null and
    blank texts have size 0 and no parts; a null source is one source; repeated rows count
    one by one.
    """
    placed, pieces, slots = lay_out(docs, weights, block_words, seed, source, text, columns)
    uses = slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
    # Slots are made from a few rows, so the planner takes them for small; they grow with the corpus.
    return placed, pieces.join(uses.hint("merge"), ["source_no", "block"]).select("row_id", "begin", "end", "uses")


def with_words(text: Column, pattern: str, f: Callable[[Column], Column]) -> Column:
    """``f`` of the words of a text, which are looked for once however often ``f`` uses them."""
    return F.element_at(F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), 0)), f), 1)


def words_between(words: Column, part: Column) -> Column:
    return F.slice(words, (part["begin"] + 1).cast("int"), (part["end"] - part["begin"]).cast("int"))


def words_taken(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """The planned documents with ``taken``, the words the mix takes from each, repeats counted."""
    taken = parts.groupBy("row_id").agg(F.sum((F.col("end") - F.col("begin")) * F.col("uses")).alias("taken"))
    return docs.join(taken, "row_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_blocks(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), block_words: int = 128, seed: int = 7,
                 source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: the words of the block in every (``shard``, ``slot``), joined by spaces.

    A source's last block can be shorter than ``block_words``.
    """
    placed, pieces, slots = lay_out(docs, weights, block_words, seed, source, text, [text])
    cuts = pieces.groupBy("row_id").agg(F.collect_list(F.struct("source_no", "block", "start", "begin", "end")).alias("cuts"))
    held = placed.join(cuts, "row_id").select(F.inline(with_words(
        F.col(f"row.{text}"), WORD, lambda words: F.transform("cuts", lambda c: F.struct(
            c["source_no"].alias("source_no"), c["block"].alias("block"), c["start"].alias("start"),
            F.array_join(words_between(words, c), " ").alias("words"))))))
    blocks = held.groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("parts"))
    return slots.join(blocks, ["source_no", "block"]).select(
        "shard", "slot", F.array_join("parts.words", " ").alias("text"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), text: str = "text",
                    length: str | None = "n_chars", **options) -> DataFrame:
    """The mix as rows like those of ``docs``: one per document and pass through it.

    A pass holds the parts of the text that the mix uses at least so often; a text used
    whole stays as it is. ``length`` names a column to set to the new text's characters.
    Texts without words are in no mix.
    """
    planned, parts = plan_mix(docs, weights, text=text, **options)
    runs = parts.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end", "uses"))).alias("runs"),
        F.max("uses").alias("passes"), F.sum(F.col("end") - F.col("begin")).alias("covered"))
    passes = planned.join(runs, "row_id").withColumn(
        "pass", F.explode(F.sequence(F.lit(1).cast("bigint"), "passes"))).withColumn(
        "chosen", F.filter("runs", lambda r: r["uses"] >= F.col("pass")))
    whole = (F.col("covered") == F.col("size")) & (F.size("chosen") == F.size("runs"))
    # A word takes the white space after it along.
    part = with_words(F.col(f"row.{text}"), f"{WORD}({BREAK_PATTERN})?", lambda words: F.concat_ws(
        "", F.flatten(F.transform("chosen", lambda r: words_between(words, r)))))
    cut = passes.withColumn("body", F.when(whole, F.col(f"row.{text}")).otherwise(part))
    changed = {text: F.col("body")}
    if length in docs.columns:
        changed[length] = F.length("body").cast(docs.schema[length].dataType)
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
