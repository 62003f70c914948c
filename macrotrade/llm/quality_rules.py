"""Document quality rules, judged per document and per host.

A document fails by itself when it has too few words or repeats itself too
much. A host whose documents fail too often is rejected whole: its failure rate
is first shrunk towards the rate of all hosts, by a beta prior fitted to the
hosts themselves, so that a host with few documents is not judged by chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.llm.corpus import words_of, written

SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """Bounds of the rules; a host goes when its shrunk failure rate exceeds ``host_rate``."""

    least_words: int = 10
    most_repeated_percent: int = 20
    host_rate: float = 0.5


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` packed into a struct column ``row``, with the counts of its text.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words that lie in a
    window of five words found at least twice in the text). Every count is 0 for a
    null or blank text. Windows are compared by their 64-bit hash within one text.
    """
    body = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    split = docs.select(F.struct("*").alias("row")).select(
        "row", words_of(body).alias("words"), lines.alias("lines"))
    hashed = split.select(
        "row", "words", "lines",
        # The last four windows are shorter, each by another length, so they equal no other.
        F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k)
                                                          for k in range(1, WINDOW)]))
        .alias("windows"))
    # Only texts that do repeat a window pay for sorting their windows.
    ordered = hashed.select(
        "row", "words", "lines",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
               F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .alias("ordered"))

    def same(a: Column, i: Column) -> Column:
        return F.coalesce(F.get("ordered", i)["h"] == a["h"], F.lit(False))

    repeated = ordered.select(
        "row", "words", "lines",
        F.when(F.col("ordered").isNotNull(), F.sort_array(F.transform(
            F.filter("ordered", lambda a, i: same(a, i - 1) | same(a, i + 1)), lambda a: a["i"])))
        .alias("at"))
    covered = F.aggregate(
        F.transform("at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - p,
                                                                        F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b)
    text_col = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    return repeated.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text_col, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def judge_hosts(measured: DataFrame, limits: Limits) -> DataFrame:
    """One row per host: documents, failures by rule, shrunk rate and verdict.

    The prior's mean is the failure rate of all documents; its strength follows
    from how much the hosts' rates differ beyond what their sizes explain.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.col("too_short").cast("bigint")).alias("n_short"),
        F.sum(F.col("repetitive").cast("bigint")).alias("n_repetitive"),
        F.sum(F.col("base_failed").cast("bigint")).alias("n_failed"))
    n, f = F.col("n_docs"), F.col("n_failed")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(f).alias("f"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(f * f / n).alias("ff"), F.sum(n * n).alias("nn")).first()
    mean, strength = beta_prior(total["n"] or 0, total["f"] or 0, total["hosts"],
                                total["ff"] or 0.0, total["nn"] or 0)
    rate = (f + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.select("host", "n_docs", "n_short", "n_repetitive", "n_failed",
                        rate.alias("host_rate"), (rate > limits.host_rate).alias("host_failed"))


def beta_prior(n: int, failed: int, hosts: int, ff: float, nn: float) -> tuple[float, float]:
    """Mean and strength (alpha + beta) of the prior, by moments.

    ``ff`` is the sum over hosts of failures squared by documents, ``nn`` that of
    documents squared. With one host, or rates that differ no more than chance
    would have it, the prior is as strong as all documents together.
    """
    if not n:
        return 0.0, 1.0
    mean = failed / n
    noise = mean * (1 - mean)
    spread = ff - n * mean * mean  # sum of documents * (rate - mean)^2
    room = n - nn / n
    between = (spread - (hosts - 1) * noise) / room if room > 0 else 0.0
    if between <= 0 or noise <= 0:
        return mean, float(n)
    return mean, min(float(n), max(1.0, noise / between - 1))


def apply_rules(docs: DataFrame, host: str = "source", text: str = "text",
                limits: Limits = Limits(), columns: Sequence[str] | None = None) -> DataFrame:
    """All rows of ``docs`` as struct ``row`` with their counts, verdicts and host.

    ``columns`` names those that ``row`` keeps, all by default; leaving out the text
    saves writing it between measuring and judging.

    ``base_failed`` is the document's own verdict; ``kept`` is false for those and
    for every document of a rejected host. A null host counts as the host ''.
    Repeated rows are judged one by one; an empty table gives no rows. Texts of any
    length are measured whole.
    """
    counts = measure(docs, text)
    short = F.col("n_words") < limits.least_words
    repetitive = 100 * F.col("n_repeat_words") > limits.most_repeated_percent * F.col("n_words")
    kept = F.col("row") if columns is None else F.struct(*[F.col("row")[c].alias(c) for c in columns])
    measured = written(counts.select(
        kept.alias("row"), *COUNTS, F.coalesce(F.col(f"row.{host}").cast("string"), F.lit("")).alias("host"),
        short.alias("too_short"), repetitive.alias("repetitive"),
        (short | repetitive).alias("base_failed")), "quality")
    hosts = written(judge_hosts(measured, limits).select("host", "host_rate", "host_failed"), "hosts")
    return (measured.join(hosts, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")))


def keep_good(docs: DataFrame, host: str = "source", text: str = "text",
              limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    return apply_rules(docs, host, text, limits).filter("kept").select("row.*")
