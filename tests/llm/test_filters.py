"""Quality rules, near copies, benchmark passages and language, against plain Python.

The texts are made up for these tests.
"""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from macrotrade.llm import benchmark_leaks, language_id, quality_rules, simhash

WORDS = "river stone light paper garden window silver morning travel quiet letter summer".split()
SCHEMA = "doc_id long, text string, lang string, source string, words string, fp long, row string"


def prose(seed, n, words=WORDS):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(9)) * (draw.random() < 0.3) for _ in range(n))


def table(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", sources[i] if sources else "a", "w", 1, "r") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "a b c d e a b c d e", "x " * 4000, "tab\tand\x0bbreak\rand\x0c end\n\nline\nline\n line",
       "Ünïcode ß 字 words # and * symbols |<>", prose(1, 300), prose(1, 300), "no break stays one word"]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_text_counts_match_plain_python(spark):
    rows = quality_rules.measure(table(spark, ODD)).select("row.doc_id", *quality_rules.COUNTS).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: counted(t) for i, t in enumerate(ODD)}


def test_host_that_mostly_fails_is_rejected_whole(spark):
    texts = [prose(i, 50) for i in range(60)] + ["short"] * 30
    sources = ["good"] * 55 + ["bad"] * 5 + ["bad"] * 28 + ["good"] * 2
    judged = quality_rules.apply_rules(table(spark, texts, sources)).select("row.doc_id", "host", "kept").collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(55))
    kept = quality_rules.keep_good(table(spark, texts, sources))
    assert kept.columns == table(spark, []).columns and kept.count() == 55


def test_one_failure_does_not_reject_a_small_host():
    mean, strength = quality_rules.beta_prior(1000, 100, 10, 10.0, 1e5)
    assert (1 + mean * strength) / (1 + strength) < 0.5


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    base = prose(5, 400).split()
    copies = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in range(0, 400, 10)]
    texts = [*ODD, *copies, *[prose(i, 60) for i in range(10, 40)]]
    prints = [fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.fp % 2**64, r.component) for r in rows} == dict(enumerate(zip(prints, root)))
    assert {r.doc_id for r in simhash.keep_one(table(spark, texts)).collect()} == set(root)


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: one delivered twice, a key of two texts, and rows without a key.
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (3, "one two three four"), (3, "five six seven eight"),
            (None, "a b c d e"), (None, "nine ten eleven"), (None, "nine ten eleven"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = sorted(map(tuple, simhash.keep_one(docs).collect()), key=str)
    assert kept == sorted([(1, "a b c d e"), (3, "one two three four"), (3, "five six seven eight"),
                           (None, "nine ten eleven"), (4, None)], key=str)
    assert simhash.keep_one(docs.limit(0)).collect() == []


def test_fingerprints_up_to_three_bits_apart_are_linked(spark):
    draw = random.Random(2)
    values = set()
    for _ in range(40):
        a = draw.getrandbits(64)
        values |= {a, a ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))}
    signed = {v - 2**64 if v >= 2**63 else v for v in values}
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    found = {tuple(sorted((r.a, r.b))) for r in links}
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert found == near


def test_edited_passages_are_found_and_others_left_alone(spark, monkeypatch):
    passages = [prose(100 + i, 40) for i in range(12)]
    draw = random.Random(3)
    edited = list(passages[3])
    for _ in range(12):
        edited[draw.randrange(len(edited))] = "q"
    texts = [*ODD, prose(8, 50) + "\n" + passages[2].upper().replace(" ", "  ") + ". " + prose(9, 50), "".join(edited),
             " ".join(passages[4].split()[:10]) + " " + prose(7, 80)]
    benchmark = spark.createDataFrame([*enumerate(passages), (90, None), (91, "tiny"), (92, passages[2])],
                                      "item_id long, text string")
    docs = table(spark, texts)

    def found():
        return benchmark_leaks.find_leaks(docs, benchmark, ["doc_id"]).select("row.doc_id", "item_id", "edits").collect()
    rows = found()
    n = len(ODD)
    assert {(r.doc_id, r.item_id) for r in rows} == {(n, 2), (n, 92), (n + 1, 3)}
    assert {r.edits for r in rows if r.doc_id == n} == {0}
    assert benchmark_leaks.without_leaks(docs, benchmark).count() == len(texts) - 2
    assert benchmark_leaks.without_leaks(docs, benchmark.limit(0)).count() == len(texts)
    assert benchmark_leaks.find_leaks(docs.limit(0), benchmark, ["doc_id"]).count() == 0
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 500)  # several blocks, searched one after another
    assert sorted(found()) == sorted(rows)
    assert benchmark_leaks.without_leaks(docs, benchmark).count() == len(texts) - 2


def least_edits(passage, text):
    """The fewest edits that turn a passage into some part of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (letter != other), above[j] + 1, row[-1] + 1))
    return min(row)


def test_passages_within_their_edits_are_those_of_the_full_table():
    # Made-up passages over few letters, which share many q-grams, and texts that hold them changed.
    draw = random.Random(6)
    for letters in ("ab", "abcdefgh", "дежзик"):
        passages = ["".join(draw.choices(letters, k=draw.randrange(12, 60))) for _ in range(12)]
        index = benchmark_leaks.Passages(enumerate(passages))
        texts = []
        for passage in passages * 2:
            changed = list(passage)
            for _ in range(draw.randrange(6)):
                changed[draw.randrange(len(changed))] = draw.choice(["", "x", "yx"])
            texts.append("".join(draw.choices(letters, k=30)) + "".join(changed) + "".join(draw.choices(letters, k=30)))
        want = []
        for text in map(benchmark_leaks.squeeze, texts):
            edits = [least_edits(passage, text) for passage in index.texts]
            want.append([(i, d) for i, d in enumerate(edits) if d <= index.edits[i]])
        assert index.search(texts) == want and any(want)


def test_short_passages_must_be_whole_words():
    index = benchmark_leaks.Passages([(1, "Tiny."), (2, "to be"), (3, "?!"), (4, None), (5, "tiny"), (6, "ні")])
    assert [sorted(i for i, _ in row) for row in index.search(
        ["a TINY, thing", "tinyness", "or not to-be", "to bet", "То ні.", None, ""])] == [[1, 5], [], [2], [], [6], [], []]


LANGUAGES = {"en": "the and with from this that have which there would", "de": "und nicht auch werden durch über sich eine",
             "fr": "les dans pour avec être sont cette très où", "es": "los para está porque según también niño qué"}


def test_languages_of_unseen_texts(spark):
    rows = [(i, prose(i, 30, LANGUAGES[code].split()), code) for i, code in enumerate(list(LANGUAGES) * 30)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "de"), (902, "the and with", None)],
                                 "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id % 3 != 1"))
    found = {r.doc_id: r.f for r in docs.select("doc_id", language_id.detect(docs, model).alias("f")).collect()}
    unseen = [r for r in rows if r[0] % 3 == 1]
    assert sum(found[i].lang == code for i, _, code in unseen) >= 0.95 * len(unseen)
    assert found[900].lang == found[901].lang == "und" and found[902].lang == "en"
    assert all(0 <= f.score <= 1 for f in found.values())
    assert language_id.train(docs.limit(0)) is None


@pytest.mark.parametrize("operator", [quality_rules.keep_good, simhash.keep_one])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_a_phrase_of_many_passages_is_counted_in_parts(monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "HITS_AT_ONCE", 1000)
    shared = "which of the following statements about "
    passages = [shared + prose(i, 6) for i in range(300)]
    index = benchmark_leaks.Passages(enumerate(passages))
    texts = [(shared + "it ") * 50, f"x {passages[7]} y {passages[8].replace('e', 'a', 1)}", None]
    whole = benchmark_leaks.Passages(enumerate(passages))
    found = index.search(texts)
    assert found[0] == found[2] == [] and {7, 8} <= {i for i, _ in found[1]}
    monkeypatch.setattr(benchmark_leaks, "HITS_AT_ONCE", 10 ** 9)
    assert whole.search(texts) == found
