"""Operators that link vectors, words and tokens, against plain loops over made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from macrotrade.llm import embedding_links, queries, spelling, vocabulary_links
from macrotrade.llm.pieces import tokenizer_path


def smallest_reachable(keys, links):
    found = dict(enumerate(keys))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return list(found.values())


def made_up_vectors():
    rng = np.random.default_rng(3)
    rows = []
    for label in (1, 2, None):
        for size in (1, 40, 3, 90):
            centre = rng.normal(size=8)
            rows += [(label, v.tolist()) for v in
                     (centre / np.linalg.norm(centre) + .05 * rng.normal(size=(size, 8))).astype(np.float32)]
        rows += [(label, v.tolist()) for v in rng.normal(size=(60, 8)).astype(np.float32)]
    rows += rows[:30] + [(1, None), (1, []), (1, [0.] * 8), (1, [float("nan")] + [1.] * 7), (1, [float("inf")] + [1.] * 7),
                         (1, [None] + [1.] * 7), (2, [1., 2.]), (2, [1., 2.01]), (1, [2 * x for x in rows[3][1]])]
    return [(1000 - i, label, vector) for i, (label, vector) in enumerate(rows)]


@pytest.mark.parametrize("most", [8192, 60])
def test_vectors_link_as_all_pairs_do(spark, most, monkeypatch):
    monkeypatch.setattr(embedding_links, "CENTRES", 6)
    rows = made_up_vectors()
    units = [np.array(v, float) / np.linalg.norm(np.array(v, float))
             if label and v and None not in v and np.isfinite(v).all() and any(v) else None for _, label, v in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if units[i] is not None and units[j] is not None
             and rows[i][1] == rows[j][1] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= .98]
    n = np.bincount(np.array(links).ravel(), minlength=len(rows))
    want = {(r[0], int(k), c) for r, k, c in zip(rows, n, smallest_reachable([r[0] for r in rows], links))}
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, cell int")
    assert {tuple(r) for r in embedding_links.link_vectors(table, most=most).collect()} == want


def test_vectors_without_keys_and_without_rows(spark):
    table = spark.createDataFrame([(None, 1, [1., 1.]), (None, 1, [1., 1.]), (5, 1, [1., 1.001]), (None, None, None)],
                                  "vec_id long, label int, embedding array<double>")
    found = sorted(map(tuple, embedding_links.link_vectors(table).collect()), key=str)
    assert found == [(5, 2, 5), (None, 0, None), (None, 2, 5), (None, 2, 5)]
    assert embedding_links.link_vectors(table.limit(0)).collect() == []


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("most_blocks", [1 << 23, 3])
def test_variants_are_those_of_all_pairs(spark, most_blocks):
    rng = random.Random(3)
    letters = "abcéÿÀz"
    words = {"".join(rng.choices(letters, k=rng.randrange(6, 9))) for _ in range(150)}
    for word in sorted(words):
        for _ in range(5):
            i = rng.randrange(len(word))
            words.add(word[:i] + rng.choice(["", *letters]) + word[i + rng.randrange(2):])
    n = {w: int(5 ** (rng.random() * 5)) + 4 for w in sorted(words)}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame(list(n.items()), "word string, n long")
    found = {tuple(r) for r in spelling.group_variants(table, most_blocks=most_blocks).collect()}
    assert found == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Straße ÀB×c, naïve-Łódź", 1), (None, 1), ("", 1)], "text string, word int")
    assert [r[0] for r in texts.select(spelling.runs_of_letters(texts.text)).collect()] == \
        [["straße", "Àb×c", "naïve", "ód"], None, []]
    words = spark.createDataFrame([(w,) for w in ["abcdef"] * 5 + ["abcde"] * 9 + ["abcdeg"] * 4 + [None] * 6], "word string")
    assert [tuple(r) for r in spelling.vocabulary(words).collect()] == [("abcdef", 5)]
    assert spelling.group_variants(spelling.vocabulary(words.limit(0))).collect() == []


def overlaps(own, text):
    """Groups as (ids, ids) and the linked ids of one text, offset by offset."""
    if not text:
        return [], []
    a = own.bytewise.encode(" " + text, add_special_tokens=False).ids
    b = own.pieces.encode(text)
    if not (b"".join(own.bytes_a[i] for i in a) == b"".join(own.bytes_b[i] for i in b) == (" " + text).encode()):
        return [], []
    ends_a, ends_b = (np.cumsum([len(of[i]) for i in ids]).tolist() for of, ids in ((own.bytes_a, a), (own.bytes_b, b)))
    groups, start = [], 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        groups.append(tuple([i for i, e in zip(ids, ends) if start < e <= cut] for ids, ends in ((a, ends_a), (b, ends_b))))
        start = cut
    return groups, [(i, j) for i, p, q in zip(a, [0, *ends_a], ends_a) for j, r, s in zip(b, [0, *ends_b], ends_b)
                    if p < s and r < q]


def test_token_links_are_those_of_every_offset(spark, tmp_path):
    own = vocabulary_links.Aligner(tokenizer_path(name=vocabulary_links.BYTE_FILE),
                                   tokenizer_path(name=vocabulary_links.PIECE_FILE))
    rng = random.Random(1)
    signs = [*"abcz ABC  \n\t'.,!09İßéΩщ中文▁　\x1c\x85​🙂ﬁ", "<|endoftext|>", "'s", "<0x41>", "</s>", "  ", "the", "ing"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(1, 25))) for _ in range(1500)]
    texts += [None, "", " ", "same text", "same text", "a long text, " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pair", lit(1)) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    found = [overlaps(own, t) for t in texts]
    count, highest = {}, {}
    for _, links in found:
        for link in links:
            count[link] = count.get(link, 0) + 1
    for (_, second), n in count.items():
        highest[second] = max(n, highest.get(second, 0))
    want = {}
    for i, (groups, links) in enumerate(found):
        said = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        want[i] = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                   sum(count[k] == highest[k[1]] for k in links), sum(count[k] for k in links),
                   hashlib.sha256(said.encode()).hexdigest() if said else "", sum(len(a) * len(b) for a, b in groups))
    assert {r[0]: tuple(r)[1:] for r in queries.token_alignment(spark, str(tmp_path)).collect()} == want
    few = vocabulary_links.link_tokens(spark.read.parquet(str(tmp_path / "documents.parquet")), ["doc_id"], common_pairs=5)
    assert {r.row[0]: tuple(r)[1:] for r in few.collect()} == want


def test_no_texts_no_links(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert vocabulary_links.link_tokens(none, ["doc_id"]).collect() == []
