"""Mixing, token files, archives, surrogates and likelihood: round trips and invariants.

All texts, names, numbers and credentials are made up for these tests.
"""

import gzip
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macrotrade.llm import mixture, pseudo_likelihood, surrogates, token_files, web_archive
from macrotrade.llm.pieces import tokenizer_path, word_pieces
from macrotrade.llm.token_counts import count_tokens

TEXTS = [None, "", "It's   a test, isn't it?? <|endoftext|> No!", "<|ENDOFTEXT|> UPPER Ünï İstanbul é", "x" * 5000,
         "7 1234 a1b2  nb sp", "word " * 3000, "字 кирилиця ß,und...so;weiter"]


def test_permutation_is_one_for_every_size(spark):
    for n in (1, 2, 7, 1000, 1_000_003):
        size = min(n, 1000)
        place = mixture.shuffled(F.col("id"), F.lit(n), 5, "key")
        rows = spark.range(size).withColumn("key", F.lit(3)).select(place.alias("p"))
        assert rows.distinct().count() == size and rows.filter(~F.col("p").between(0, n - 1)).count() == 0


def mix_table(spark):
    draw = random.Random(1)
    sizes = {"a": 900, "b": 60, "c": 200, None: 300}
    rows = [(i, " ".join(["w"] * draw.randint(1, 40)), source)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame([*rows, (5000, None, "a"), (5001, " \n", "d")], "doc_id long, text string, source string")


def test_mix_meets_targets_and_never_repeats_a_text_too_often(spark):
    docs = mix_table(spark)
    rows = mixture.words_taken(*mixture.plan_mix(docs, block_words=16)).select(
        "row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count()
    sizes = {r.source: r.source_size for r in rows}
    weights = {s: w for s, w in zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])}
    targets, full = {}, set()
    while True:  # refill until no source is over three times its size
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = left / sum(w for s, w in weights.items() if s not in full)
        targets = {s: 3 * sizes[s] if s in full else share * w for s, w in weights.items()}
        over = {s for s in weights if targets[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for source in sizes:
        mine = [r for r in rows if r.source == source]
        assert abs(mine[0].target - targets[source]) < 1e-6 * max(1, targets[source])
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 0.02 * targets[source] + 16
    assert all(r.taken <= 3 * r.size for r in rows)


def test_mixed_texts_hold_the_words_taken(spark):
    docs = mix_table(spark).withColumn("uses", F.lit("u")).withColumn("n_chars", F.length("text"))
    taken = mixture.words_taken(*mixture.plan_mix(docs, block_words=16)).agg(F.sum("taken")).first()[0]
    mixed = mixture.mixed_documents(docs, block_words=16)
    words = mixed.agg(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert mixed.columns == docs.columns and words == taken
    assert mixed.filter(F.length("text") != F.col("n_chars")).count() == 0
    assert mixture.mixed_documents(docs.limit(0)).count() == 0


def test_every_slot_of_the_mix_holds_a_block(spark, monkeypatch):
    monkeypatch.setattr(mixture, "SHARD_SLOTS", 16)
    monkeypatch.setattr(mixture, "SLOTS_PER_ROW", 10)
    docs = mix_table(spark)
    rows = mixture.mixed_blocks(docs, block_words=16).collect()
    assert sorted(16 * r.shard + r.slot for r in rows) == list(range(len(rows)))
    words = [len(r.text.split()) for r in rows]
    assert max(words) == 16 and sum(words) == mixture.words_taken(*mixture.plan_mix(docs, block_words=16)).agg(
        F.sum("taken")).first()[0]


def expected_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_letters_before_punctuation_in_many_scripts(spark):
    rng = random.Random(2)
    signs = "abZİıIßéΣςдЙщ中文ก้हि.,;:!?()'-_`~ \n09½²ǅﬁ\u0301\u0307"
    texts = ["İ. Hakkı", "Ali İ.,", "İİ!"] + ["".join(rng.choices(signs, k=rng.randrange(1, 12))) for _ in range(4000)]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in word_pieces(tokenizer_path()).sequences([t.encode() for t in texts])] == ids
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.row[0]: r.n_tokens for r in count_tokens(docs, ["doc_id"]).collect()} == {i: len(x) for i, x in enumerate(ids)}


def test_counts_and_files_match_the_tokenizer(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(3)
    ids = expected_ids()
    for common in (2, 500_000):  # nearly all words are shuffled, then none
        counts = count_tokens(docs, ["doc_id"], common_words=common).select("row.doc_id", "n_tokens").collect()
        assert sorted(map(tuple, counts)) == [(i, len(x)) for i, x in enumerate(ids)]
    assert count_tokens(docs.limit(0), ["doc_id"]).count() == 0
    files = token_files.write_tokens(docs, length=64)
    start, expected = 0, {}
    for i, found in enumerate(ids):
        data = np.array([*found, 1], "<u4")
        expected[i] = (start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
    assert {r.key: (r.start, r.n_ids, r.crc) for r in token_files.read_documents(files).collect()} == expected
    for file in files.collect():
        sequences, index = token_files.open_tokens(file.path)
        rows = sequences.read_all()
        assert rows.schema.field("ids").type.list_size == 64
        assert sum(map(sum, rows["mask"].to_pylist())) == sum(index["n_ids"].to_pylist()) == file.n_ids


def arc(version, records):
    extra = b"" if version == 1 else b"200 - - 0 f.arc "
    about = b"%d 0 archive\nfields\n\n" % version
    out = b"filedesc://f.arc 0.0.0.0 20200102 text/plain " + extra + b"%d\n" % len(about) + about + b"\n"
    for uri, body in records:
        out += uri + b" 192.0.2.1 20200102030405 text/html " + extra + b"%d\n" % len(body) + body + b"\n"
    return out


def test_archives_survive_conversion(spark):
    head = b"HTTP/1.1 200 OK\r\nX-Rank: %d\r\n\r\n"
    bodies = [b"a" * 2000, b"WARC/1.1\r\n\r\n\r\nfiledesc://x 1\n" * 60, b"", b"small", b"a" * 2000, b"small", b"a" * 2000]
    records = [(b"http://h/%d" % i, head % i + b) for i, b in enumerate(bodies)]
    files = [("one", arc(1, records[:3])), ("two", gzip.compress(arc(2, records[3:]))), ("empty", b""), ("null", None),
             ("cut", arc(1, [(b"http://h/9", b"x" * 50)])[:-20])]
    converted = web_archive.convert_arc(spark.createDataFrame(files, "path string, content binary"))
    rank = F.regexp_extract(F.col("http").cast("string"), r"X-Rank: (\d+)", 1).cast("int")
    folder = web_archive.write_warc(web_archive.mark_revisits(converted, rank), records_per_file=2)
    read = web_archive.read_warc(spark, folder).collect()
    about = {r.record_id: bytes(r.payload).decode() for r in read if r.record_type == "warcinfo"}
    rows = {r.uri[9:]: r for r in read if r.record_type != "warcinfo"}
    assert len(about) == 3 and len(rows) == len(bodies) == len(read) - 3
    assert all("isPartOf: f.arc" in text and "publisher: archive" in text for text in about.values())
    assert all(f"ARC version {1 if int(i) < 3 else 2}" in about[r.info_id] for i, r in rows.items())
    for i, body in enumerate(bodies):
        row = rows[str(i)]
        assert row.digest == hashlib.sha1(body).hexdigest() and row.date == "2020-01-02T03:04:05Z"
        assert row.http == head % i
        revisit = i in (0, 4)
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (rows["6"].record_id if revisit else None)
        assert (row.payload is None) if revisit else bytes(row.payload) == body


def test_garbled_lines_lose_no_other_record(spark):
    # Made-up archives: addresses with spaces, a line of noise, and a length beyond the end.
    records = [(b"http://h/a b  c", b"one"), (b"http://h/2", b"two\n"), (b"http://h/3", b"three")]
    noise, long = b"\x00 noise 12\nmore noise\n", b"http://h/x 192.0.2.1 20200102030405 text/html 99999\ncut\n"
    for version in (1, 2):
        whole = arc(version, records)
        at = whole.index(b"http://h/2")
        extra = long if version == 1 else long.replace(b"html ", b"html 200 - - 0 f.arc ")
        files = [("noise", whole[:at] + noise + whole[at:]), ("long", whole[:at] + extra + whole[at:]), ("whole", whole)]
        archives = spark.createDataFrame(files, "path string, content binary")
        found = [(r.uri.encode(), bytes(r.payload)) for r in web_archive.convert_arc(archives).filter("uri is not null").collect()]
        assert sorted(found) == sorted(records * 3)
        gaps = {r.path: (r.start, r.n_bytes, bytes(r.payload)) for r in web_archive.skipped_parts(archives).collect()}
        assert gaps == {"noise": (at, len(noise), noise), "long": (at, len(extra), extra)}


ENTITIES = ["ann.lee@mail.example.com", "+1 (017) 555-7713", "4111 1111 1111 1111", "198.51.100.7", "Mrs. Mary Jones",
            "Herr Schmidt", "Пані Олена Коваль", "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"]


def luhn(text):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", text))]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def test_surrogates_keep_format_and_identity(spark):
    texts = [f"{e} wrote. Then {e}, again." for e in ENTITIES] + [None, "", "Nothing here.", " and ".join(ENTITIES)]
    docs = spark.createDataFrame([(i, t, "b", 9) for i, t in enumerate(texts)], "doc_id long, text string, body string, n_replaced int")
    rows = {r.doc_id: r for r in surrogates.replace_entities(docs, "key").collect()}
    new = []
    for i, entity in enumerate(ENTITIES):
        first = rows[i].text.split(" wrote. Then ")[0]
        assert rows[i].text == f"{first} wrote. Then {first}, again." and first != entity and rows[i].n_replaced == 2
        new.append(first)
    assert rows[len(texts) - 1].text == " and ".join(new) and len(set(new)) == len(new)
    assert [rows[len(ENTITIES) + k].text for k in range(3)] == [None, "", "Nothing here."]
    assert luhn(new[2]) == 0 and new[4].startswith("Mrs. ") and re.fullmatch(r"Пані [А-яіІ]+ [А-яіІ]+", new[6])
    assert re.sub("[0-9]", "0", new[1]) == re.sub("[0-9]", "0", ENTITIES[1])


def replaced(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in surrogates.replace_entities(docs, "key").orderBy("doc_id").collect()]


def test_national_phones_and_people_are_found(spark):
    # Made-up numbers and people; the last text has neither.
    phones = ["(415) 555-0123", "415-555-0123", "415.555.0123", "1-415-555-0123", "(044) 555-01-23", "020 7946 0958", "01 99 00 12 34"]
    people = ["Dr. Jane Smith", "Dr Jane Smith", "Mr Smith", "Mr. Smith", "Prof. Dr. Jane Smith", "Herr Dr. Smith"]
    plain = "On 01-02-2024 12:30 the Smith family paid 1 250 000 for 12-34 Mill Road."
    found = replaced(spark, *[f"Ask {x} now." for x in phones + people], "Mr. John Smith came. Smith left; John Smith's hat, Smithson.", plain)
    for old, new in zip(phones, found):
        assert new != f"Ask {old} now." and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", f"Ask {old} now.")
    for old, new in zip(people, found[len(phones):]):
        assert "Smith" not in new and "Jane" not in new and new.startswith("Ask " + re.match(r"(?:(?:Dr|Mr|Prof|Herr)\.? )+", old)[0])
    given, family = re.match(r"Mr\. (\w+) (\w+) came", found[-2]).groups()
    assert found[-2] == f"Mr. {given} {family} came. {family} left; {given} {family}'s hat, Smithson."
    assert found[-1] == plain


def test_only_personal_data_is_replaced_and_all_of_it(spark):
    # Made-up numbers and people: a time stamp, a book and an order number, then a long secret and a long name.
    plain = ["at 1700000000000 ms", "ISBN 9781234567890", "order 1234 5678 9012 3456"]
    secret = "0123456789abcdef" * 16
    *same, found, named = replaced(spark, *plain, f"key {secret} end", "Dr. Juan Carlos Maria Garcia")
    assert same == plain
    assert re.fullmatch("key [0-9a-f]{256} end", found) and secret not in found and len(set(found[4:68])) > 8
    assert not {"Juan", "Carlos", "Maria", "Garcia"} & set(named.split()) and len(named.split()) == 5


def test_one_entity_has_one_surrogate_however_it_is_written(spark):
    # Made-up people and numbers.
    names = replaced(spark, "Mr. John Smith", "Mr. Smith", "Mrs Mary Smith", "Dr. John Lee")
    words = [n.split() for n in names]
    assert words[0][2] == words[1][1] == words[2][2] and words[0][1] == words[3][1] != words[2][1]
    for same in (["+1 (415) 555-0123", "+14155550123", "+1 415 555 0123"], ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"]):
        new = replaced(spark, *same)
        assert len({re.sub(r"\D", "", n) for n in new}) == 1 and new[0] != same[0]
        assert [re.sub("[0-9]", "0", n) for n in new] == [re.sub("[0-9]", "0", n) for n in same]
    assert replaced(spark, "415-555-0123")[0].replace("-", "") == re.sub(r"\D", "", replaced(spark, "+14155550123")[0])[1:]
    low, high = replaced(spark, "ann.lee@mail.example.com", "Ann.Lee@mail.example.com")
    assert low == high.lower() != high


def test_entities_in_conflict_get_other_surrogates(spark, monkeypatch):
    # Surrogates of one digit: the first attempts collide, and some are entities themselves.
    def tiny(entity, key, attempt=0):
        return F.concat(F.lit("e"), F.pmod(F.xxhash64(entity, F.lit(key), attempt), F.lit(12)).cast("string"))
    monkeypatch.setattr(surrogates, "surrogate", tiny)
    names = [f"n{i}" for i in range(6)] + ["e3", "e4"]
    entities = spark.createDataFrame([(n,) for n in names], "entity string")
    moved = {r.entity: r.attempt for r in surrogates.conflicts(entities, "k").collect()}
    tried = spark.createDataFrame([(n, moved.get(n, 0)) for n in names], "entity string, attempt int")
    given = [r[0] for r in tried.select(tiny(F.col("entity"), "k", F.col("attempt"))).collect()]
    assert len(set(given)) == len(names) and not set(given) & set(names)


def test_every_clash_of_surrogates_can_be_resolved(spark):
    # Made-up numbers: one without separators, and all that a short format has room for.
    phones = ["+14155550123", "+380441234567"] + [f"+3801{n}" for n in range(10, 100)] + [f"+3800{n}" for n in range(10, 100)]
    entities = spark.createDataFrame([(p,) for p in phones], "entity string")
    tried = entities.join(surrogates.conflicts(entities, "k"), "entity", "left").fillna(0)
    given = {r[0]: r[1] for r in tried.select(
        "entity", surrogates.surrogate(F.col("entity"), "k", F.col("attempt"))).collect()}
    assert len(set(given.values())) == len(phones) and not set(given.values()) & set(phones)
    assert given["+14155550123"].startswith("+1") and given["+380441234567"].startswith("+380")
    name = spark.range(1).select(*[F.length(surrogates.surrogate(F.lit("Lee"), "k", n)) for n in (0, 3)]).first()
    assert name[1] == name[0] + 6  # three more syllables


def test_names_keep_gender_and_script(spark):
    # Made-up people.
    women = ["Ms. Anna", "Mrs. Mary", "Mme Claire", "Пані Олена", "Пані Любов"]
    men = ["Mr. John", "Mr. Joshua", "Herr George", "Dr. Микола", "Dr. Тарас"]
    for people, ending in ((women, "[aа]"), (men, "[nн]")):
        for old, new in zip(people, replaced(spark, *people)):
            cyrillic = re.search("[а-яі]$", old)
            assert new != old and re.fullmatch(rf"\S+ {'[А-Я][а-яі]+' if cyrillic else '[A-Z][a-z]+'}", new)
            assert re.search(ending + "$", new)


def test_likelihood_tells_prose_from_shuffled_letters(spark):
    draw = random.Random(4)
    words = "river stone light paper garden window silver morning".split()
    prose = [" ".join(draw.choice(words) for _ in range(80)) for _ in range(60)]
    mixed = ["".join(draw.sample(t, len(t))) for t in prose[:10]]
    docs = spark.createDataFrame([(t,) for t in prose], "text string")
    network = pseudo_likelihood.train(docs)
    seen = spark.createDataFrame([(i, t) for i, t in enumerate([*prose[:10], *mixed, None, ""])], "i int, text string")
    found = {r.i: r.s for r in seen.select("i", pseudo_likelihood.score(seen, network).alias("s")).collect()}
    mean = [found[i].log_likelihood / found[i].n_tokens for i in range(20)]
    assert min(mean[:10]) > max(mean[10:])
    assert found[20] == found[21] == (0, 0.0)
    every = np.arange(pseudo_likelihood.IDS, dtype=np.uint16)
    for context in draw.sample(range(3000), 20):
        logs = network.log_probabilities(np.full((len(every), 4), context, np.uint16), every)
        assert abs(np.exp(logs).sum() - 1) < 1e-4


def test_likelihood_tells_prose_from_garbage_in_every_script(spark):
    # Made-up sentences; the garbage has the same number of letters of the same script.
    draw = random.Random(5)
    scripts = {"абвгдежзийклмнопрстуфхцчшщьюя": "річка камінь світло папір садок вікно срібло ранок".split(),
               "αβγδεζηθικλμνξοπρστυφχψω": "ποταμι πετρα φως χαρτι κηπος παραθυρο ασημι πρωι".split(),
               "".join(map(chr, range(0x4e00, 0x5e00))): "河流 石头 光明 纸张 花园 窗户 白银 早晨".split()}
    prose = {letters: [" ".join(draw.choice(words) for _ in range(60)) for _ in range(30)] for letters, words in scripts.items()}
    network = pseudo_likelihood.train(spark.createDataFrame([(t,) for ts in prose.values() for t in ts], "text string"))
    for letters, texts in prose.items():
        garbage = ["".join(c if c == " " else draw.choice(letters) for c in t) for t in texts[:5]]
        seen = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:5] + garbage)], "i int, text string")
        found = {r.i: r.s for r in seen.select("i", pseudo_likelihood.score(seen, network).alias("s")).collect()}
        mean = [found[i].log_likelihood / found[i].n_tokens for i in range(10)]
        assert min(mean[:5]) > max(mean[5:]) + 2


def test_one_score_by_hand(spark):
    network = pseudo_likelihood.WindowNetwork.fresh(["a", "b", "c"])
    network.rows = np.random.default_rng(1).normal(0, 1, network.rows.shape).astype(np.float32)
    ids, places, rows = pseudo_likelihood.IDS, pseudo_likelihood.PLACES, network.rows.astype(float).tolist()
    expected = 0
    for around, answer in (((0, 0, 2, 3), 1), ((0, 1, 3, 0), 2), ((1, 2, 0, 0), 3)):  # of "a b c"
        hidden = [math.tanh(sum(rows[c][h] * rows[k - 5][h] for k, c in enumerate(around)) + rows[-1][h]) for h in range(len(rows[0]))]
        hidden[0] = 1
        group, place = divmod(answer, places)
        for first, size, chosen in ((2 * ids, pseudo_likelihood.GROUPS, group), (ids + group * places, places, place)):
            odds = [math.exp(sum(x * y for x, y in zip(row, hidden))) for row in rows[first:first + size]]
            expected += math.log(odds[chosen] / sum(odds))
    docs = spark.createDataFrame([("A b  c",)], "text string")
    found = docs.select(pseudo_likelihood.score(docs, network).alias("s")).first().s
    assert found.n_tokens == 3 and abs(found.log_likelihood - expected) < 1e-3


def test_copies_of_the_network_are_averaged_by_what_they_saw(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "COPY_GROUPS", 3)
    draw, width = np.random.default_rng(2), pseudo_likelihood.HIDDEN + 2
    copies = draw.normal(0, 1, (20, 2, 5, width)).astype(np.float32)
    copies[..., -1] = draw.integers(0, 4, copies.shape[:-1])
    table = spark.createDataFrame([(c, p, copies[c, p].tobytes()) for c in range(20) for p in range(2)], pseudo_likelihood.AVERAGED)
    rows = pseudo_likelihood.average(table).collect()
    assert sorted(r.part for r in rows) == [0, 1]
    for row in rows:
        seen = copies[:, row.part, :, -1:]
        mean = (copies[:, row.part, :, :-1] * seen).sum(axis=0) / seen.sum(axis=0)
        assert np.allclose(np.frombuffer(row.rows, np.float32).reshape(5, width), np.hstack([mean, seen.sum(axis=0)]), atol=1e-5)


def test_every_window_of_every_text_is_trained_on(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "LEAST_WINDOWS", 1)
    texts = [f"w{i} common words here" for i in range(500)] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    network = pseudo_likelihood.train(docs)
    fresh = pseudo_likelihood.WindowNetwork.fresh(list(network.ids.own))
    met = np.unique(network.ids.windows(texts)[0])
    assert len(met) > 10 and (network.rows[met] != fresh.rows[met]).any(axis=1).all()


def test_windows_and_counts_match_plain_python(spark):
    texts = [None, "", "ab", "Ab 1é\n", "ab, 12 " * 50, "слово 河流x"]
    split = [[], [], ["ab"], ["ab", "1", "é"], ["ab", ",", "1", "2"] * 50, ["слово", "河", "流", "x"]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = {r.token: r.times for r in pseudo_likelihood.count_tokens(docs).collect()}
    assert counts == Counter(t for tokens in split for t in tokens)
    ids = pseudo_likelihood.TokenIds(["ab", ","])
    around, answers, sizes = ids.windows(texts)
    assert sizes.tolist() == list(map(len, split)) and (ids.id_of("ab"), ids.id_of(",")) == (1, 2)
    expected = []
    for tokens in split:
        t = [0, 0, *map(ids.id_of, tokens), 0, 0]
        expected += [(t[i - 2], t[i - 1], t[i + 1], t[i + 2], t[i]) for i in range(2, len(t) - 2)]
    assert list(map(tuple, np.column_stack([around, answers]).tolist())) == expected
