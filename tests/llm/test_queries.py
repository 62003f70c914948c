"""The corpus queries and the pipeline on whole small tables, against plain Python."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from macrotrade.llm import benchmark_leaks, queries
from macrotrade.llm.corpus import read_table
from macrotrade.llm.pieces import tokenizer_path
from tests.llm.test_filters import counted, fingerprint


@pytest.fixture(scope="module")
def texts(spark, root_smoke):
    return {r.doc_id: r.text for r in read_table(spark, root_smoke, "documents").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.no_truncation()
    found = tokenizer.encode_batch([t or "" for t in texts.values()], add_special_tokens=False)
    return dict(zip(texts, (e.ids for e in found)))


def test_counts_and_fingerprints(spark, root_smoke, texts, ids):
    quality = queries.host_quality(spark, root_smoke).drop("host", "host_rate").collect()
    assert {r.doc_id: tuple(r)[1:6] for r in quality} == {i: counted(t) for i, t in texts.items()}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in quality)
    assert not any(r.kept and r.base_failed for r in quality)
    groups = queries.simhash_groups(spark, root_smoke).collect()
    assert {r.doc_id: r.fingerprint for r in groups} == {i: f"{fingerprint(t):016x}" for i, t in texts.items()}
    totals = queries.token_totals(spark, root_smoke).collect()
    assert {tuple(r) for r in totals} == {(i, len((t or "").encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in texts.items()}


def checked_index(rows, ids):
    start = 0
    for row in sorted(rows, key=lambda r: r.start):
        data = np.array([*ids[row.doc_id], 1], "<u4")
        assert tuple(row) == (row.doc_id, start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
    return [r.doc_id for r in sorted(rows, key=lambda r: r.start)]


def test_token_files(spark, root_smoke, ids):
    assert checked_index(queries.token_file_index(spark, root_smoke).collect(), ids) == sorted(ids)


def test_passages_and_surrogates(spark, root_smoke, texts):
    passages = read_table(spark, root_smoke, "benchmark").select("item_id", "text").collect()
    squeezed = {i: benchmark_leaks.squeeze(t) for i, t in texts.items()}
    exact = {(i, p.item_id) for p in passages if p.text for i, t in squeezed.items() if benchmark_leaks.squeeze(p.text) in t}
    found = {(r.doc_id, r.item_id): r.edits for r in queries.leaked_documents(spark, root_smoke).collect()}
    assert {k for k, edits in found.items() if not edits} == exact
    rows = queries.surrogate_texts(spark, root_smoke, "key").collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all((r.text == texts[r.doc_id]) == (r.n_replaced == 0) for r in rows)


def test_one_row_for_each_document_or_vector(spark, root_smoke, texts):
    languages = queries.predicted_languages(spark, root_smoke).collect()
    scores = queries.likelihood_scores(spark, root_smoke).collect()
    mix = queries.source_mix(spark, root_smoke).collect()
    for rows in (languages, scores, mix):
        assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in languages)
    assert all(r.log_likelihood <= 0 and (r.n_tokens > 0) == bool((texts[r.doc_id] or "").strip()) for r in scores)
    assert all(r.size == counted(texts[r.doc_id])[0] and 0 <= r.taken <= 3 * r.size for r in mix)
    vectors = queries.embedding_duplicates(spark, root_smoke).collect()
    assert len(vectors) == read_table(spark, root_smoke, "embeddings").count()
    assert all(r.kept == (r.vec_id == r.component_id) for r in vectors)


def test_every_stage_of_the_pipeline_keeps_its_promise(spark, root_smoke):
    docs = read_table(spark, root_smoke, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, root_smoke), "stage")
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] >= sizes[3] > 0 < sizes[4]
    index = corpus_pipeline.run(spark, root_smoke).collect()
    assert len(index) == sizes[4]
    starts = sorted((r.start, r.n_tokens) for r in index)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
