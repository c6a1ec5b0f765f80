"""The runnable text jobs and the corpus pipeline on small made-up tables, column by column, and on empty ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from transitflow.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn int, role string, text string",
}
ENGLISH = [f"{a}{b}" for a in ("the", "cat", "mat", "sat", "other", "this") for b in ("", "s", "ing", "ed", "er", "ly")]
GERMAN = [f"{a}{b}" for a in ("der", "hund", "katze", "sofa", "liegt", "auf") for b in ("", "en", "ung", "heit", "isch", "lich")]


def made_up_tables():
    rng = random.Random(10)
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    docs = [[i, text(ENGLISH if i % 2 else GERMAN, rng.randint(15, 60)), "en" if i % 2 else "de", "abc"[i % 3]] for i in range(120)]
    items = [["q1", text(ENGLISH, 14)], ["q2", text(GERMAN, 12)], ["q3", "two words"], ["q4", None]]
    docs += [[200, docs[7][1], "en", "a"], [201, docs[8][1] + " ende", "de", None], [202, f"{text(ENGLISH, 9)} {items[0][1]} {text(ENGLISH, 9)}", "en", "b"]]
    docs += [[203, None, "en", "a"], [204, "", None, None], [205, "!? 12", "de", "a"], [206, "One Two", None, "a"], [207, "x " * 3000, "en", "b"]]
    rows = {
        "documents": [(*d, None if d[1] is None else len(d[1])) for d in docs],
        "labels": [(i, 1, 0) for i in range(0, 120)] + [(207, 0, 0)],
        "benchmark": [tuple(i) for i in items],
        "pages": [(1, "http://A.example.org/es/x?q", ""), (2, "https://b.org#f", None), (3, "http://x.com/de/", ""), (4, "http://x.com/fr", ""), (5, None, None), (6, "x.org/", ""), (7, "ftp://example.org/en/12", "")],
        "embeddings": [(i, [float(x) for x in v], c) for i, (v, c) in enumerate([([1, 0, 0, 1], 1), ([2, 0, 0, 2.1], 1), ([0, 1, 0, 0], 1), ([1, 0, 0, 1], 2), ([0, 0, 0, 0], 1)])] + [(9, None, 1), (10, [1.0, 0.0, 0.0, 1.0], None)],
        "conversations": [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "<|end|>"), (2, 0, "user", None)],
    }
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_tables()


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).withColumns({"row": F.lit(1), "key": F.lit("x")}).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def held(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus == 2


def test_languages(spark, rows, data_dir):
    found = {r.doc_id: r for r in queries.predict_languages(spark, data_dir).collect()}
    assert len(found) == len(rows["documents"]) and all(r.held_out == held(i, 4) and 0 <= r.score <= 1 for i, r in found.items())
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") for i in range(120))
    assert [found[i].lang_pred for i in (203, 204, 205)] == ["und"] * 3


def test_word_scores(spark, rows, data_dir):
    tokens = {d[0]: re.findall(r"[^\x20\x09-\x0D]+", (d[1] or "").lower()) + [None] for d in rows["documents"]}
    counts = {}
    for i, words in tokens.items():
        for w in words if not held(i, 7) else []:
            counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    for r in queries.score_documents(spark, data_dir).collect():
        words = tokens.pop(r.doc_id)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id, 7), len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in words)) and r.score < 0
    assert not tokens


def test_near_duplicate_columns(spark, rows, data_dir):
    found = {r.doc_id: r for r in queries.group_near_duplicates(spark, data_dir).collect()}
    assert (found[200].component_id, found[201].component_id) == (7, 8)
    assert all(r.kept == (r.component_id == i) for i, r in found.items()) and sum(not r.kept for r in found.values()) == 2
    assert (found[203].n_shingles, found[206].n_shingles, found[207].n_shingles) == (0, 1, 1)


def test_token_counts(spark, rows, data_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {d[0]: d[1] or "" for d in rows["documents"]}
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.count_document_tokens(spark, data_dir).collect()}
    counts = {i: len(tokenizer.encode(t, add_special_tokens=False)) for i, t in texts.items()}
    assert found == {i: (len(t.encode()), counts[i], counts[i] > 2048) for i, t in texts.items()} and found[207][2]


def test_source_mix(spark, rows, data_dir):
    found = queries.mix_sources(spark, data_dir).collect()
    sizes = {d[0]: len(re.findall(r"[^\x20\x09-\x0D]+", d[1] or "")) for d in rows["documents"]}
    sources = {d[0]: d[3] for d in rows["documents"]}
    assert {r.doc_id: r.size for r in found} == sizes and all(r.taken in (0, r.size, 2 * r.size) for r in found)
    assert sum({sources[r.doc_id]: r.target for r in found}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(map(tuple, queries.mix_sources(spark, data_dir).collect())) == sorted(map(tuple, found))


def test_url_verdicts(spark, data_dir):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.judge_page_urls(spark, data_dir).collect()}
    assert found[1] == ("a.example.org", "/es/x", "example.org/es/", "block") and found[7] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[3] == ("x.com", "/de/", "com/de/", "block") and found[4][2:] == (None, "allow") and found[5] == ("", "", None, "allow") == found[6]
    assert found[2][:2] == ("b.org", "")


def test_benchmark_passages(spark, data_dir):
    found = {r.doc_id: r for r in queries.find_benchmark_passages(spark, data_dir).collect()}
    assert (found[202].n_words, found[202].n_hit, found[202].n_items, found[202].contaminated) == (32, 14, 1, True)
    assert found[202].items_sha256 == hashlib.sha256(b"q1").hexdigest() and found[203].items_sha256 == hashlib.sha256(b"").hexdigest()
    assert [i for i, r in found.items() if r.contaminated] == [202]


def test_vector_links(spark, data_dir):
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in queries.link_near_duplicate_vectors(spark, data_dir).collect()}
    assert found == {0: (1, 0, True), 1: (1, 0, False), **{i: (0, i, True) for i in (2, 3, 4, 9, 10)}}


def test_every_job_takes_empty_tables(spark, empty_dir):
    jobs = [queries.predict_languages, queries.judge_page_urls, queries.group_near_duplicates, queries.score_documents, queries.count_document_tokens]
    jobs += [queries.judge_document_quality, queries.mix_sources, queries.link_near_duplicate_vectors, queries.find_benchmark_passages]
    jobs += [queries.prove_documents, queries.code_documents, queries.mine_collocations, corpus_pipeline.run]
    for job in jobs:
        assert job(spark, empty_dir).count() == 0, job


def test_pipeline_drops_what_each_stage_is_for(spark, data_dir):
    documents = spark.read.parquet(data_dir + "/documents.parquet")
    docs, left = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == documents.columns, name
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    quality, language, single, clean = left
    assert 207 not in quality and len(set(range(120)) - quality) <= 1
    assert not language & {203, 204, 205} and set(range(120)) & quality <= language
    assert not single & {200, 201} and 202 in single and clean == single - {202}
    mixed = corpus_pipeline.run(spark, data_dir)
    assert {r.doc_id for r in mixed.collect()} <= clean and mixed.count() > 0
