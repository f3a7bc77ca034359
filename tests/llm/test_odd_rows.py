"""Rows that could end or slow down a job: repeated ids, missing ids, huge numbers, and very long or repetitive texts.

All secrets and tokens here are made up.
"""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

import corpus_pipeline
from flowmart.llm import embedding_dedup, jaccard_join, mixing, neighbours, packing, quality_crf, secret_scan, shingles, url_filters

VECTORS = "vec_id bigint, embedding array<double>"


def words(start: int, count: int = 40) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_an_id_with_two_texts_loses_neither_text_nor_link(spark):
    rows = [(0, words(0)), (1, words(0)), (1, words(100)), (2, words(200)), (2, words(300)), (3, words(201)), (4, words(301)), (4, words(301))]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id bigint, text string, text_id string, kept string").repartition(3)
    found = {(r.doc_id, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {(0, 0), (1, 0), (1, 1), (2, 2), (3, 2), (4, 2)}
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([rows[0], rows[2], rows[3], rows[4]])


def test_vectors_without_id_or_of_huge_length(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(40)]
    odd = [(None, rows[0][1]), (None, None), (100, (np.array(rows[1][1]) * 1e200).tolist()), (101, [1.7e308] * 8), (102, [1e-300] * 8)]
    vectors = spark.createDataFrame(rows + odd, VECTORS)
    found = embedding_dedup.deduplicate_embeddings(vectors).collect()
    assert len(found) == 45 and all(r.kept and not r.n_links and r.component_id is None for r in found if r.vec_id is None)
    assert {r.vec_id for r in found if r.component_id == 1} == {1, 100}
    near = neighbours.nearest_neighbours(vectors, vectors.where("vec_id IN (1, 2) OR vec_id IS NULL"), k=3).collect()
    assert {r.query_id for r in near} == {1, 2} and [r.vec_id for r in near if r.query_id == 1 and r.rank == 1] == [100]


def test_pages_with_clashing_columns(spark):
    pages = spark.createDataFrame([("https://a.org/x", "b", "r")], "url string, best string, rule_host string")
    (row,) = url_filters.judge_urls(pages, url_filters.rule_table(spark)).collect()
    assert (row.best, row.rule_host, row.rule, row.verdict) == ("b", "r", "org/", "allow")


@pytest.mark.parametrize("space", [" ", "\n"])
def test_a_million_spaces_are_encoded_as_by_the_tokenizer_file(space):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    text = f"a{space * 1_000_000}b"
    ids = packing.load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids
    assert packing.text_encoder(vocabulary, ()).encode(text) == np.array(ids, "<u4").tobytes()


def test_scanning_and_redacting_take_time_in_proportion_to_the_text(spark):
    start = time.perf_counter()
    text = "eyJ" * 350_000
    assert [s for r in secret_scan.RULES for s in r.spans(text, text.lower())] == []
    many = " ".join(f"password=hunter{i:08}" for i in range(30_000))
    token = "x eyJhbGciOiJIUzI1.eyJzdWIiOiIxMjM0.c2lnbmF0dXJl y"
    docs = secret_scan.scan_secrets(spark.createDataFrame([(1, many), (2, None), (3, "nothing"), (4, token)], "doc_id int, text string"))
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean == {1: " ".join(["[REDACTED]"] * 30_000), 2: None, 3: "nothing", 4: "x [REDACTED] y"}
    assert time.perf_counter() - start < 60


def test_long_texts_are_hashed_alike_in_pieces(monkeypatch):
    text = " ".join(f"Wörd{i % 97}" * (1 + i % 5) for i in range(3000)) + "\n\t" + "x" * 500 + " end "
    whole = shingles.word_hashes(text)
    monkeypatch.setattr(shingles, "PIECE", 64)
    assert np.array_equal(whole, shingles.word_hashes(text)) and len(whole) == len(text.split())


def test_fitting_uses_a_bounded_number_of_lines_and_scoring_all(spark):
    docs = spark.createDataFrame([(1, "a good line of words\n" * 50_000), (2, "#!$ %% 99\n" * 30), (3, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id bigint, quality int")
    features, lengths = quality_crf._middle(*quality_crf.line_features("x\n" * 5000))
    assert len(features) == len(lengths) == quality_crf.LINES_TO_FIT
    good, bad = quality_crf.train_quality_model(docs, labels).score(["a good line of words\n" * 50_000, "#!$ %% 99\n" * 30])
    assert good > bad


def test_no_document_is_taken_more_often_than_the_limit(spark):
    rows = [(i, None if i % 2 else "", "small") for i in range(40)] + [(50, "one two", "small")] + [(60 + i, "word " * 50, "large") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("small", 9.0), ("large", 1.0)], "source string, weight double")
    taken = mixing.mix_documents(docs, weights).where("source = 'small'").groupBy("doc_id").count().collect()
    assert {r["count"] for r in taken} == {3} and len(taken) == 41
