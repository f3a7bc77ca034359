"""The corpus pipeline and its stages on documents made up for the tests, odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from flowmart.llm import packing

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the stages use for columns of their own.
EXTRA = ("findings", "found", "others", "doc", "position", "size", "component_id", "score", "copies", "ids")
LONG = 40_000


def prose(seed: int, words: int = 120) -> str:
    """Invented words in sentences, different for each seed."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w.capitalize() if i % 12 == 0 else w + "." * (i % 12 == 11) for i, w in enumerate(made))


def junk(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("#$%&@!<>{}|0123456789") for _ in range(6)) for _ in range(80))


def row(doc_id, text, source="web"):
    return (doc_id, text, "en", source, None if text is None else len(text))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Documents with NULLs, repeated rows, copies, one very long text and columns with clashing names."""
    rows = [row(i, prose(i), ("web", "books", None)[i % 3]) for i in range(1, 31)]
    rows += [row(40, prose(1)), row(41, prose(2) + " end"), row(5, prose(5), "books")]
    rows += [row(50, None), row(51, ""), row(52, " \n "), row(None, prose(60)), row(None, prose(61)), row(53, prose(53, LONG))]
    # The password is made up.
    rows += [row(54, "password = hunter2hunter2 " + prose(54))]
    schema = ", ".join([DOCS, *(f"{name} string" for name in EXTRA)])
    return spark.createDataFrame([r + ("x",) * len(EXTRA) for r in rows], schema).repartition(3)


def test_one_document_of_each_group_stays(spark, odd_docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    ids = sorted((r.doc_id for r in kept.select("doc_id").collect()), key=lambda i: (i is None, i))
    assert ids == [*range(1, 31), 50, 51, 52, 53, 54, None, None]


def test_secrets_go_and_all_else_stays(spark, odd_docs):
    clean = corpus_pipeline.remove_secrets(spark, odd_docs, "")
    assert clean.columns == odd_docs.columns
    before, after = ({(r.doc_id, r.source, r.text, r.n_chars, r.findings) for r in d.collect()} for d in (odd_docs, clean))
    assert clean.count() == odd_docs.count()
    (changed,) = after - before
    assert changed[2] == "[REDACTED] " + prose(54) and changed[3] == len(changed[2]) and changed[0] == 54


def test_mixing_keeps_columns_and_repeats_whole_rows(spark, odd_docs):
    mixed = corpus_pipeline.mix_sources(spark, odd_docs, "")
    assert mixed.columns == odd_docs.columns
    assert set(mixed.collect()) <= set(odd_docs.collect())


def test_run_packs_good_documents_only(spark, scratch):
    """Documents 101 to 140 are junk; labels say so for half of them."""
    docs = [row(i, prose(i)) for i in range(1, 61)] + [row(i, junk(i)) for i in range(101, 141)] + [row(50_001, prose(1))]
    labels = [(i, 1, 0) for i in range(1, 31)] + [(i, 0, 0) for i in range(101, 121)] + [(31, None, None), (None, 1, 0)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    # One source has the whole budget, so every good document is taken once.
    assert {p.doc_id for p in pieces} == set(range(1, 61))
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        filled[p.sequence_id] = p.offset + p.length
    assert all(n == packing.WINDOW_TOKENS for s, n in filled.items() if s != max(filled))


def test_run_without_documents(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
