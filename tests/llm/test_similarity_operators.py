"""The similarity join, nearest neighbours and embedding near-duplicates against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flowmart.llm import embedding_dedup, jaccard_join, neighbours
from flowmart.llm.components import component_roots
from flowmart.llm.grouping import roots

VECTORS = "vec_id bigint, embedding array<float>, label int"


def expected_components(ids, linked):
    ids = sorted(ids)
    pairs = [(i, j) for i in range(len(ids)) for j in range(i) if linked(ids[i], ids[j])]
    a, b = (np.array([p[k] for p in pairs], int) for k in (0, 1))
    return dict(zip(ids, np.array(ids)[roots(len(ids), a, b)].tolist()))


def varied_texts():
    """Invented word lists: edited copies, a passage that many share, short, empty and missing texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = {}
    for i in range(0, 240, 4):
        base = rng.choices(words, k=rng.choice([12, 40, 90]))
        for k in range(4):
            edited = list(base)
            for _ in range(k):
                edited[rng.randrange(len(edited))] = "changed"
            texts[i + k] = " ".join(edited) + (f" {passage}" if i % 3 == 0 else "")
    return texts | {300: "One TWO", 301: "one two", 302: "", 303: None, 304: " \n", 305: "x " * 20_000, 306: "x y " * 3}


def test_similar_documents_match_brute_force(spark):
    texts = varied_texts()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def shingles(text):
        words = (text or "").translate(lower).split()
        size = min(5, len(words))
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    docs = spark.createDataFrame([(i, t, -1) for i, t in texts.items()], "doc_id bigint, text string, class_id int").repartition(3)
    found = {r.doc_id: r for r in jaccard_join.similar_documents(docs).collect()}
    expected = expected_components(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.n_shingles == len(sets[i]) for i, r in found.items())


def test_similar_documents_in_small_blocks(spark, monkeypatch):
    # A chain of near copies: neighbours link, the ends don't. Blocks of four rows split it over many tasks.
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    words = [f"v{i}" for i in range(130)]
    docs = spark.createDataFrame([(i, " ".join(words[i : i + 60])) for i in range(60)], "doc_id bigint, text string")
    assert {r.component_id for r in jaccard_join.similar_documents(docs).collect()} == {0}
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_divide_skip_finds_every_partner():
    rng = np.random.default_rng(5)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.sort(rng.choice(base, 80 + i % 20, replace=False)) for i in range(60)]
    got = {own: set(partners.tolist()) for own, partners in jaccard_join.divide_skip(sets)}
    for i, s in enumerate(sets):
        shared = [len(np.intersect1d(s, t)) for t in sets]
        assert got.get(i, set()) == {j for j, t in enumerate(sets) if j != i and 4 * shared[j] >= 3 * (len(s) + len(t) - shared[j])}


def test_component_roots(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 105), (105, 103), (7, 7), (None, 3)]
    found = dict(map(tuple, component_roots(spark.createDataFrame(chain, "x bigint, y bigint")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, 103: 100, 105: 100}


def test_component_of_a_node_with_many_links(spark):
    star = [(1000, i) for i in range(2000, 2500)] + [(2499, 999), (2100, 2101), (3000, 3001)]
    found = dict(map(tuple, component_roots(spark.createDataFrame(star, "x bigint, y bigint")).collect()))
    assert found == {**{i: 999 for i in [1000, *range(2000, 2500)]}, 3001: 3000}


def made_vectors(spark, count=600):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(count, 16))
    x[200:260] = x[3] + 0.1 * rng.normal(size=(60, 16))  # a large group of near copies
    x[300:310] = 5.0 * x[4]
    rows = [(i, v.tolist(), None) for i, v in enumerate(x.astype(np.float32))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0] * 15 + [None], 1), (903, [float("nan")] * 16, 1), (904, [float("inf")] * 16, 1), (905, [], 1), (906, [1.0], 1)]
    return x.astype(np.float32).astype(float), spark.createDataFrame(rows + odd, VECTORS).repartition(3)


@pytest.mark.parametrize("narrow", [0, 1024])
def test_embedding_groups_match_brute_force(spark, monkeypatch, narrow):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    monkeypatch.setattr(embedding_dedup, "NARROW", narrow)
    x, vectors = made_vectors(spark)
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    expected = expected_components(range(len(x)), lambda a, b: near[a, b])
    found = {r.vec_id: r for r in embedding_dedup.deduplicate_embeddings(vectors).collect()}
    assert all(found[i].n_links == near[i].sum() - 1 for i in range(len(x)))
    assert all(found[i].component_id == expected[i] for i in range(len(x)))
    assert all(found[i].n_links == 0 and found[i].kept and found[i].component_id == i for i in range(900, 907))
    assert embedding_dedup.deduplicate_embeddings(vectors.limit(0)).count() == 0


def test_embedding_links_across_cells_are_complete(spark):
    """Made-up copies that differ along two directions only, so that many lie straight across a cell's border."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 64)) * np.where(np.arange(64) < 2, 8.0, 0.5)
    x = x.astype(np.float32)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], VECTORS)
    found = {r.vec_id: r.n_links for r in embedding_dedup.deduplicate_embeddings(vectors).collect()}
    assert [found[i] for i in range(len(x))] == ((u @ u.T >= 0.95).sum(axis=1) - 1).tolist()


def test_neighbour_recall_and_ranks(spark):
    x, vectors = made_vectors(spark)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for q in range(0, len(x), 20):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -score))[:10]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(np.isclose(r.score, score[r.vec_id], rtol=1e-12) for r in mine)
        assert mine == sorted(mine, key=lambda r: (-r.score, r.vec_id))
        hits += len(set(best.tolist()) & {r.vec_id for r in mine})
    assert hits >= 0.9 * 10 * len(range(0, len(x), 20))
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_neighbour_recall_with_unequal_lengths(spark):
    """The extra coordinate takes 64 entries past a power of two."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 64))
    x *= np.exp(0.3 * rng.uniform(-1, 1, (500, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    x = x.astype(np.float32).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], VECTORS)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()}
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    best = {(q, int(i)) for q in range(0, 500, 20) for i in np.argsort(-score[q])[:20]}
    assert len(found & best) >= 0.9 * len(best)
