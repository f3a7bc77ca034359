"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest

from flowmart.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, rank string"


def expected_negatives(rows, anchors, positives=5, negatives=10, least=30, most=90):
    rows = sorted({(i, tuple(v), label) for i, v, label in rows})
    out = []
    for a, v, own in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label) for i, w, label in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == own][:positives]:
            hard = [s for s in scored if s[2] != own and least * -p <= 100 * -s[0] <= most * -p][:negatives]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j, _) in enumerate(hard, 1)]
    return sorted(out)


def whole_vectors(count=420, width=12):
    """Invented vectors of whole numbers: groups of near copies, equal scores, two lengths, zeros, and a common label."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(count, width)) * 40
    x[60:200] = x[:7].repeat(20, axis=0) + rng.normal(size=(140, width)) * 25
    x[200:240] = x[3]
    x[240:260] *= 9.0
    x[260:265] = 0.0
    labels = np.where(rng.random(count) < 0.5, 1, rng.integers(0, 4, count))
    return [(i, np.floor(v).tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]


@pytest.mark.parametrize("block", [8192, 50])
def test_negatives_match_a_comparison_with_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = whole_vectors()
    odd = [(900, None, 1), (901, [1.0] * 11 + [None], 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1),
           (904, [9.0] * 12, None), (None, [9.0] * 12, 1), (905, [], 1), (906, [5.0, 5.0], 1)]
    given = [(i, v, k, "x") for i, v, k in rows + rows[:30] + odd]  # 30 rows come twice
    vectors = spark.createDataFrame(given, SCHEMA).repartition(3)
    anchors = [r for r in rows if r[0] % 20 == 0 or r[0] in (201, 245, 261)]
    picked = vectors.where("vec_id % 20 = 0 OR vec_id IN (201, 245, 261, 900, 904)")
    found = hard_negatives.mine_hard_negatives(vectors, picked).collect()
    assert sorted(map(tuple, found)) == expected_negatives(rows, anchors)


def test_no_rows_and_no_anchors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 3.0], 1, "")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(vectors, vectors).collect() == []  # no other label
    assert hard_negatives.mine_hard_negatives(vectors, vectors.limit(0)).collect() == []
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), vectors).collect() == []


def test_coordinate_ranges_leave_out_most_vectors_and_no_partner():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2000, 8))
    x[:40] = x[0] + 0.1 * rng.normal(size=(40, 8))
    x *= 3.0 / np.linalg.norm(x, axis=1, keepdims=True)  # as in one bucket, the lengths are alike
    lists = hard_negatives.CoordinateLists(x)
    for least in (0.5, 4.0, 0.95 * float(x[0] @ x[0])):
        kept = lists.reaching(x[0], least)
        assert set(np.flatnonzero(x @ x[0] >= least)) <= set(kept.tolist())
    assert len(kept) < 300
