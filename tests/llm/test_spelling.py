"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from flowmart.llm import spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_groups(texts):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


def invented_texts():
    """Invented words of few letters, so that many are one edit apart, with accents, capitals and long runs."""
    rng = random.Random(8)
    stems = ["".join(rng.choices("abcé", k=rng.choice([4, 5, 6, 7]))) for _ in range(150)]
    texts = [" ".join(w if rng.random() < 0.8 else w.upper() for w in rng.choices(stems, rng.choices(range(1, 151), k=150), k=60)) for _ in range(60)]
    long = "ab" * 30_000
    chain = ["chain"] * 40 + ["chaiu"] * 20 + ["chauu"] * 10 + ["cuauu"] * 5 + ["Étude étude ÉTUDE"] * 3
    return texts + [None, "", "1234 -- .", f"{long} {long}x. {long} {long}x {long},{long}x", " ".join(chain), "××××× " * 3]


@pytest.mark.parametrize("blocks", [1 << 22, 7])
def test_groups_match_a_comparison_of_all_words(spark, monkeypatch, blocks):
    texts = invented_texts()
    if blocks == 7:  # many passes over small parts of the filters
        texts = texts[:2] + texts[-2:]
        monkeypatch.setattr(spelling, "EDITS_AT_ONCE", 50)
    monkeypatch.setattr(spelling, "BLOCKS_AT_ONCE", blocks)
    docs = spark.createDataFrame([(t, i, i) for i, t in enumerate(texts)], "text string, n bigint, word int").repartition(3)
    found = spelling.group_spellings(docs).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_groups(texts)


def test_texts_without_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling.group_spellings(docs).collect() == []
    assert spelling.group_spellings(docs.limit(0)).collect() == []
