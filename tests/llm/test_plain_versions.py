"""Secret spans, source targets, shard tables and language votes against plain versions. All secrets here are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from flowmart.llm import language, mixing, secret_scan, sharding

NAMES = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token"))
BASE = (
    ("assign", rf"""({NAMES}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def test_base_spans_match_the_patterns_as_stated(spark):
    rng = random.Random(12)
    pieces = ["password", "Token", "api_key", "APIKEY", "paſſword", "secret", "=", ":", " ", "  ", "'", '"', "\n", "AKIA", "akia", "AKIA" + "Z9" * 6,
              "0f" * 8, "a" * 31, "é", "hunter2.", "x/y+z", "long-enough_1", "-", "eyJ", "Q"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(1500)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(f.start, f.kind, f.end) for f in r.findings] for r in secret_scan.scan_secrets(docs).collect()}
    kinds = [k for k, *_ in BASE]
    some = 0
    for i, text in enumerate(texts):
        spans = [(m.start(), kinds.index(k), m.end()) for k, p, g, least in BASE for m in re.finditer(p, text or "") if len(m[g]) >= least]
        assert [f for f in found[i] if f[1] in kinds] == [(a, kinds[k], b) for a, k, b in sorted(spans)], text
        some += bool(spans)
    assert some > 300


def test_targets_match_sharing_the_excess_again_and_again(spark):
    rng = random.Random(3)
    for _ in range(4):
        sizes = {s: rng.choice([0, 1, 10, 500, 4000]) for s in ["a", "b", "c", "d", None]}
        weights = {s: rng.choice([1.0, 2.0, 3.0]) for s in sizes}
        targets, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
        while free:
            share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
            full = {s for s in free if share[s] > 3 * sizes[s]}
            targets |= {s: 3.0 * sizes[s] for s in full} if full else share
            left -= sum(3.0 * sizes[s] for s in full)
            free = free - full if full else set()
        given = [spark.createDataFrame(list(t.items()), f"source string, {c}") for t, c in ((sizes, "source_size bigint"), (weights, "weight double"))]
        assert {r.source: r.target for r in mixing.source_targets(*given, 3).collect()} == pytest.approx(targets)


def test_shard_table_matches_turns_over_preference_lists():
    names, size = ["s-a", "s-b", "s-c", "s-d"], 101
    lists = []
    for name in names:
        digest = hashlib.sha256(name.encode()).digest()
        first, step = int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        lists.append([(first + i * step) % size for i in range(size)])
    owner: dict[int, int] = {}
    for shard in itertools.cycle(range(len(names))):
        if len(owner) == size:
            break
        owner[next(slot for slot in lists[shard] if slot not in owner)] = shard
    assert sharding.fill_table(names, size) == [owner[slot] for slot in range(size)]


def test_language_is_that_with_most_pairwise_wins():
    rng = random.Random(5)
    letters = {"en": "etaoin", "de": "enisrü", "nl": "enatij", "fr": "esaité", "xx": "kqzwvj"}
    texts = [(lang, " ".join("".join(rng.choices(a, k=5)) for _ in range(30))) for lang, a in letters.items() for _ in range(12)]
    model = language.LanguageModel(np.array([language.trigram_features(t) for _, t in texts]), [v for v, _ in texts])
    right = 0
    for lang, text in texts:
        x = language.trigram_features(text)
        choice = None
        machines = model.families
        for _ in range(2):  # the family, then the language within it
            wins = dict.fromkeys(machines.classes, 0)
            for (a, b), w in zip(itertools.combinations(machines.classes, 2), machines.weights):
                wins[a if float(np.append(x, 1.0) @ w) > 0 else b] += 1
            choice = max(wins, key=lambda c: wins[c])
            machines = model.within.get(choice, machines)
        right += model.predict(text)[0] == choice == lang
    assert right >= 0.95 * len(texts)
