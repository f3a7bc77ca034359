"""Time lines of addresses: ties, NULL addresses, hot addresses and window edges on small made-up flows."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa

from conftest import same_rows, tables_dir
from flowmart.plans import flow_jobs, flow_reports, flow_timelines

FLOW = "srcip string, dstip string, attack_cat string, label int, stime double, ltime double"


def test_open_flows_touch_at_both_ends(spark):
    spans = [("a", 0, 5), ("a", 5, 9), ("a", 9, 9), ("a", 20, 22), ("a", 21, 30), (None, 3, 3), ("", 1, 2), ("b", 5, 4), ("b", None, 4)]
    flows = spark.createDataFrame([("s", d, "x", 1, float(a) if a is not None else None, float(b)) for d, a, b in spans], FLOW)
    found = {r.dstip: (r.flows, r.peak_open, r.peak_at.second) for r in flow_timelines.peak_open_flows(flows).collect()}
    assert found == {"a": (5, 2, 5), None: (1, 1, 3), "": (1, 1, 1)}


def test_open_flows_of_a_hot_destination(spark):
    rng = random.Random(1)
    spans = [(s := rng.randrange(500), s + rng.randrange(60)) for _ in range(3000)]
    flows = spark.createDataFrame([("s", "hot", "x", 1, float(a), float(b)) for a, b in spans], FLOW).repartition(6)
    counts = {t: sum(a <= t <= b for a, b in spans) for t in range(560)}
    (row,) = flow_timelines.peak_open_flows(flows).collect()
    best = max(counts.values())
    assert (row.flows, row.peak_open, row.peak_at.timestamp()) == (3000, best, min(t for t, n in counts.items() if n == best))


def test_sequences_match_a_search_of_all_orders(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([" DoS", "dos", "scan", "worm", "shell", "Normal"]), rng.randrange(0, 400) * 60.0) for _ in range(150)]
    flows = spark.createDataFrame([(s, "d", c, 1, t, t) for s, c, t in rows] + [("z", "d", "dos", 0, 1.0, 1.0), ("z", "d", "scan", 1, 2.0, 2.0)], FLOW)
    shown = {}
    for source in ("a", "b", "c", None):
        events = sorted({(t, c.strip().lower()) for s, c, t in rows if s == source and c != "Normal"})
        for n in (2, 3, 4):
            for some in itertools.combinations(events, n):
                times, names = zip(*some)
                if len(set(names)) == n == len(set(times)) and times[-1] - times[0] <= 3600:
                    shown.setdefault((n, " > ".join(names)), set()).add(source)
    ranked = sorted((n, -len(s), p) for (n, p), s in shown.items())
    expected = [(n, p, -s) for k in (2, 3, 4) for n, s, p in [r for r in ranked if r[0] == k][:20]]
    same_rows(flow_timelines.attack_sequences(flows).collect(), expected)


def test_patterns_of_busy_sources_leave_in_small_batches():
    seen = [{"stime": float(t), "category": f"c{(7 * t) % 10}"} for t in range(200)]
    kind = pa.list_(pa.struct([("stime", pa.float64()), ("category", pa.string())]))
    pieces = pa.RecordBatch.from_arrays([pa.array([f"s{i}" for i in range(12)]), pa.array([seen] * 12, kind)], ["source", "seen"])
    sizes = [b.num_rows for b in flow_timelines.shown_patterns(iter([pieces]), 3600, 4)]
    each = 10 * 9 + 10 * 9 * 8 + 10 * 9 * 8 * 7
    assert sum(sizes) == 12 * each and max(sizes) < flow_timelines.PATTERNS_AT_ONCE + each


def test_preview_shows_ten_different_cleaned_flows(spark):
    folder = tables_dir("sf0.001")
    shown = flow_reports.flow_preview(flow_jobs.cleaned_flows(spark, folder))
    rows = [tuple(r) for r in shown.collect()]
    cleaned = {tuple(r) for r in flow_jobs.cleaned_flows(spark, folder).select(*shown.columns).collect()}
    assert len(rows) == 10 and len(set(rows)) > 1 and set(rows) <= cleaned
