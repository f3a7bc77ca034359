"""Retention of stored flows: what stays of old days, reruns, stops and later corrections, on small made-up flows."""

from __future__ import annotations

import datetime as dt

import pytest

from flowmart.plans import flow_days, flow_retention
from flowmart.sources.flows import RAW_FLOW_SCHEMA

FLOW = "srcip string, sport string, dstip string, dsport string, proto string, label int, sbytes int, dbytes int, stime double"
DAY = 86400.0
TODAY = dt.date(1970, 1, 11)


def day_of_flows(day, normal=60, attacks=2):
    """Flows of one day, three for each normal connection; one has no source and no label."""
    rows = [("a", str(i // 3), "b", "80", "tcp", 0, 1, 2, day * DAY + i) for i in range(normal)]
    rows += [("x", "1", "b", "80", "tcp", 1, 1, 2, day * DAY) for _ in range(attacks)]
    return [*rows, (None, "1", "b", None, "udp", None, None, 5, day * DAY + 7)]


def summaries(spark, root):
    return {str(r.day): (r.flows, r.attacks, r.bytes_sent, r.stored_flows) for r in flow_retention.day_summaries(spark, root).collect()}


def test_old_days_shrink_and_keep_their_summary(spark, scratch, monkeypatch):
    rows = [r for day in (1, 6, 7, 10) for r in day_of_flows(day)] + [("a", "1", "b", "80", "tcp", 0, 1, 1, None)]
    flow_days.replace_days(spark.createDataFrame(rows, FLOW), scratch)
    limits = {"whole_days": 3, "kept_days": 5, "one_in": 4}
    before = summaries(spark, scratch)
    assert set(before.values()) == {(63, 2, 62, 63)}

    with monkeypatch.context() as stopped:  # a run that is stopped before it takes effect
        stopped.setattr(flow_retention, "publish", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            flow_retention.apply_retention(spark, scratch, TODAY, **limits)
    assert summaries(spark, scratch) == before

    assert flow_retention.apply_retention(spark, scratch, TODAY, **limits) == {"thinned": ["1970-01-07"], "dropped": ["1970-01-02"]}
    after = summaries(spark, scratch)
    assert {d: s[:3] for d, s in after.items()} == {d: s[:3] for d, s in before.items()}
    assert after["1970-01-02"][3] == 0 and after["1970-01-08"][3] == after["1970-01-11"][3] == 63
    thin = flow_days.stored_days(spark, scratch).where(f"stime >= {6 * DAY} AND stime < {7 * DAY}").collect()
    connections = [r.sport for r in thin if r.srcip == "a"]
    assert sum(r.label == 1 for r in thin) == 2 and 0 < len(connections) < 60
    assert all(connections.count(c) == 3 for c in connections)
    assert flow_days.stored_days(spark, scratch).where("stime IS NULL").count() == 1

    assert flow_retention.apply_retention(spark, scratch, TODAY, **limits) == {"thinned": [], "dropped": []}
    assert summaries(spark, scratch) == after

    # A correction makes a dropped and a thinned day whole again; the next run takes their new summaries.
    flow_days.replace_days(spark.createDataFrame(day_of_flows(1, 3) + day_of_flows(6, 0, 0)[:1], FLOW), scratch)
    assert summaries(spark, scratch)["1970-01-02"] == (6, 2, 5, 6)
    flow_retention.apply_retention(spark, scratch, TODAY, **limits)
    assert summaries(spark, scratch)["1970-01-02"] == (6, 2, 5, 0)


def test_everything_may_be_dropped_or_thinned_away(spark, scratch):
    flow_days.replace_days(spark.createDataFrame([("a", "1", "b", "80", "tcp", 0, 1, 2, d * DAY) for d in (1, 2)], FLOW), scratch)
    far = 2**32  # no connection is left
    assert flow_retention.apply_retention(spark, scratch, TODAY, 1, 30, far)["thinned"] == ["1970-01-02", "1970-01-03"]
    assert set(summaries(spark, scratch).values()) == {(1, 0, 1, 0)}
    assert flow_retention.apply_retention(spark, scratch, TODAY, 1, 2)["thinned"] == []
    assert set(summaries(spark, scratch).values()) == {(1, 0, 1, 0)}


def test_no_flows_at_all(spark, tmp_path):
    spark.createDataFrame([], RAW_FLOW_SCHEMA).write.parquet(str(tmp_path / "flows.parquet"))
    assert flow_retention.flow_retention_job(spark, str(tmp_path)).collect() == []
