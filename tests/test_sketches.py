"""Approximate summaries checked against exact brute-force answers on the test tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from flowmart.operators.sketches import approx_distinct_per_group, heavy_hitters
from flowmart.plans import flow_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, scale):
    flows = flow_jobs.cleaned_flows(spark, tables_dir(scale))
    exact = Counter({r.srcip: r["count"] for r in flows.groupBy("srcip").count().collect()})
    n = sum(exact.values())
    got = {r.srcip: r.approx_flows for r in flow_jobs.heavy_hitter_sources_job(spark, tables_dir(scale)).collect()}
    assert len(got) == min(20, len(exact))
    assert all(abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert all(k in got for k, c in exact.items() if c > kth + 0.002 * n)


def test_heavy_hitters_with_a_hot_key_and_null(spark):
    values = ["hot"] * 3000 + [None] * 700 + [f"v{i % 2000}" for i in range(5300)]
    df = spark.createDataFrame([(v,) for v in values], "srcip string").repartition(6)
    got = [(r.srcip, r.approx_flows) for r in heavy_hitters(df, "srcip", k=3).collect()]
    assert got[:2] == [("hot", 3000), (None, 700)] and len(got) == 3


def test_heavy_hitters_when_all_are_equally_rare(spark):
    df = spark.range(9000).selectExpr("cast(id AS string) AS srcip")
    assert heavy_hitters(df, "srcip", k=20).count() == 20


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_sources_within_five_percent(spark, scale):
    flows = flow_jobs.cleaned_flows(spark, tables_dir(scale))
    exact = {r.dstip: (r.flows, r.n) for r in flows.groupBy("dstip").agg(
        F.count(F.lit(1)).alias("flows"), F.count_distinct("srcip").alias("n")).collect()}
    got = flow_jobs.unique_sources_approx_job(spark, tables_dir(scale)).collect()
    assert len(got) == len(exact)
    for r in got:
        flows_exact, n = exact[r.dstip]
        assert r.flows == flows_exact
        assert abs(r.approx_sources - n) <= max(1, 0.05 * n)


def test_duration_quantiles_rank_bounds(spark):
    folder = tables_dir("sf0.01")
    flows = flow_jobs.cleaned_flows(spark, folder)
    values = {}
    for r in flows.where(F.col("dur").isNotNull()).select("proto", "dur").collect():
        values.setdefault(r.proto, []).append(r.dur)
    got = flow_jobs.duration_quantiles_job(spark, folder).collect()
    assert {r.proto for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.proto])
        n = len(ordered)
        for q, v in ((0.5, r.median_duration), (0.95, r.p95_duration)):
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks, "a quantile must be one of the values"
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
        assert r.median_duration <= r.p95_duration


def test_distinct_estimate_is_zero_without_sources_and_exact_when_small(spark):
    df = spark.createDataFrame(
        [("d1", None), ("d1", None), ("d2", "a"), ("d2", "a"), ("d2", "b")] + [("d3", f"s{i}") for i in range(300)],
        "dstip string, srcip string",
    )
    got = {r.dstip: (r.flows, r.approx_sources) for r in approx_distinct_per_group(df, "dstip", "srcip").collect()}
    assert got == {"d1": (2, 0.0), "d2": (3, 2.0), "d3": (300, 300.0)}
