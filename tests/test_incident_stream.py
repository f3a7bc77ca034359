"""Streamed attack incidents: restarts and repeated batches change nothing, and every attack flow ends up in one place."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import same_rows, tables_dir
from flowmart.plans.flow_jobs import cleaned_flows, flows_path
from flowmart.plans.flow_patterns import attack_incidents
from flowmart.streaming import incidents


def test_incidents_over_several_runs(spark, scratch):
    raw = spark.read.parquet(flows_path(tables_dir("sf0.01")))
    inbox, target, progress = (os.path.join(scratch, n) for n in ("inbox", "tables", "progress"))
    third = F.col("stime").try_cast("double")
    cuts = raw.select(F.percentile_approx(third, [0.33, 0.66])).first()[0]
    batches = [third.isNull() | (third < cuts[0]), (third >= cuts[0]) & (third < cuts[1]), third >= cuts[1]]
    closed_before = set()
    for batch in batches:  # a restart for each
        raw.where(batch).coalesce(1).write.mode("append").parquet(inbox)
        found = {tuple(r) for r in incidents.stream_attack_incidents(spark, inbox, target, progress).collect()}
        closed = {r for r in found if r[-1]}
        assert closed_before <= closed  # a closed incident never changes again
        closed_before = closed
    # The batches come in order of time, so no flow is late and the incidents are those of all flows at once.
    expected = attack_incidents(cleaned_flows(spark, tables_dir("sf0.01"))).collect()
    same_rows([r[:-1] for r in found], [tuple(r) for r in expected])
    assert closed and len(closed) < len(found)
