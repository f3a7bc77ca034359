"""The attack classifier on held-out data: trained before the last day, scored on it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import tables_dir
from flowmart.plans import flow_jobs
from flowmart.plans.classifier import train_and_score


def test_held_out_accuracy(spark, scratch):
    flows = flow_jobs.cleaned_flows(spark, tables_dir("sf0.01"))
    metrics = train_and_score(flows, os.path.join(scratch, "model"), os.path.join(scratch, "predictions")).first()
    assert metrics.scored_rows > 0
    assert metrics.accuracy >= 0.95 and metrics.attack_recall >= 0.90
    assert os.path.exists(os.path.join(scratch, "model", "metadata"))


def test_any_number_of_protocols_and_no_scored_attack(spark, scratch):
    flows = flow_jobs.cleaned_flows(spark, tables_dir("sf0.01")).where("label = 0")
    flows = flows.withColumn("proto", F.concat(F.lit("p"), F.pmod(F.xxhash64("srcip", "sport", "stime"), F.lit(130)).cast("string")))
    metrics = train_and_score(flows, os.path.join(scratch, "model"), os.path.join(scratch, "predictions")).first()
    assert metrics.scored_rows > 0 and metrics.attack_recall is None and metrics.attack_precision is None
