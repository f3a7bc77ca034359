"""The whole-script jobs: stored results equal the single jobs, and the shop sequence keeps its invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import same_rows, tables_dir
from flowmart.plans import flow_jobs, flow_reports, scripts
from flowmart.sources.store import read_input, table_path

NOW = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_flow_suite_stores_the_same_reports(spark, scratch):
    folder = tables_dir("sf0.001")
    summary = {r.step: r.rows for r in scripts.run_flow_reports(spark, flow_jobs.raw_flows(spark, folder), scratch).collect()}
    assert summary["network_traffic"] == flow_jobs.raw_flows(spark, folder).count()
    cleaned = flow_jobs.cleaned_flows(spark, folder)
    for name in ("attack_distribution", "targeted_ports", "protocol_durations", "small_payload_attackers"):
        stored = spark.read.parquet(table_path(scratch, "reports", name)).collect()
        same_rows(stored, getattr(flow_reports, name)(cleaned).collect())
        assert summary[name] == len(stored)


def test_shop_script_sequence(spark, scratch):
    folder = tables_dir("sf0.01")
    names = ("catalog", "accounts", "reviews", "shop_orders", "order_items", "signups", "order_batch",
             "order_batch_items", "stock_moves")
    inputs = {n: read_input(spark, folder, n) for n in names}
    summary = {r.step: r.rows for r in scripts.run_shop_script(spark, inputs, scratch, NOW).collect()}
    assert summary["catalog_after_restock"] == inputs["catalog"].count()
    accounts = spark.read.parquet(table_path(scratch, "customers", "accounts_2"))
    assert accounts.where("id = 1").first().deleted is True
    assert accounts.select("email").distinct().count() >= inputs["accounts"].select("email").distinct().count()
    outcome = spark.read.parquet(table_path(scratch, "sales", "placement_outcome"))
    assert outcome.count() == inputs["order_batch"].count()
    before = spark.read.parquet(table_path(scratch, "products", "catalog_2")).where("id = 1").first().stock_quantity
    after = spark.read.parquet(table_path(scratch, "products", "catalog_3")).where("id = 1").first().stock_quantity
    read = spark.read.parquet(table_path(scratch, "products", "stock_read")).first().stock_quantity
    assert read == before and after == before - 1
    assert summary["customer_summary"] == accounts.where(F.col("deleted") == F.lit(False)).count()
