"""Incidents, spikes, shop insights and cleanup jobs against reference SQL and their own laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows, tables_dir
from flowmart.operators import quality
from flowmart.plans import (
    flow_patterns,
    flow_patterns_sql,
    shop_cleanup,
    shop_cleanup_sql,
    shop_insights,
    shop_insights_sql,
)
from flowmart.sources.shop import SHOP_SPECS, STORED_NAMES, read_shop_tables
from flowmart.sources.store import table_path

CASES = [
    ("attack_incidents", flow_patterns, flow_patterns_sql),
    ("traffic_spikes", flow_patterns, flow_patterns_sql),
    ("bought_together", shop_insights, shop_insights_sql),
    ("customer_retention", shop_insights, shop_insights_sql),
    ("merge_duplicate_accounts", shop_cleanup, shop_cleanup_sql),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,jobs,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, jobs, sql):
    actual = getattr(jobs, f"{name}_job")(spark, tables_dir(scale)).collect()
    same_rows(actual, duck(getattr(sql, f"{name.upper()}_SQL"), tables_dir(scale)))


def test_spike_is_found_only_after_a_full_day(spark):
    # Made-up flows: two an hour for two days, then a flood; another flood on the first day.
    def flood(hour, n):
        return [("10.0.0.9", f"10.0.1.{i}", hour * 3600.0, 0) for i in range(n)]

    rows = [r for hour in range(48) for r in flood(hour, 2)] + flood(5, 30) + flood(48, 40)
    found = flow_patterns.traffic_spikes(spark.createDataFrame(rows, "dstip string, srcip string, stime double, label int"))
    assert [(r.flows, r.usual_flows, r.sources, r.attacks) for r in found.collect()] == [(40, 2.0, 40, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validated_load_keeps_every_rule(spark, scratch, scale):
    tables = read_shop_tables(spark, tables_dir(scale))
    report = {r.table_name: r for r in shop_cleanup.load_valid_rows(tables, f"{scratch}/first").collect()}
    loaded = {
        n: spark.read.parquet(table_path(f"{scratch}/first", s.namespace, STORED_NAMES[n])) for n, s in SHOP_SPECS.items()
    }
    for name, r in report.items():
        assert r.input_rows == tables[name].count() == r.copies + r.loaded + r.quarantined
        assert r.copies == r.input_rows - tables[name].distinct().count()
        assert spark.read.parquet(f"{scratch}/first/quarantine/{name}").where(F.col("reason").isNull()).count() == 0
    assert quality.quality_audit(loaded).count() == 0
    again = shop_cleanup.load_valid_rows(loaded, f"{scratch}/second").collect()
    assert [(r.table_name, r.loaded) for r in again if r.quarantined or r.copies] == []


def test_validated_load_sets_conflicting_rows_aside(spark, scratch):
    # Made-up rows: two products share an id, two accounts an email, and a review names a refused product.
    tables = {n: t.limit(0) for n, t in read_shop_tables(spark, tables_dir("sf0.001")).items()}
    tables["catalog"] = spark.createDataFrame(
        [(1, "a", "x", "mug", 5, 1), (1, "b", "x", "mug", 5, 1), (2, "c", "x", "mug", 5, 1)],
        "id bigint, name string, description string, category string, price int, stock_quantity int",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    tables["accounts"] = spark.createDataFrame(
        [(4, "n", "e", "h"), (3, "n", "e", "h"), (5, "n", "f", "h"), (5, "n", "f", "h")],
        "id bigint, name string, email string, passwd_hash string",
    )
    tables["reviews"] = spark.createDataFrame(
        [(1, 1, 3, "r", 5), (2, 2, 4, "r", 5), (3, 2, 3, "r", 5)],
        "id bigint, product_id bigint, customer_id bigint, review string, rank int",
    )
    rows = {r[0]: tuple(r)[1:] for r in shop_cleanup.load_valid_rows(tables, scratch).collect()}
    assert rows["catalog"] == (3, 0, 1, 2)
    assert rows["accounts"] == (4, 1, 2, 1)
    assert rows["reviews"] == (3, 0, 1, 2)
    assert rows["order_items"] == (0, 0, 0, 0)
