"""Operators on empty inputs return empty results instead of failing."""

from __future__ import annotations

import datetime as dt

from flowmart.operators import changes
from flowmart.operators.ledger import stock_ledger
from flowmart.operators.sketches import heavy_hitters
from flowmart.plans import flow_reports, shop_jobs
from flowmart.streaming.jobs import CLEANED_FLOW_SCHEMA

NOW = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
CATALOG = "id bigint, name string, description string, category string, price decimal(10,2), stock_quantity int"


def test_empty_change_inputs(spark, scratch):
    catalog = spark.createDataFrame([(1, "mug", "d", "mug", None, 3)], CATALOG)
    moves = spark.createDataFrame([], "move_id bigint, product_id bigint, delta int, moved_at timestamp, reason string")
    assert stock_ledger(catalog, moves).count() == 0
    assert changes.assign_serial_ids(spark.createDataFrame([], "seq bigint"), "seq", 5).count() == 0
    tables = {
        "shop_orders": spark.createDataFrame([], "id string, customer_id bigint, order_date timestamp, total_amount decimal(10,2)"),
        "order_items": spark.createDataFrame([], "order_id string, product_id bigint, quantity int, price decimal(10,2)"),
        "catalog": catalog,
        "accounts": spark.createDataFrame([(1, "A")], "id bigint, name string"),
    }
    batch = spark.createDataFrame([], "id string, customer_id bigint, total_amount decimal(10,2)")
    lines = spark.createDataFrame([], "order_id string, product_id bigint, quantity int, price decimal(10,2), line_no bigint")
    assert shop_jobs.place_orders_each(tables, batch, lines, NOW, scratch).count() == 0


def test_empty_flows(spark):
    flows = spark.createDataFrame([], CLEANED_FLOW_SCHEMA)
    assert flow_reports.attack_distribution(flows).count() == 0
    assert flow_reports.suspicious_sources(flows).count() == 0
    assert heavy_hitters(flows, "srcip").count() == 0
