"""Plan shapes: reports and checks stay in the JVM and never gather rows into one partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from conftest import tables_dir
from flowmart.plans import flow_jobs, shop_cleanup, shop_jobs, shop_reports

FLOW = [
    "attack_distribution", "top_attack_types", "attacks_by_hour", "suspicious_sources", "top_senders",
    "small_payload_attackers", "targeted_destinations", "targeted_ports", "exploited_protocols",
    "high_risk_services", "protocol_durations", "attack_category_by_hour", "flow_daily_summary",
    "port_scan_sources", "unique_sources_approx", "duration_quantiles",
]
SHOP = [
    "top_customers", "order_details", "sales_by_category", "customer_summary", "customers_without_orders",
    "product_popularity", "order_total_reconciliation", "check_not_null", "check_predicate", "check_unique",
    "check_foreign_key", "check_type_bounds", "shop_quality_audit",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name,jobs", [(n, flow_jobs) for n in FLOW] + [(n, shop_jobs) for n in SHOP])
def test_plan_shape(spark, name, jobs):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, tables_dir("sf0.01")))
    assert not [op for op in FORBIDDEN if op in plan]
    # Only the shares of a total gather rows for a window, and only those of their few groups.
    assert name in ("attack_distribution", "top_attack_types") or "Window" not in plan or "SinglePartition" not in plan


def test_attack_distribution_reads_flows_once(spark):
    plan = plan_text(flow_jobs.attack_distribution_job(spark, tables_dir("sf0.01")))
    assert len([line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]) == 1


def test_reports_read_only_their_columns(spark):
    plan = plan_text(flow_jobs.attacks_by_hour_job(spark, tables_dir("sf0.01")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    fields = schema.split("struct<", 1)[1].rstrip(">").split(",")
    assert sorted(fields) == ["label:string", "stime:string"]


def small_accounts(spark):
    """Accounts that Spark would broadcast whole, as their size is known to be small."""
    return spark.range(1, 100).selectExpr("id", "concat('name ', id) AS name", "concat(id % 90, '@shop.test') AS email", "false AS deleted")


def test_finding_duplicate_accounts_broadcasts_nothing(spark):
    found = shop_cleanup.duplicate_accounts(small_accounts(spark))
    assert "BroadcastExchange" not in plan_text(found)
    assert sorted(map(tuple, found.collect())) == [(i + 90, i) for i in range(1, 10)]


def test_reports_do_not_broadcast_accounts(spark):
    accounts = small_accounts(spark)
    orders = spark.range(50).selectExpr("concat('O', id) AS id", "id % 7 + 1 AS customer_id", "current_timestamp() AS order_date", "2.50 AS total_amount")
    items = spark.range(50).selectExpr("concat('o', id) AS order_id", "id % 3 AS product_id", "1 AS quantity", "2.50 AS price")
    catalog = spark.range(3).selectExpr("id", "concat('product ', id) AS name")
    top = shop_reports.top_customers(accounts, orders)
    assert "BroadcastExchange" not in plan_text(top)
    assert [r.id for r in top.collect()] == [1, 2, 3]
    details = shop_reports.order_details(orders, accounts, items, catalog)
    assert re.search(r"\) SortMergeJoin.*\nLeft keys \[1\]: \[customer_id#", plan_text(details))
    assert details.count() == 50
