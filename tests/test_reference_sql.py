"""Every report and check against its reference SQL, run by DuckDB over the same tables.

Runs at scale 0.01 and on the odd tables (nulls, repeated rows and keys).
Reports with a stated order are compared in order; the others as multisets.
"""

from __future__ import annotations

import pytest

from conftest import duck, same_rows, tables_dir
from flowmart.operators import quality_sql
from flowmart.plans import (
    flow_jobs,
    flow_reports_sql,
    flow_retention,
    flow_retention_sql,
    flow_timelines,
    flow_timelines_sql,
    shop_changes_sql,
    shop_insights,
    shop_insights_sql,
    shop_jobs,
    shop_reports_sql,
    stream_jobs,
    stream_jobs_sql,
)

ORDERED = {
    "attack_distribution", "top_attack_types", "attacks_by_hour", "attacks_by_hour_exact",
    "suspicious_sources", "suspicious_sources_exact", "top_senders", "targeted_destinations",
    "targeted_ports", "targeted_ports_exact", "exploited_protocols", "exploited_protocols_true_rate",
    "high_risk_services", "high_risk_services_exact", "protocol_durations", "attack_category_by_hour",
    "flow_daily_summary", "attack_category_variants", "port_scan_sources", "top_customers", "sales_by_category", "customer_summary", "product_popularity",
}

FLOW = [
    "attack_distribution", "top_attack_types", "attacks_by_hour", "attacks_by_hour_exact",
    "suspicious_sources", "suspicious_sources_exact", "top_senders", "small_payload_attackers",
    "targeted_destinations", "targeted_ports", "targeted_ports_exact", "exploited_protocols",
    "exploited_protocols_true_rate", "high_risk_services", "high_risk_services_exact",
    "protocol_durations", "attack_category_by_hour", "flow_daily_summary", "attack_category_variants",
    "port_scan_sources", "traffic_cube",
]
TIMELINES = ["peak_open_flows", "attack_sequences", "beaconing_pairs"]
SHOP = [
    "top_customers", "order_details", "sales_by_category", "customer_summary", "customers_without_orders",
    "product_popularity", "account_directory", "product_stock_lookup", "order_total_reconciliation",
    "price_mismatch_lines",
]
QUALITY = ["check_not_null", "check_predicate", "check_unique", "check_foreign_key", "check_type_bounds",
           "shop_quality_audit"]

FLOW_TABLES = ["flow_ingest", "flow_notebook_preview", "flow_clean", "flow_quality_audit", "flow_duplicate_audit"]
SHOP_CHANGES = [
    "shop_table_setup", "assign_serial_ids", "insert_items_if_absent", "soft_delete_accounts", "update_stock_where", "adjust_stock",
    "purge_deleted_accounts", "delete_products_cascade", "product_lookup_by_name",
]
STREAMS = ["flow_stream_ingest", "hourly_attack_windows_stream", "stock_stream_apply"]
ORDERED |= {"flow_notebook_preview", "beaconing_pairs"}

CASES = (
    [(n, flow_jobs, flow_reports_sql) for n in FLOW + FLOW_TABLES]
    + [(n, flow_timelines, flow_timelines_sql) for n in TIMELINES]
    + [("flow_retention", flow_retention, flow_retention_sql)]
    + [("product_ratings", shop_insights, shop_insights_sql)]
    + [(n, shop_jobs, shop_changes_sql) for n in SHOP_CHANGES]
    + [(n, stream_jobs, stream_jobs_sql) for n in STREAMS]
    + [(n, shop_jobs, shop_reports_sql) for n in SHOP]
    + [(n, shop_jobs, quality_sql) for n in QUALITY]
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,jobs,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, jobs, sql):
    folder = tables_dir(scale)
    actual = getattr(jobs, f"{name}_job")(spark, folder).collect()
    expected = duck(getattr(sql, f"{name.upper()}_SQL"), folder)
    if name == "order_details":
        # Lines of one order may come in any order: compare the sort keys in order, rows as a multiset.
        same_rows([r[:2] for r in actual], [r[:2] for r in expected], ordered=True)
        same_rows(actual, expected)
    else:
        same_rows(actual, expected, ordered=name in ORDERED)
