"""Whole analyses run end to end: the flow report suite and the shop script.

Each stores the tables it produces under one run folder and returns a
summary with one row per stored result (``step``, ``rows``), so a caller can
see what was produced and read any result back from the folder.

The flow suite cleans the flows once and stores them; every report then
reads the stored, typed table, so filters and column pruning reach the
Parquet scan instead of re-parsing text for each report.

The shop script applies its changes in order, each step reading the tables
the step before it stored: create the tables, merge the signups, soft-delete
account 1, restock, place the new orders one by one, apply the stock moves,
read product 1's stock and take one unit, then run the six shop reports.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.operators import changes
from flowmart.plans import flow_reports, shop_jobs, shop_reports
from flowmart.plans.flow_jobs import raw_flows, store_cleaned_flows
from flowmart.sources.shop import SHOP_SPECS
from flowmart.sources.store import new_run_dir, read_input, table_path, write_table


def _summary(spark: SparkSession, stored: dict[str, str]) -> DataFrame:
    parts = [
        spark.read.parquet(path).select(F.lit(step).alias("step"), F.count(F.lit(1)).alias("rows"))
        for step, path in stored.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_flow_reports(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Clean ``raw`` flows once, store them, then store the preview and the eleven reports."""
    stored = {"network_traffic": table_path(root, "network_ids", "network_traffic")}
    flows = store_cleaned_flows(raw, stored["network_traffic"])
    reports = {
        "flow_preview": flow_reports.flow_preview(flows),
        "attack_distribution": flow_reports.attack_distribution(flows),
        "top_attack_types": flow_reports.top_attack_types(flows),
        "attacks_by_hour": flow_reports.attacks_by_hour(flows),
        "suspicious_sources": flow_reports.suspicious_sources(flows),
        "top_senders": flow_reports.top_senders(flows),
        "small_payload_attackers": flow_reports.small_payload_attackers(flows),
        "targeted_destinations": flow_reports.targeted_destinations(flows),
        "targeted_ports": flow_reports.targeted_ports(flows),
        "exploited_protocols": flow_reports.exploited_protocols(flows),
        "high_risk_services": flow_reports.high_risk_services(flows),
        "protocol_durations": flow_reports.protocol_durations(flows),
    }
    for name, df in reports.items():
        stored[name] = table_path(root, "reports", name)
        df.write.parquet(stored[name])
    return _summary(spark, stored)


def flow_report_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_flow_reports(spark, raw_flows(spark, tables_dir), new_run_dir(spark, "flow-suite"))


def run_shop_script(
    spark: SparkSession, inputs: dict[str, DataFrame], root: str, now: dt.datetime | None = None
) -> DataFrame:
    """Apply the shop script's steps in order to ``inputs`` and store every table and report."""
    now = now or dt.datetime.now(dt.timezone.utc)
    stored: dict[str, str] = {}

    def keep(step: str, namespace: str, table: str, df: DataFrame) -> DataFrame:
        stored[step] = table_path(root, namespace, table)
        return write_table(df, stored[step])

    tables = shop_jobs.open_shop_tables({name: inputs[name] for name in SHOP_SPECS}, f"{root}/initial")
    accounts = keep(
        "accounts_after_signups",
        "customers",
        "accounts_1",
        shop_jobs.merge_signups(tables["accounts"], inputs["signups"], now.replace(tzinfo=None)),
    )
    accounts = keep("accounts_after_soft_delete", "customers", "accounts_2", changes.soft_delete(accounts, [1]))
    catalog = keep("catalog_after_restock", "products", "catalog_1", shop_jobs.restock(tables["catalog"]))
    placement_root = f"{root}/placement"
    outcome = shop_jobs.place_orders_each(
        {"shop_orders": tables["shop_orders"], "order_items": tables["order_items"], "catalog": catalog,
         "accounts": accounts},
        inputs["order_batch"],
        inputs["order_batch_items"],
        now,
        placement_root,
    )
    keep("placement_outcome", "sales", "placement_outcome", outcome)
    placed = shop_jobs.stored_shop_tables(spark, placement_root)
    orders, items, catalog = placed["shop_orders"], placed["order_items"], placed["catalog"]
    catalog = keep(
        "catalog_after_stock_moves",
        "products",
        "catalog_2",
        changes.adjust_stock(catalog, changes.net_moves(inputs["stock_moves"])),
    )
    keep("stock_read_product_1", "products", "stock_read", shop_reports.product_stock_lookup(catalog, 1))
    catalog = keep(
        "catalog_after_take_one",
        "products",
        "catalog_3",
        changes.adjust_stock(catalog, spark.range(1).select(F.lit(1).alias("product_id"), F.lit(-1).alias("net"))),
    )
    reports = {
        "top_customers": shop_reports.top_customers(accounts, orders),
        "order_details": shop_reports.order_details(orders, accounts, items, catalog),
        "sales_by_category": shop_reports.sales_by_category(orders, items, catalog),
        "customer_summary": shop_reports.customer_summary(accounts, orders),
        "customers_without_orders": shop_reports.customers_without_orders(accounts, orders),
        "product_popularity": shop_reports.product_popularity(catalog, items),
    }
    for name, df in reports.items():
        keep(name, "reports", name, df)
    return _summary(spark, stored)


def shop_script_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = (*SHOP_SPECS, "signups", "order_batch", "order_batch_items", "stock_moves")
    inputs = {name: read_input(spark, tables_dir, name) for name in names}
    return run_shop_script(spark, inputs, new_run_dir(spark, "shop-script"))
