"""Streaming jobs over a folder of input tables, run until the current input is processed.

Each job takes ``(spark, tables_dir)``, streams one input table as arriving
files, and returns the table the stream keeps up to date. Progress is kept in
a checkpoint folder beside the output, so running the same stream again with
the same ``root`` continues where it stopped; without one a run starts anew in a
folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmart.sources.store import new_run_dir, read_input, table_path
from flowmart.streaming.jobs import ingest_flow_stream, stream_hourly_attack_windows, stream_stock_levels
from flowmart.streaming.ledger import stream_stock_ledger


def flow_stream_ingest_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the raw flow files into the cleaned flow table and return it."""
    root = root or new_run_dir(spark, "flow-stream")
    target = table_path(root, "network_ids", "network_traffic")
    ingest_flow_stream(spark, f"{tables_dir.rstrip('/')}/flows.parquet", target, f"{root}/_checkpoints/ingest")
    return spark.read.parquet(target)


def hourly_attack_windows_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream raw flows, cleaned on the way, into hourly window counts."""
    root = root or new_run_dir(spark, "hourly-windows")
    target = table_path(root, "network_ids", "hourly_attack_windows")
    source = f"{tables_dir.rstrip('/')}/flows.parquet"
    stream_hourly_attack_windows(spark, source, target, f"{root}/_checkpoints/windows", raw=True)
    return spark.read.parquet(target)


def stock_stream_apply_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream stock moves into current stock levels per catalog product and return them."""
    root = root or new_run_dir(spark, "stock-stream")
    target = table_path(root, "products", "stock_levels")
    stream_stock_levels(
        spark,
        read_input(spark, tables_dir, "catalog"),
        f"{tables_dir.rstrip('/')}/stock_moves.parquet",
        target,
        f"{root}/_checkpoints/stock",
    )
    return spark.read.parquet(target)


def stock_ledger_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the warehouse's stock feed into a ledger of accepted and rejected moves and return it."""
    root = root or new_run_dir(spark, "ledger-stream")
    return stream_stock_ledger(
        spark,
        read_input(spark, tables_dir, "catalog"),
        f"{tables_dir.rstrip('/')}/stock_feed.parquet",
        table_path(root, "products", "stock_ledger"),
        f"{root}/_checkpoints/ledger",
    )
