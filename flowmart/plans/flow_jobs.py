"""Flow jobs over a folder of input tables: ingest, clean, audit and report.

Every job takes ``(spark, tables_dir)``, reads ``flows`` from that folder and
returns a DataFrame. Reports read the raw export through the cleaning
projection, so Spark prunes the scan to the columns a report needs and a value
that does not convert fails the report as it would fail cleaning. Jobs that
store a table write it under a fresh run folder (:mod:`flowmart.sources.store`)
and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.operators.cleaning import clean_flows, duplicate_audit, flow_quality_audit
from flowmart.operators.sketches import approx_distinct_per_group, approx_quantiles_per_group, heavy_hitters
from flowmart.plans import flow_reports as reports
from flowmart.plans.classifier import train_and_score
from flowmart.sources.flows import (
    FLOW_COLUMNS,
    RAW_FLOW_SCHEMA,
    infer_column_types,
    null_missing_tokens,
    read_raw_flows,
)
from flowmart.sources.store import new_run_dir, table_path, write_table

FLOW_NAMESPACE = "network_ids"


def flows_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/flows.parquet"


def raw_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export with missing-value tokens as NULL (49 text columns)."""
    return read_raw_flows(spark, flows_path(tables_dir))


def cleaned_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned flows, lazily: six typed columns and filled attack categories."""
    return clean_flows(raw_flows(spark, tables_dir))


def ingest_flows(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw export (``fmt`` parquet or csv) with the fixed schema and store it at ``target``."""
    return write_table(read_raw_flows(spark, source, fmt), target)


def store_cleaned_flows(raw: DataFrame, target: str) -> DataFrame:
    """Clean ``raw`` and store it at ``target``; nothing is committed if a value does not convert."""
    return write_table(clean_flows(raw), target)


def flow_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw export with missing-value tokens as NULL, as table network_ids.flows_raw."""
    root = new_run_dir(spark, "flow-ingest")
    return ingest_flows(spark, flows_path(tables_dir), table_path(root, FLOW_NAMESPACE, "flows_raw"))


def flow_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cleaned flows as table network_ids.network_traffic."""
    root = new_run_dir(spark, "flow-clean")
    return store_cleaned_flows(raw_flows(spark, tables_dir), table_path(root, FLOW_NAMESPACE, "network_traffic"))


def flow_ingest_inferred_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export with column types inferred from the values (int, bigint, double or text)."""
    return infer_column_types(raw_flows(spark, tables_dir))


def flow_quality_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_quality_audit(raw_flows(spark, tables_dir))


def flow_duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_audit(raw_flows(spark, tables_dir))


def flow_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flow_preview(cleaned_flows(spark, tables_dir))


def attack_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attack_distribution(cleaned_flows(spark, tables_dir))


def top_attack_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_attack_types(cleaned_flows(spark, tables_dir))


def attacks_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attacks_by_hour(cleaned_flows(spark, tables_dir))


def attacks_by_hour_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attacks_by_hour(cleaned_flows(spark, tables_dir), exact_rates=True)


def suspicious_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suspicious_sources(cleaned_flows(spark, tables_dir))


def suspicious_sources_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suspicious_sources(cleaned_flows(spark, tables_dir), exact_rates=True)


def top_senders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_senders(cleaned_flows(spark, tables_dir))


def small_payload_attackers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.small_payload_attackers(cleaned_flows(spark, tables_dir))


def targeted_destinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.targeted_destinations(cleaned_flows(spark, tables_dir))


def targeted_ports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.targeted_ports(cleaned_flows(spark, tables_dir))


def targeted_ports_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.targeted_ports(cleaned_flows(spark, tables_dir), exact_rates=True)


def exploited_protocols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.exploited_protocols(cleaned_flows(spark, tables_dir))


def exploited_protocols_true_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.exploited_protocols(cleaned_flows(spark, tables_dir), true_rate=True)


def high_risk_services_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.high_risk_services(cleaned_flows(spark, tables_dir))


def high_risk_services_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.high_risk_services(cleaned_flows(spark, tables_dir), exact_rates=True)


def protocol_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.protocol_durations(cleaned_flows(spark, tables_dir))


def attack_category_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attack_category_by_hour(cleaned_flows(spark, tables_dir))


def flow_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flow_daily_summary(cleaned_flows(spark, tables_dir))


def heavy_hitter_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty busiest source addresses, with estimated flow counts, in bounded memory."""
    return heavy_hitters(cleaned_flows(spark, tables_dir), "srcip", k=20)


def unique_sources_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination: exact flows and an estimate of its distinct sources."""
    return approx_distinct_per_group(cleaned_flows(spark, tables_dir), "dstip", "srcip")


def duration_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per protocol: exact flows and approximate median and 95th percentile of duration."""
    return approx_quantiles_per_group(cleaned_flows(spark, tables_dir), "proto", "dur")


def first_rows(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a stored flow export in stored order (file name, then row position).

    Files are visited in name order and only as many as needed are read; the
    row position comes from the Parquet reader's ``_metadata.row_index``.
    """
    files = sorted(spark.read.schema(RAW_FLOW_SCHEMA).parquet(path).inputFiles())
    picked = None
    remaining = n
    for file in files:
        if remaining <= 0:
            break
        rows = (
            spark.read.schema(RAW_FLOW_SCHEMA)
            .parquet(file)
            .select(*FLOW_COLUMNS, F.col("_metadata.row_index").alias("__row"), F.lit(file).alias("__file"))
            .where(F.col("__row") < remaining)
        )
        found = rows.count()
        picked = rows if picked is None else picked.unionByName(rows)
        remaining -= found
    if picked is None:
        return null_missing_tokens(spark.createDataFrame([], RAW_FLOW_SCHEMA))
    return null_missing_tokens(picked.orderBy("__file", "__row").select(*FLOW_COLUMNS))


def flow_notebook_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five records of the raw export, with missing-value tokens as NULL."""
    return first_rows(spark, flows_path(tables_dir), 5)


def attack_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train an attack classifier on all days but the last, score the last day and report its quality."""
    root = new_run_dir(spark, "attack-classifier")
    return train_and_score(
        cleaned_flows(spark, tables_dir),
        table_path(root, "models", "attack_classifier"),
        table_path(root, FLOW_NAMESPACE, "attack_predictions"),
    )


def attack_category_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attack_category_variants(cleaned_flows(spark, tables_dir))


def port_scan_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.port_scan_sources(cleaned_flows(spark, tables_dir))


def traffic_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.traffic_cube(cleaned_flows(spark, tables_dir))
