"""Cleaned flows stored by day, so that a corrected export replaces the days it covers and no others.

Each UTC day is a table of its own in a release. New days' rows are written
beside the old ones and then put in force together, so readers see all days of
a corrected export or none, and a job that was stopped can simply run again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.epoch import utc_day
from flowmart.sources.releases import current_parts, publish, read_parts, store_part

NAMESPACE = "network_days"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for NULL


def flow_day():
    """UTC date of a flow's start; flows without a time form a day of their own, NULL."""
    return utc_day(F.col("stime"))


def store_days(flows: DataFrame, root: str, table: str) -> dict[str, str]:
    """Store ``flows`` as a new part of ``table``; return the part of each day that they cover, by the day's name."""
    dated = flows.withColumn("day", flow_day())
    # Ranges of time keep a task's rows to few days, and a day with very many flows in several tasks.
    part = store_part(dated.repartitionByRange("day", "stime"), root, table, partition_by="day")
    covered = read_parts(flows.sparkSession, root, [part], "day date").distinct().collect()
    return {day: f"{part}/day={day}" for day in (_NO_DAY if r.day is None else str(r.day) for r in covered)}


def replace_days(flows: DataFrame, root: str) -> list[str]:
    """Store cleaned ``flows`` in place of all rows of the days that they cover; return these days' names."""
    spark = flows.sparkSession
    days = store_days(flows, root, f"{NAMESPACE}.parts")
    # Where nothing is stored yet, an empty part makes the columns known.
    changed = days or ({} if day_parts(spark, root) else {_NO_DAY: store_part(flows.limit(0), root, f"{NAMESPACE}.parts")})
    if changed:
        publish(spark, root, replaced={f"{NAMESPACE}.{day}": part for day, part in changed.items()})
    return sorted(days)


def day_parts(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The parts of each stored day, by the day's name."""
    tables = current_parts(spark, root)[1]
    return {table.removeprefix(f"{NAMESPACE}."): parts for table, parts in tables.items() if table.startswith(f"{NAMESPACE}.")}


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """All stored flows, as last published."""
    return read_parts(spark, root, [p for parts in day_parts(spark, root).values() for p in parts])


def day_counts(spark: SparkSession, root: str, replaced: Iterable[str] = ()) -> DataFrame:
    """Flows and attacks stored for each day, and whether it is one of the ``replaced`` days."""
    name = F.coalesce(F.col("day").cast("string"), F.lit(_NO_DAY))
    return (
        stored_days(spark, root).groupBy(flow_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col("label") == 1).alias("attacks"))
        .withColumn("replaced", name.isin(list(replaced)))
    )
