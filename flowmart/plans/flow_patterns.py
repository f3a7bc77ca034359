"""Patterns in flows over time: incidents of one source, and hours in which a destination is flooded.

Both jobs first count flows per address and time slot. A source or destination
that holds a large share of all flows is thereby combined before the shuffle,
and the windows that follow see one row per slot, never single flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.functions import distinct_list
from flowmart.functions.epoch import SECONDS_PER_HOUR
from flowmart.plans.flow_jobs import cleaned_flows

QUIET_SECONDS = 1800
HOURS_BEFORE = 24


def attack_incidents(flows: DataFrame, gap: int = QUIET_SECONDS) -> DataFrame:
    """Attack flows of each source, grouped into incidents with more than ``gap`` quiet seconds between them.

    Flows of one source in the same ``gap`` seconds wide slot are always of one
    incident, so only the first and last time of each slot decide where an
    incident begins. Flows without a time are left out; a NULL source is one source.
    """
    attacks = flows.where((F.col("label") == 1) & F.col("stime").isNotNull()).withColumn(
        "slot", F.floor(F.col("stime") / gap)
    )
    in_time = Window.partitionBy("srcip").orderBy("slot")
    incidents = (
        attacks.groupBy("srcip", "slot")
        .agg(F.min("stime").alias("first"), F.max("stime").alias("last"))
        .withColumn("quiet", F.col("first") - F.lag("last").over(in_time))
        .withColumn("begins", F.when(F.col("quiet").isNull() | (F.col("quiet") > gap), F.col("first")))
        .select(
            F.col("srcip").alias("source"),
            F.col("slot").alias("source_slot"),
            F.last("begins", ignorenulls=True).over(in_time).alias("started"),
        )
    )
    counted = attacks.groupBy("srcip", "slot", "dstip", "attack_cat").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sbytes").alias("sent"), F.max("stime").alias("last")
    )
    return (
        counted.join(incidents, F.col("srcip").eqNullSafe(F.col("source")) & (F.col("slot") == F.col("source_slot")))
        .groupBy("srcip", "started")
        .agg(
            F.max("last").alias("last"),
            F.sum("n").alias("flows"),
            F.count_distinct("dstip").alias("targets"),
            F.sum("sent").alias("bytes_sent"),
            distinct_list("attack_cat").alias("attack_types"),
        )
        .select(
            "srcip",
            F.timestamp_seconds("started").alias("started_at"),
            F.timestamp_seconds("last").alias("last_flow_at"),
            "flows",
            "targets",
            "bytes_sent",
            "attack_types",
        )
    )


def traffic_spikes(flows: DataFrame, factor: int = 3, min_flows: int = 10) -> DataFrame:
    """Hours in which a destination got over ``factor`` standard deviations more flows than its mean of the day before.

    Hours without flows count as 0 in mean and deviation. The first day of the
    data has no full day before it and gives no rows. With n flows now, and sum
    S and sum of squares Q over the 24 hours before, the test is on whole
    numbers: (24 n - S) squared against factor squared times (24 Q - S squared).
    """
    timed = flows.where(F.col("stime").isNotNull()).withColumn("hour", F.floor(F.col("stime") / SECONDS_PER_HOUR))
    hourly = (
        timed.groupBy("dstip", "hour", "srcip")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("hits"))
        .groupBy("dstip", "hour")
        .agg(F.sum("n").alias("flows"), F.count("srcip").alias("sources"), F.sum("hits").alias("attacks"))
    )
    day_before = Window.partitionBy("dstip").orderBy("hour").rangeBetween(-HOURS_BEFORE, -1)
    whole = F.col("flows").cast("decimal(18,0)")
    total = F.coalesce(F.sum("flows").over(day_before), F.lit(0))
    squares = F.coalesce(F.sum((whole * whole).cast("decimal(28,0)")).over(day_before), F.lit(0))
    above = (F.lit(HOURS_BEFORE) * F.col("flows") - F.col("total")).cast("decimal(18,0)")
    s = F.col("total").cast("decimal(18,0)")
    spread = F.lit(HOURS_BEFORE) * F.col("squares") - s * s
    earliest = timed.agg(F.min("hour")).scalar()
    return (
        hourly.withColumns({"total": total, "squares": squares})
        .where((F.col("hour") >= earliest + HOURS_BEFORE) & (F.col("flows") >= min_flows))
        .where((above > 0) & (above * above > F.lit(factor * factor) * spread))
        .select(
            "dstip",
            F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            "flows",
            (F.col("total") / F.lit(float(HOURS_BEFORE))).alias("usual_flows"),
            "sources",
            "attacks",
        )
    )


def attack_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attack_incidents(cleaned_flows(spark, tables_dir))


def traffic_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_spikes(cleaned_flows(spark, tables_dir))
