"""Security reports over cleaned network flows.

Each report is a function from the cleaned flow table to a small result
table. All are single aggregations with map-side partial aggregates, so a hot
source address (a scanner holding a large share of the rows) is combined per
partition before the shuffle and never lands whole in one task. Top-k reports
keep ``orderBy`` and ``limit`` together, which Spark runs as a bounded
per-partition heap. Thresholds are strict, ties are broken by the group keys
(ascending, NULL last), and rates use exact integer arithmetic
(:mod:`flowmart.functions.rates`).

Share-of-total columns divide by a window sum over the aggregated groups, one row
per attack category, so the flows are read once and no window sees raw rows.
Lists of categories are built from counts per address or port and category, not
from single flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmart.functions import (
    distinct_list,
    exact_percent,
    rounded_decimal,
    rounded_integer_mean,
    rounded_percent_double,
    rounded_whole,
    truncated_percent,
    truncated_percent_double,
    utc_day,
    utc_hour_of_day,
)


def is_attack():
    """An attack flow has label 1; a NULL label is not an attack."""
    return F.col("label") == 1


def _attacks(alias: str):
    return F.count_if(is_attack()).alias(alias)


def _total(column: str):
    """Sum of ``column`` over all aggregated groups: a window over one row per category."""
    return F.sum(column).over(Window.partitionBy())


def flow_preview(flows: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` cleaned records: category, label, addresses, protocol, duration, bytes."""
    return flows.select("attack_cat", "label", "srcip", "dstip", "proto", "dur", "sbytes", "dbytes").limit(n)


def attack_distribution(flows: DataFrame) -> DataFrame:
    """Flows per attack category with share of all flows, mean duration and mean bytes each way."""
    groups = flows.groupBy("attack_cat").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.avg(F.col("dur").cast("double")).alias("dur_mean"),
        F.sum("sbytes").alias("sbytes_sum"),
        F.count("sbytes").alias("sbytes_n"),
        F.sum("dbytes").alias("dbytes_sum"),
        F.count("dbytes").alias("dbytes_n"),
    )
    return (
        groups.withColumn("all_rows", _total("frequency"))
        .select(
            "attack_cat",
            "frequency",
            exact_percent("frequency", "all_rows").alias("percentage"),
            rounded_decimal(F.col("dur_mean"), 2).alias("avg_duration"),
            rounded_integer_mean("sbytes_sum", "sbytes_n").alias("avg_bytes_sent"),
            rounded_integer_mean("dbytes_sum", "dbytes_n").alias("avg_bytes_downloaded"),
        )
        .orderBy(F.desc("frequency"), F.asc_nulls_last("attack_cat"))
    )


def top_attack_types(flows: DataFrame, k: int = 10, exclude: str = "Normal") -> DataFrame:
    """The ``k`` most frequent categories other than ``exclude``, with their share of the kept flows."""
    groups = (
        flows.where(F.col("attack_cat") != exclude)
        .groupBy("attack_cat")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return (
        groups.withColumn("kept_rows", _total("frequency"))
        .select("attack_cat", "frequency", exact_percent("frequency", "kept_rows").alias("percentage"))
        .orderBy(F.desc("frequency"), F.asc_nulls_last("attack_cat"))
        .limit(k)
    )


def attacks_by_hour(flows: DataFrame, exact_rates: bool = False) -> DataFrame:
    """Flows and attacks per UTC hour of day, busiest hours first.

    The rate is truncated to whole percent, or rounded to two places with
    ``exact_rates``.
    """
    rate = exact_percent if exact_rates else truncated_percent
    return (
        flows.where(F.col("stime").isNotNull())
        .groupBy(utc_hour_of_day(F.col("stime")).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total_traffic"), _attacks("attacks"))
        .select(
            "hour_of_day",
            "total_traffic",
            "attacks",
            rate("attacks", "total_traffic").alias("attack_rate_percentage"),
        )
        .orderBy(F.desc("total_traffic"), F.asc("hour_of_day"))
    )


def suspicious_sources(flows: DataFrame, k: int = 20, exact_rates: bool = False) -> DataFrame:
    """Top ``k`` sources by attack flows, with totals, attack rate, bytes sent and categories."""
    rate = exact_percent if exact_rates else truncated_percent
    return (
        flows.groupBy("srcip", "attack_cat")
        .agg(F.count(F.lit(1)).alias("n"), _attacks("hits"), F.sum("sbytes").alias("sent"))
        .groupBy("srcip")
        .agg(
            F.sum("n").alias("total_connections"),
            F.sum("hits").alias("attack_connections"),
            F.sum("sent").alias("total_bytes_sent"),
            distinct_list("attack_cat").alias("attack_types"),
        )
        .select(
            "srcip",
            "total_connections",
            "attack_connections",
            rate("attack_connections", "total_connections").alias("attack_rate"),
            F.col("total_bytes_sent").cast("bigint").alias("total_bytes_sent"),
            "attack_types",
        )
        .orderBy(F.desc("attack_connections"), F.asc_nulls_last("srcip"))
        .limit(k)
    )


def top_senders(flows: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` sources by bytes sent, among sources whose byte total is above 0."""
    return (
        flows.groupBy("srcip")
        .agg(
            F.count(F.lit(1)).alias("total_connections"),
            F.sum("sbytes").alias("total_bytes_sent"),
            F.count("sbytes").alias("sbytes_n"),
            _attacks("attack_count"),
        )
        .where(F.col("total_bytes_sent") > 0)
        .select(
            "srcip",
            "total_connections",
            F.col("total_bytes_sent").cast("bigint").alias("total_bytes_sent"),
            rounded_integer_mean("total_bytes_sent", "sbytes_n").alias("avg_bytes_sent"),
            "attack_count",
        )
        .orderBy(F.desc("total_bytes_sent"), F.asc_nulls_last("srcip"))
        .limit(k)
    )


def small_payload_attackers(flows: DataFrame, bytes_below: int = 100) -> DataFrame:
    """Per source, the attack flows that sent fewer than ``bytes_below`` bytes."""
    return (
        flows.where(is_attack() & (F.col("sbytes") < bytes_below))
        .groupBy("srcip")
        .agg(F.count(F.lit(1)).alias("total_connections"))
    )


def targeted_destinations(flows: DataFrame, attacks_over: int = 5, k: int = 20) -> DataFrame:
    """Top ``k`` destinations with more than ``attacks_over`` attacks, by distinct sources.

    ``unique_attackers`` counts every distinct source of the destination,
    benign ones included, exactly (a two-level distinct aggregation).
    """
    return (
        flows.groupBy("dstip", "srcip", "attack_cat")
        .agg(F.count(F.lit(1)).alias("n"), _attacks("hits"))
        .groupBy("dstip")
        .agg(
            F.sum("n").alias("total_connections"),
            F.sum("hits").alias("attack_count"),
            distinct_list("attack_cat").alias("attack_types"),
            F.count_distinct("srcip").alias("unique_attackers"),
        )
        .where(F.col("attack_count") > attacks_over)
        .select(
            "dstip",
            "total_connections",
            "attack_count",
            exact_percent("attack_count", "total_connections").alias("attack_rate"),
            "attack_types",
            "unique_attackers",
        )
        .orderBy(F.desc("unique_attackers"), F.asc_nulls_last("dstip"))
        .limit(k)
    )


def targeted_ports(flows: DataFrame, rows_over: int = 5, k: int = 20, exact_rates: bool = False) -> DataFrame:
    """Top ``k`` (destination port, protocol) pairs by connections, with attacks and categories."""
    rate = exact_percent if exact_rates else truncated_percent
    return (
        flows.groupBy("dsport", "proto", "attack_cat")
        .agg(F.count(F.lit(1)).alias("n"), _attacks("hits"))
        .groupBy("dsport", "proto")
        .agg(
            F.sum("n").alias("connection_count"),
            F.sum("hits").alias("attack_count"),
            distinct_list("attack_cat").alias("attack_types"),
        )
        .where(F.col("connection_count") > rows_over)
        .select(
            "dsport",
            "proto",
            "connection_count",
            "attack_count",
            rate("attack_count", "connection_count").alias("attack_rate"),
            "attack_types",
        )
        .orderBy(F.desc("connection_count"), F.asc_nulls_last("dsport"), F.asc_nulls_last("proto"))
        .limit(k)
    )


def exploited_protocols(flows: DataFrame, rows_over: int = 100, k: int = 20, true_rate: bool = False) -> DataFrame:
    """Protocols with more than ``rows_over`` flows: counts, attacks, rate, mean duration and bytes.

    Without ``true_rate`` the rate column is 100.00 on every row: this
    report's published rate counts every row of the protocol, and that
    definition is kept so existing dashboards read the same. With
    ``true_rate`` it is the real attack share, rounded to two places.
    """
    rate = (
        exact_percent("attack_count", "total_connections")
        if true_rate
        else F.lit(100).cast("decimal(5,2)")
    )
    return (
        flows.groupBy("proto")
        .agg(
            F.count(F.lit(1)).alias("total_connections"),
            _attacks("attack_count"),
            F.avg(F.col("dur").cast("double")).alias("dur_mean"),
            F.sum("sbytes").alias("sbytes_sum"),
            F.count("sbytes").alias("sbytes_n"),
            F.sum("dbytes").alias("dbytes_sum"),
            F.count("dbytes").alias("dbytes_n"),
        )
        .where(F.col("total_connections") > rows_over)
        .select(
            "proto",
            "total_connections",
            "attack_count",
            rate.alias("attack_rate"),
            rounded_decimal(F.col("dur_mean"), 4).alias("avg_duration"),
            rounded_integer_mean("sbytes_sum", "sbytes_n").alias("average_bytes_sent"),
            rounded_integer_mean("dbytes_sum", "dbytes_n").alias("average_bytes_downloaded"),
        )
        .orderBy(F.desc("total_connections"), F.asc_nulls_last("proto"))
        .limit(k)
    )


def high_risk_services(
    flows: DataFrame, rows_over: int = 50, k: int = 20, exact_rates: bool = False, no_service: str = "-"
) -> DataFrame:
    """Named services with more than ``rows_over`` flows, ranked by attack rate.

    The rate is a whole-number double, truncated, or rounded with ``exact_rates``.
    """
    rate = rounded_percent_double if exact_rates else truncated_percent_double
    return (
        flows.where(F.col("service").isNotNull() & (F.col("service") != no_service))
        .groupBy("service")
        .agg(
            F.count(F.lit(1)).alias("usage_count"),
            _attacks("attack_count"),
            distinct_list("attack_cat").alias("common_attacks"),
        )
        .where(F.col("usage_count") > rows_over)
        .select(
            "service",
            "usage_count",
            "attack_count",
            rate("attack_count", "usage_count").alias("vulnerability_rate"),
            "common_attacks",
        )
        .orderBy(F.desc("vulnerability_rate"), F.asc_nulls_last("service"))
        .limit(k)
    )


def protocol_durations(flows: DataFrame, rows_over: int = 100, k: int = 20) -> DataFrame:
    """Protocols with more than ``rows_over`` flows by mean duration (NULL first), with max and spread."""
    return (
        flows.groupBy("proto")
        .agg(
            F.count(F.lit(1)).alias("usage_count"),
            F.avg(F.col("dur").cast("double")).alias("dur_mean"),
            F.max("dur").alias("dur_max"),
            F.stddev_samp(F.col("dur").cast("double")).alias("dur_stddev"),
            _attacks("attack_count"),
        )
        .where(F.col("usage_count") > rows_over)
        .select(
            "proto",
            "usage_count",
            rounded_decimal(F.col("dur_mean"), 4).alias("average_duration"),
            rounded_whole(F.col("dur_max")).alias("maximum_duration"),
            rounded_whole(F.col("dur_stddev")).alias("stdev_duration"),
            "attack_count",
        )
        .orderBy(F.desc_nulls_first("average_duration"), F.asc_nulls_last("proto"))
        .limit(k)
    )


def attack_category_by_hour(flows: DataFrame) -> DataFrame:
    """Flows and attacks per UTC hour of day and attack category."""
    return (
        flows.where(F.col("stime").isNotNull())
        .groupBy(utc_hour_of_day(F.col("stime")).alias("hour_of_day"), "attack_cat")
        .agg(F.count(F.lit(1)).alias("flows"), _attacks("attacks"))
        .orderBy("hour_of_day", F.asc_nulls_last("attack_cat"))
    )


def flow_daily_summary(flows: DataFrame) -> DataFrame:
    """Per UTC day: flows, attacks, bytes each way and exact distinct sources and destinations."""
    return (
        flows.where(F.col("stime").isNotNull())
        .groupBy(utc_day(F.col("stime")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("flows"),
            _attacks("attacks"),
            F.sum("sbytes").cast("bigint").alias("bytes_sent"),
            F.sum("dbytes").cast("bigint").alias("bytes_received"),
            F.count_distinct("srcip").alias("distinct_sources"),
            F.count_distinct("dstip").alias("distinct_destinations"),
        )
        .orderBy("day")
    )


def attack_category_variants(flows: DataFrame) -> DataFrame:
    """Each category text as stored, with its trimmed lower-case form, flows and attacks.

    Categories that differ only in case or edge spaces (' Fuzzers', 'fuzzers')
    share a normalized form; the reports keep them apart, this shows how.
    """
    return (
        flows.groupBy("attack_cat")
        .agg(F.count(F.lit(1)).alias("flows"), _attacks("attacks"))
        .select(
            "attack_cat",
            F.lower(F.trim(F.col("attack_cat"))).alias("normalized_category"),
            "flows",
            "attacks",
        )
        .orderBy(F.asc_nulls_last("normalized_category"), F.asc_nulls_last("attack_cat"))
    )


def port_scan_sources(flows: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` sources by distinct destination ports, with distinct destinations, flows and attacks.

    A source that touches many ports across hosts is the classic scanning
    pattern. Distinct counts are exact (two-level aggregation with map-side
    partial aggregates, so a source holding a third of the rows is combined
    before the shuffle).
    """
    return (
        flows.groupBy("srcip")
        .agg(
            F.count_distinct("dsport").alias("distinct_ports"),
            F.count_distinct("dstip").alias("distinct_destinations"),
            F.count(F.lit(1)).alias("flows"),
            _attacks("attacks"),
        )
        .orderBy(F.desc("distinct_ports"), F.asc_nulls_last("srcip"))
        .limit(k)
    )


def traffic_cube(flows: DataFrame, levels: tuple[str, ...] = ("proto", "service", "state")) -> DataFrame:
    """Traffic and attacks for every combination of ``levels`` with all subtotals and the grand total.

    ``grouped_by`` names the columns a row is grouped by, which tells a group of
    NULL values from a subtotal. Flows are counted by source once; all subtotals
    are then made from these far fewer rows.
    """
    by_source = flows.groupBy(*levels, "srcip").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("hits"),
        F.sum("sbytes").alias("sent"), F.sum("dbytes").alias("received"),
    )
    grouped_by = F.concat_ws(", ", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels])
    return (
        by_source.cube(*levels)
        .agg(
            grouped_by.alias("grouped_by"), F.sum("n").alias("flows"), F.sum("hits").alias("attacks"),
            F.sum("sent").alias("bytes_sent"), F.sum("received").alias("bytes_received"), F.count_distinct("srcip").alias("sources"),
        )
        .where("flows > 0")  # without any flows there is no grand total either
        .select(
            "grouped_by", *levels, "flows", "attacks", exact_percent("attacks", "flows").alias("attack_rate"),
            "bytes_sent", "bytes_received", "sources",
        )
    )
