"""What happens to an address over time: flows open at once, and the order in which attacks follow each other.

A busy source or destination may hold a large share of all flows. Its time line
is therefore never gathered in one task: open flows are summed over range
partitions, and sequences are looked for in pieces of two window lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.functions.rates import exact_percent
from flowmart.operators.ledger import running_sums
from flowmart.plans.flow_jobs import cleaned_flows
from flowmart.sources.store import ensure_checkpoint_dir

SEQUENCE_SECONDS = 3600
LONGEST_SEQUENCE = 4
TOP_SEQUENCES = 20
PATTERNS_AT_ONCE = 10_000


def _keyed(column: str) -> Column:
    """Text that tells NULL from every value, for joins and partitions; :func:`_unkeyed` turns it back."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def _unkeyed(column: str) -> Column:
    return F.when(F.col(column) != "", F.expr(f"substring({column}, 2)"))


def peak_open_flows(flows: DataFrame) -> DataFrame:
    """Per destination, the most flows open at one instant, and the first such instant.

    A flow is open from its first to its last second, both included. Flows
    without both times, or that end before they start, are left out. A NULL
    destination is one destination.
    """
    ensure_checkpoint_dir(flows.sparkSession)
    kept = flows.where(F.col("ltime") >= F.col("stime"))
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    ends = F.array(
        F.struct(F.col("stime").alias("at"), one.alias("starts"), zero.alias("stops")),
        F.struct(F.col("ltime").alias("at"), zero.alias("starts"), one.alias("stops")),
    )
    # One row per destination and instant, however many flows start or stop then.
    instants = (
        kept.select(_keyed("dstip").alias("target"), F.inline(ends))
        .groupBy("target", "at")
        .agg(F.sum("starts").alias("starts"), F.sum("stops").alias("stops"))
        .repartitionByRange("target", "at")
        .withColumn("__part", F.spark_partition_id())
        .checkpoint()
    )
    before = running_sums(instants, {"open": F.col("starts") - F.col("stops")}, order=("at",), key="target")
    most = F.max(F.struct((F.col("open_sum") + F.col("starts")).alias("open"), (-F.col("at")).alias("earliest")))
    return (
        before.where("starts > 0")
        .groupBy("target")
        .agg(F.sum("starts").alias("flows"), most.alias("most"))
        .select(
            _unkeyed("target").alias("dstip"), "flows", F.col("most.open").alias("peak_open"),
            F.timestamp_seconds(-F.col("most.earliest")).alias("peak_at"),
        )
    )


def ordered_patterns(times: dict[str, np.ndarray], within: float, longest: int = LONGEST_SEQUENCE) -> list[tuple[str, ...]]:
    """Every order of 2 to ``longest`` different names in which their sorted ``times`` can follow each other.

    Each next time is later than the one before, and the last one at most
    ``within`` after the first. For every possible first time, going on to the
    earliest time of the next name loses no pattern.
    """
    found, started = [], [((name,), t, t) for name, t in times.items()]
    while started:
        pattern, first, reached = started.pop()
        for name, t in times.items():
            if name in pattern:
                continue
            place = np.searchsorted(t, reached, side="right")
            fits = place < len(t)
            begin, then = first[fits], t[place[fits]]
            fits = then - begin <= within
            if fits.any():
                found.append((*pattern, name))
                if len(pattern) + 1 < longest:
                    started.append(((*pattern, name), begin[fits], then[fits]))
    return found


def _shown(found: list[tuple[str, int, str]]) -> pa.RecordBatch:
    sources, lengths, patterns = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(sources, pa.string()), pa.array(lengths, pa.int32()), pa.array(patterns, pa.string())], ["source", "length", "pattern"]
    )


def shown_patterns(batches: Iterator[pa.RecordBatch], within: float, longest: int) -> Iterator[pa.RecordBatch]:
    """``source``, ``length`` and ``pattern`` of all patterns in pieces of time lines (``source``, ``seen``).

    One busy piece shows thousands of patterns, so they are handed on long before a batch of pieces ends.
    """
    found = []
    for batch in batches:
        for source, seen in zip(batch.column(0), batch.column(1)):
            stimes, names = seen.values.field("stime").to_numpy(), np.array(seen.values.field("category").to_pylist(), object)
            patterns = ordered_patterns({n: np.sort(stimes[names == n]) for n in sorted(set(names))}, within, longest)
            found += [(source.as_py(), len(p), " > ".join(p)) for p in patterns]
            if len(found) >= PATTERNS_AT_ONCE:
                yield _shown(found)
                found = []
    yield _shown(found)


def attack_sequences(
    flows: DataFrame, within: int = SEQUENCE_SECONDS, longest: int = LONGEST_SEQUENCE, top: int = TOP_SEQUENCES
) -> DataFrame:
    """The orders of attack categories that most sources show within ``within`` seconds, ``top`` for each length.

    Categories are trimmed and lower-cased; a pattern names 2 to ``longest``
    different ones at rising times, and other flows may lie between. A NULL
    source is one source. Each piece of a source's time line holds two window
    lengths, so every sequence lies in one piece as a whole.
    """
    category = F.lower(F.trim("attack_cat"))
    attacks = flows.where((F.col("label") == 1) & F.col("stime").isNotNull()).select(
        _keyed("srcip").alias("source"), "stime", category.alias("category")
    ).where("category <> 'normal'")
    slot = F.floor(F.col("stime") / within)
    pieces = (
        attacks.withColumn("slot", F.explode(F.array(slot - 1, slot)))
        .groupBy("source", "slot")
        .agg(F.collect_set(F.struct("stime", "category")).alias("seen"))
        .where(F.size(F.array_distinct("seen.category")) > 1)
    )

    search = partial(shown_patterns, within=within, longest=longest)
    shown = pieces.select("source", "seen").mapInArrow(search, "source string, length int, pattern string")
    order = Window.partitionBy("length").orderBy(F.col("sources").desc(), "pattern")
    return (
        shown.distinct().groupBy("length", "pattern").agg(F.count(F.lit(1)).alias("sources"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).drop("place")
    )


def beaconing_pairs(flows: DataFrame, least_times: int = 8, top: int = 20) -> DataFrame:
    """Pairs of source and destination that meet at nearly regular intervals, the ``top`` most regular ones.

    An interval is regular if it differs from the pair's median by a tenth of
    that at most. Only distinct times count, and pairs with fewer than
    ``least_times`` of them are left out. Each pair's intervals are counted by
    length first, so later steps don't grow with its flows.
    """
    pair = ["srcip", "dstip"]
    times = flows.where(F.col("srcip").isNotNull() & F.col("dstip").isNotNull() & F.col("stime").isNotNull()).select(*pair, "stime").distinct()
    gap = F.col("stime") - F.lag("stime").over(Window.partitionBy(*pair).orderBy("stime"))
    gaps = times.withColumn("gap", gap).where("gap IS NOT NULL").groupBy(*pair, "gap").agg(F.count(F.lit(1)).alias("n"))
    medians = gaps.groupBy(*pair).agg(F.sum("n").alias("intervals"), F.percentile("gap", F.lit(0.5), F.col("n")).alias("median_seconds"))
    medians = medians.where(F.col("intervals") >= least_times - 1)
    near = F.abs(F.col("gap") - F.col("median_seconds")) * 10 <= F.col("median_seconds")
    return (
        gaps.join(medians, pair)
        .groupBy(*pair, "intervals", "median_seconds")
        .agg(F.sum(F.when(near, F.col("n")).otherwise(0)).alias("regular"))
        .orderBy((F.col("regular") / F.col("intervals")).desc(), F.col("intervals").desc(), *pair)
        .limit(top)
        .select(*pair, "intervals", "median_seconds", exact_percent("regular", "intervals").alias("regular_rate"))
    )


def peak_open_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_open_flows(cleaned_flows(spark, tables_dir))


def attack_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attack_sequences(cleaned_flows(spark, tables_dir))


def beaconing_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beaconing_pairs(cleaned_flows(spark, tables_dir))
