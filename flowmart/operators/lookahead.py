"""Look ahead along a time line: the first later moment at which a level reaches what someone needs."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmart.sources.store import ensure_checkpoint_dir

_FIRST = -(1 << 63)


def _scan_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Answer requests from rows sorted by product and part, latest first.

    Going back in time, a level hides all later ones that aren't higher. Those
    left rise with time, so the nearest that suffices is found by bisection.
    """
    place, negated, seen = None, [], []
    for pdf in batches:
        found = []
        rows = zip(pdf["product_id"], pdf["part"], pdf["at"], pdf["move_id"], pdf["value"], pdf["asks"])
        for product, part, at, move, value, asks in rows:
            if place != (product, part):
                place, negated, seen = (product, part), [], []
            if asks:
                nearest = bisect_right(negated, -value) - 1
                if nearest >= 0:
                    found.append((product, at, value, *seen[nearest]))
                continue
            while negated and -negated[-1] <= value:
                negated.pop()
                seen.pop()
            negated.append(-value)
            seen.append((at, move, value))
        yield pd.DataFrame(found, columns=["product_id", "asked", "needed", "reached", "move_id", "level"])


def first_reaching(levels: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request the first row of ``levels``, at its time or later, whose level is at least what it needs.

    ``levels`` has ``product_id``, ``at``, ``move_id`` and ``level``;
    ``requests`` has ``product_id``, ``at`` and ``needed``. Returns each distinct
    request that is met, with ``reached_at``, ``move_id`` and ``level``. Rows with a
    NULL in any of these columns take no part.

    The time line is range-partitioned, so that a product with very many rows
    is spread over many tasks. A request is looked up in its own part and in the
    first later part whose highest level suffices, never in those between.
    """
    ensure_checkpoint_dir(levels.sparkSession)
    at = F.unix_micros("at").alias("at")
    offers = levels.select("product_id", at, "move_id", F.col("level").cast("bigint").alias("value"), F.lit(False).alias("asks"))
    asked = requests.select(
        "product_id", at, F.lit(_FIRST).cast("bigint").alias("move_id"), F.col("needed").cast("bigint").alias("value"), F.lit(True).alias("asks")
    )
    events = (
        offers.unionByName(asked.distinct()).dropna().repartitionByRange("product_id", "at", "move_id")
        .withColumn("part", F.spark_partition_id()).checkpoint()
    )
    # One row for each part that a product reaches into, so these lists are no longer than the number of partitions.
    tops = events.groupBy("product_id", "part").agg(F.max(F.when(~F.col("asks"), F.col("value"))).alias("top"))
    after = Window.partitionBy("product_id").orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    later = tops.select("product_id", "part", F.collect_list(F.struct("part", "top")).over(after).alias("later"))
    next_part = F.get(F.filter("later", lambda p: p["top"] >= F.col("value")), F.lit(0))["part"]
    looked_up = events.where("asks").join(later, ["product_id", "part"]).withColumn(
        "part", F.explode(F.array_compact(F.array("part", next_part)))
    )
    found = (
        events.where("NOT asks").unionByName(looked_up.drop("later"))
        .repartition("product_id", "part")
        .sortWithinPartitions("product_id", "part", F.desc("at"), F.desc("move_id"))
        .mapInPandas(_scan_back, "product_id bigint, asked bigint, needed bigint, reached bigint, move_id bigint, level bigint")
    )
    first = found.groupBy("product_id", "asked", "needed").agg(F.min(F.struct("reached", "move_id", "level")).alias("first"))
    return first.select(
        "product_id", F.timestamp_micros("asked").alias("at"), "needed",
        F.timestamp_micros("first.reached").alias("reached_at"), "first.move_id", "first.level",
    )
