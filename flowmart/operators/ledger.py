"""Stock ledger: replay signed stock moves one at a time, rejecting any that would go below zero.

Whether a move is accepted depends on every earlier accepted move of the same
product. The job decides most moves in parallel and replays only what stays
open:

1. Replayed copies are dropped (one row per ``move_id``), moves of unknown
   products are left out, and the rest are range-partitioned on (product,
   time, move id) and checkpointed, so a product with very many moves is
   spread over several partitions in time order.
2. With a start below zero, moves are rejected until one lifts the stock to
   zero or more by itself. Other moves that add stock, and moves of a product with NULL stock, are
   accepted at once. For each open (negative) move, two running sums give
   bounds on the stock before it: a lower bound counting every open move as
   applied, and an upper bound counting none. A move that fits under the
   lower bound is accepted; one that does not fit under the upper bound is
   rejected. Running sums are two-level (within each partition, then offsets
   of earlier partitions of the same product), so no product is ever
   gathered into one task. The first open move of a product always has equal
   bounds, so every round settles at least one move per contested product.
   Rounds go on until few moves are open, or as long as they settle many.
3. Moves still open then are decided in order by a small Python
   helper over Arrow batches. It sees only those moves, each with the stock that
   the settled moves before it leave; a last running sum gives every move's stock.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.sources.store import ensure_checkpoint_dir

ORDER = ("moved_at", "move_id")
# So many open moves are quicker decided in order than by another round over all moves.
FEW_OPEN = 50_000


def _decide_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accept open moves that fit, in order per product (rows sorted by product, time, move id).

    ``stock`` is what a product would have before the move if no open move had been accepted.
    """
    product, taken = None, 0
    for pdf in batches:
        fits = np.zeros(len(pdf), dtype=bool)
        for i, (this, stock, delta) in enumerate(zip(pdf["product_id"], pdf["stock"], pdf["delta"])):
            if this != product:
                product, taken = this, 0
            if stock + taken + delta >= 0:
                fits[i] = True
                taken += delta
        yield pd.DataFrame({"open_id": pdf["move_id"], "fits": fits})


def running_sums(
    df: DataFrame, values: dict[str, Column], inclusive: bool = False, order: tuple[str, ...] = ORDER, key: str = "product_id"
) -> DataFrame:
    """Per ``key``, running sums of ``values`` in ``order``, without gathering a key's rows in one task.

    ``df`` must carry ``__part``, the index of a range partition on
    (key, *order). Each partition sums its own rows, and each (key, partition)
    adds the totals of the key's earlier partitions. Sums are exclusive (rows
    strictly before) unless ``inclusive``. Rows with a NULL key are left out.
    """
    frame_end = Window.currentRow if inclusive else -1
    local = Window.partitionBy("__part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    with_values = df.withColumns(values)
    summed = with_values.withColumns(
        {f"{name}_local": F.coalesce(F.sum(name).over(local), F.lit(0)) for name in values}
    )
    totals = with_values.groupBy(key, "__part").agg(*[F.sum(name).alias(f"{name}_t") for name in values])
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key,
        "__part",
        *[F.coalesce(F.sum(f"{name}_t").over(earlier), F.lit(0)).alias(f"{name}_off") for name in values],
    )
    joined = summed.join(offsets, [key, "__part"])
    return joined.select(
        *df.columns,
        *[(F.col(f"{name}_off") + F.col(f"{name}_local")).alias(f"{name}_sum") for name in values],
    )


def last_values(df: DataFrame, value: str, order: tuple[str, ...], key: str = "product_id") -> DataFrame:
    """``df`` with ``value`` filled from the last row up to each that has one, per ``key`` in ``order``.

    As in :func:`running_sums`, ``df`` carries ``__part`` and no key is gathered
    in one task: each partition hands the last value of a key on to later ones.
    """
    local = Window.partitionBy("__part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = df.groupBy(key, "__part").agg(F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value))).alias("end"))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(key, "__part", F.last(F.col(f"end.{value}"), ignorenulls=True).over(earlier).alias("__handed"))
    filled = F.coalesce(F.last(value, ignorenulls=True).over(local), "__handed")
    return df.join(handed, [key, "__part"]).select(*[filled.alias(c) if c == value else c for c in df.columns])


def stock_ledger(catalog: DataFrame, moves: DataFrame, few_open: int = FEW_OPEN) -> DataFrame:
    """One row per distinct move of a known product: ``accepted`` and ``stock_after``.

    Moves apply per product in order of ``moved_at``, ties by ``move_id``,
    starting from the catalog stock. A move that would take stock below zero
    is rejected and the stock stays; with a NULL stock every move is accepted
    and the stock stays NULL.
    """
    spark = moves.sparkSession
    ensure_checkpoint_dir(spark)
    start = catalog.select(F.col("id").alias("product_id"), F.col("stock_quantity").alias("start_stock"))
    known = (
        moves.dropDuplicates(["move_id"])
        .select("move_id", "product_id", "delta", "moved_at")
        .join(start, "product_id")
    )
    # From a stock below zero every move is rejected until one alone lifts it to zero or more.
    position = F.struct("moved_at", "move_id")
    below = known.where("start_stock < 0")
    lifts = below.groupBy("product_id").agg(F.min(F.when(F.col("start_stock") + F.col("delta") >= 0, position)).alias("lift"))
    known = known.join(lifts, "product_id", "left").withColumn(
        "sunk", (F.coalesce("start_stock", F.lit(0)) < 0) & (F.col("lift").isNull() | (position < F.col("lift")))
    )
    state = (
        known.repartitionByRange("product_id", *ORDER)
        .withColumn("__part", F.spark_partition_id())
        .withColumn(
            "status",
            F.when(F.col("sunk"), F.lit("rejected"))
            .when(F.col("start_stock").isNull() | (F.col("delta") >= 0), F.lit("accepted"))
            .otherwise(F.lit("open")),
        )
        .drop("lift", "sunk")
        .checkpoint(eager=True)
    )

    is_open = F.col("status") == "open"
    before, now = None, state.where(is_open).count()
    # A round that settles less than a tenth of the open moves isn't worth reading all moves again.
    while now > few_open and (before is None or now < 0.9 * before):
        bounded = running_sums(
            state,
            {
                "low": F.when(F.col("status") != "rejected", F.col("delta")).otherwise(F.lit(0)),
                "high": F.when(F.col("status") == "accepted", F.col("delta")).otherwise(F.lit(0)),
            },
        )
        state = bounded.select(
            *[c for c in state.columns if c != "status"],
            F.when(is_open & (F.col("start_stock") + F.col("low_sum") + F.col("delta") >= 0), F.lit("accepted"))
            .when(is_open & (F.col("start_stock") + F.col("high_sum") + F.col("delta") < 0), F.lit("rejected"))
            .otherwise(F.col("status"))
            .alias("status"),
        ).checkpoint(eager=True)
        before, now = now, state.where(is_open).count()

    accepted_delta = F.when(F.col("status") == "accepted", F.col("delta")).otherwise(F.lit(0))
    decided = (
        running_sums(state, {"settled": accepted_delta})
        .where(F.col("status") == "open")
        .select("product_id", *ORDER, "delta", (F.col("start_stock") + F.col("settled_sum")).alias("stock"))
        .repartition("product_id")
        .sortWithinPartitions("product_id", *ORDER)
        .select("move_id", "product_id", "delta", "stock")
        .mapInPandas(_decide_open, "open_id bigint, fits boolean")
    )
    status = F.when(F.col("fits"), F.lit("accepted")).when(~F.col("fits"), F.lit("rejected")).otherwise(F.col("status"))
    final = state.join(decided, F.col("move_id") == F.col("open_id"), "left").withColumn("status", status)
    return running_sums(final.drop("open_id", "fits"), {"applied": accepted_delta}, inclusive=True).select(
        "move_id",
        "product_id",
        "delta",
        (F.col("status") == "accepted").alias("accepted"),
        (F.col("start_stock") + F.col("applied_sum")).cast("int").alias("stock_after"),
    )
