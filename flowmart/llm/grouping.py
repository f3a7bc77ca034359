"""Helpers for comparing the rows of a group with numpy inside Spark tasks, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OUTPUT_ROWS = 10_000


def _blocks(count, size: int):
    return F.greatest(F.ceil(count / F.lit(size)), F.lit(1)).cast("int")


def _own(row_id: str, blocks):
    return F.pmod(F.xxhash64(row_id), blocks).cast("int")


def cross_blocks(left: DataFrame, right: DataFrame, key: Sequence[str], row_id: str, size: int) -> DataFrame:
    """Rows of both sides arranged so that each left row meets each right row with its ``key`` in one block.

    Both sides have the same columns. Adds ``right_side``, ``lo`` and ``hi``: a
    group of ``key``, ``lo`` and ``hi`` holds about ``size`` rows of each side
    at most, however many rows share a key.
    """
    rows = left.withColumn("right_side", F.lit(False)).unionByName(right.withColumn("right_side", F.lit(True)))
    counts = rows.groupBy(*key).agg(
        _blocks(F.count_if(~F.col("right_side")), size).alias("left_blocks"), _blocks(F.count_if("right_side"), size).alias("right_blocks")
    )
    rows = rows.join(counts, list(key))
    own = F.when(F.col("right_side"), _own(row_id, F.col("right_blocks"))).otherwise(_own(row_id, F.col("left_blocks")))
    others = F.when(F.col("right_side"), F.col("left_blocks")).otherwise(F.col("right_blocks"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
    return rows.withColumns({
        "lo": F.when(F.col("right_side"), F.col("other")).otherwise(F.col("own")),
        "hi": F.when(F.col("right_side"), F.col("own")).otherwise(F.col("other")),
    }).drop("own", "other", "left_blocks", "right_blocks")


def self_blocks(rows: DataFrame, key: Sequence[str], row_id: str, size: int) -> DataFrame:
    """Rows arranged so that any two with the same ``key`` meet in one block.

    Adds ``own``, ``lo`` and ``hi``. A group of ``key``, ``lo`` and ``hi`` holds
    the rows of two blocks of about ``size`` rows, or of one if ``lo = hi``.
    """
    counts = rows.groupBy(*key).agg(_blocks(F.count("*"), size).alias("blocks"))
    rows = rows.join(counts, list(key)).withColumn("own", _own(row_id, F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumns({"lo": F.least("own", "other"), "hi": F.greatest("own", "other")}).drop("other", "blocks")


def map_groups(rows: DataFrame, keys: Sequence[str], work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each distinct ``keys`` (integers without NULL), which must fit in memory.

    Groups stream through one call per partition, which costs far less per
    group than a separate call for each when most of them are tiny.
    """
    keys = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        ready: list[pa.RecordBatch] = []
        last = None

        def finish() -> None:
            if pending:
                out = work(pa.Table.from_batches(pending))
                pending.clear()
                if out is not None and out.num_rows:
                    ready.append(out)

        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
            for at, end in zip(cuts, cuts[1:]):
                if last is not None and not np.array_equal(values[at], last):
                    finish()
                last = values[at]
                pending.append(batch.slice(at, end - at))
                if sum(b.num_rows for b in ready) >= _OUTPUT_ROWS:
                    yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
                    ready.clear()
        finish()
        if ready:
            yield from pa.Table.from_batches(ready).combine_chunks().to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest node that the links ``a``-``b`` connect it with."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
