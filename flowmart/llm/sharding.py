"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table. Shards take turns claiming their next free slot until none is left, so
all get the same number of slots, within one, and removing a shard moves few
other slots. Placing a document is one hash and one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.sources.store import read_input

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of the shard that claimed it. The work depends on ``size`` alone, not on the data."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most the table's size")
    if not _is_prime(size):
        raise ValueError(f"the table's size must be prime, not {size}")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        first, step = int.from_bytes(digest[:8], "big") % size, 1 + int.from_bytes(digest[8:16], "big") % (size - 1)
        steps.append([first, step])
    slots, free = [-1] * size, size
    while free:
        for shard, preference in enumerate(steps):
            slot, step = preference
            while slots[slot] >= 0:
                slot = (slot + step) % size
            slots[slot], preference[0] = shard, (slot + step) % size
            free -= 1
            if not free:
                break
    return slots


def place_rows(rows: DataFrame, shards: Sequence[str] = SHARDS, keys: Sequence[str] = ("doc_id",), size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the name of their ``shard``, from a hash of ``keys``; no row is shuffled.

    Rows with equal keys share a shard; name more key columns where one key
    holds many rows. NULL keys hash like any value. A column named ``shard`` is
    replaced.
    """
    spark = rows.sparkSession
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    lookup = spark.range(1).select(F.posexplode(owners).alias("__slot", "owner"))
    lookup = lookup.select("__slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(*(F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys)), F.lit(size)).cast("int")
    # The lookup table has exactly `size` rows whatever the data.
    placed = rows.drop("shard").withColumn("__slot", slot).join(F.broadcast(lookup), "__slot")
    return placed.drop("__slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows with their ``shard`` to one folder per shard; a full shard is split over several files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, whole, with the shard each belongs to."""
    return place_rows(read_input(spark, tables_dir, "documents"))
