"""Bulk table changes: defaults, serial ids, conflict-skipping inserts, updates and deletes.

Each change takes DataFrames and returns new ones; nothing is changed in
place. Rule checks run before a result is returned, so a rejected batch
changes nothing. Keys are matched with joins and aggregations that shuffle on
the key; "first row wins" is decided with a grouped ``min`` of the input order
(map-side partial), never with a window over a possibly hot key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.operators.quality import ConstraintViolation, enforce, keys_found
from flowmart.sources.store import ensure_checkpoint_dir

# Bits of monotonically_increasing_id that hold the row's position in its partition.
_ROW_BITS = 33


def with_defaults(rows: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each *omitted* column with its default; a column that is present keeps its values, NULL included."""
    missing = {name: value for name, value in defaults.items() if name not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def account_defaults(now: dt.datetime) -> dict[str, Column]:
    """Defaults of a new account: creation time ``now`` (one value per batch) and not deleted."""
    return {
        # From the wall-clock text, so no time zone (Python's or the session's) shifts it.
        "created_at": F.to_timestamp_ntz(F.lit(now.replace(tzinfo=None).isoformat(sep=" "))),
        "deleted": F.lit(False),
    }


def max_id(table: DataFrame, column: str = "id") -> int:
    """Largest value of ``column``, or 0 for an empty table (one aggregated value)."""
    value = table.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_serial_ids(
    rows: DataFrame, order_by: str | list[str], start_after: int, id_column: str = "id"
) -> DataFrame:
    """Number rows densely ``start_after + 1, + 2, ...`` in ascending ``order_by`` (unique, NULL first).

    Runs without a single-partition window: the rows are range-partitioned on
    ``order_by`` and checkpointed so the layout is fixed, each partition is
    counted, and a row's id is the count of all earlier partitions plus its
    position in its own. Only the per-partition counts (one row per partition)
    are broadcast.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    positioned = ordered.withColumn("__pos", F.monotonically_increasing_id()).withColumns(
        {
            "__part": F.shiftright(F.col("__pos"), _ROW_BITS),
            "__row": F.col("__pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    counts = positioned.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    numbered = positioned.join(F.broadcast(offsets), "__part").withColumn(
        id_column, (F.lit(start_after) + F.col("__offset") + F.col("__row") + 1).cast("bigint")
    )
    return numbered.drop("__pos", "__part", "__row", "__offset")


def first_per_key(rows: DataFrame, keys: list[Column], order_by: str) -> DataFrame:
    """Rows that come first (smallest ``order_by``) among rows sharing ``keys``; NULL keys never clash."""
    names = [f"__key{i}" for i in range(len(keys))]
    keyed = rows.withColumns(dict(zip(names, keys)))
    present = reduce(lambda acc, n: acc & F.col(n).isNotNull(), names, F.lit(True))
    firsts = keyed.where(present).groupBy(*names).agg(F.min(order_by).alias(order_by))
    winners = keyed.join(firsts, names + [order_by], "left_semi")
    return winners.unionByName(keyed.where(~present)).drop(*names)


def skip_existing(rows: DataFrame, table: DataFrame, row_keys: list[Column], table_keys: list[Column]) -> DataFrame:
    """Rows whose key matches no row of ``table`` (rows with a NULL key part are kept).

    The table is only filtered by the rows' keys (:func:`keys_found`), so a
    small batch never shuffles a large table.
    """
    names = [f"__key{i}" for i in range(len(row_keys))]
    existing = keys_found(table, table_keys, rows, row_keys)
    keyed = rows.withColumns(dict(zip(names, row_keys)))
    return keyed.join(existing, names, "left_anti").drop(*names)


def insert_if_absent(
    table: DataFrame, rows: DataFrame, row_keys: list[Column], table_keys: list[Column], order_by: str
) -> DataFrame:
    """Rows to insert: skip those whose key is in ``table`` or on an earlier row of the batch."""
    return skip_existing(first_per_key(rows, row_keys, order_by), table, row_keys, table_keys)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows meeting ``condition``; every new value reads the old row."""
    return df.withColumns(
        {name: F.when(condition, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def soft_delete(accounts: DataFrame, keys: Iterable[int] | DataFrame) -> DataFrame:
    """Mark the accounts with the given ids as deleted; other rows stay as they are."""
    if isinstance(keys, DataFrame):
        marked = keys.select(F.col(keys.columns[0]).alias("id")).distinct().withColumn("__hit", F.lit(True))
        flagged = accounts.join(marked, "id", "left")
        return flagged.withColumn(
            "deleted", F.when(F.col("__hit"), F.lit(True)).otherwise(F.col("deleted"))
        ).select(*accounts.columns)
    return update_where(accounts, F.col("id").isin(list(keys)), {"deleted": F.lit(True)})


def net_moves(moves: DataFrame) -> DataFrame:
    """Net signed change per product, counting each ``move_id`` once (replays are copies)."""
    return moves.dropDuplicates(["move_id"]).groupBy("product_id").agg(F.sum("delta").alias("net"))


def adjust_stock(catalog: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add per-product net ``deltas`` (``product_id``, ``net``) to stock; a result below 0 rejects the batch.

    Products without a delta, and deltas of unknown products, change nothing.
    NULL stock stays NULL. The check runs before the new catalog is returned.
    """
    joined = catalog.join(deltas, catalog["id"] == deltas["product_id"], "left")
    new_stock = (F.col("stock_quantity") + F.coalesce(F.col("net"), F.lit(0))).cast("int")
    enforce(
        joined.where(F.col("net").isNotNull() & (new_stock < 0)).select("id", new_stock.alias("stock_quantity")),
        "stock would fall below zero",
    )
    return joined.select(*[new_stock.alias(c) if c == "stock_quantity" else catalog[c] for c in catalog.columns])


def refuse_if_referenced(children: DataFrame, column: str, keys: DataFrame, what: str) -> None:
    """Raise if any child row refers by ``column`` to one of ``keys`` (column ``id``)."""
    blockers = children.join(keys, children[column] == keys["id"], "left_semi")
    enforce(blockers, what)


def remove_keys(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` is not among ``keys`` (column ``id``)."""
    return table.join(keys.select(F.col("id").alias("__gone")), F.col(column) == F.col("__gone"), "left_anti")


def count_refs(keys: DataFrame, children: DataFrame, column: str, alias: str) -> DataFrame:
    """Per key, the number of child rows referring to it (0 if none)."""
    counts = children.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias(alias))
    return keys.join(counts, "id", "left").select("id", F.coalesce(F.col(alias), F.lit(0)).alias(alias))


__all__ = [
    "ConstraintViolation",
    "account_defaults",
    "adjust_stock",
    "assign_serial_ids",
    "count_refs",
    "first_per_key",
    "insert_if_absent",
    "max_id",
    "net_moves",
    "refuse_if_referenced",
    "remove_keys",
    "skip_existing",
    "soft_delete",
    "update_where",
    "with_defaults",
]
