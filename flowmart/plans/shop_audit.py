"""Looking back on the shop's tables: the stock that an order met, and what a run of changes did to the tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.operators import changes
from flowmart.operators.ledger import last_values, running_sums, stock_ledger
from flowmart.operators.lookahead import first_reaching
from flowmart.plans import shop_cleanup, shop_jobs
from flowmart.sources.shop import SHOP_SPECS, STORED_NAMES, read_shop_tables
from flowmart.sources.store import ensure_checkpoint_dir, new_run_dir, read_input, table_path, write_table

# What identifies a row of each table; order ids ignore case.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "catalog": ("id",),
    "accounts": ("id",),
    "reviews": ("id",),
    "shop_orders": ("lower(id)",),
    "order_items": ("lower(order_id)", "product_id"),
}


def stock_at_order(
    catalog: DataFrame, moves: DataFrame, orders: DataFrame, items: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Every line of a known order with its product's stock just before the order.

    That is the stock after the product's last move before the order, by the
    stock ledger, or the catalog's stock if no move came before. It is NULL for
    orders without a date and products outside the catalog. Moves and order
    lines go into one time line per product, range-partitioned so that a
    product with a large share of all lines is spread over many tasks. A
    ``ledger`` of these moves that is at hand already saves working it out.
    """
    ensure_checkpoint_dir(items.sparkSession)
    dated = orders.groupBy(F.lower("id").alias("order_id")).agg(F.min("order_date").alias("order_date"))
    lines = items.withColumn("order_id", F.lower("order_id")).join(dated, "order_id").select(
        "order_id", "order_date", "product_id", "quantity"
    )
    start = catalog.select(F.col("id").alias("product_id"), F.col("stock_quantity").alias("start"))
    ledger = stock_ledger(catalog, moves) if ledger is None else ledger
    ledger = ledger.select("move_id", F.struct("stock_after").alias("stock"))
    times = moves.dropDuplicates(["move_id"]).select("move_id", "product_id", F.col("moved_at").alias("at"))
    # At the same instant the order comes first, as only earlier moves count for it.
    asked = lines.where(F.col("order_date").isNotNull()).withColumns({"at": F.col("order_date"), "move_id": F.lit(-(1 << 63)).cast("bigint")})
    line = F.struct("order_id", "order_date", "quantity").alias("line")
    events = (
        asked.select("product_id", "at", "move_id", line)
        .unionByName(times.join(ledger, "move_id"), allowMissingColumns=True)
        .repartitionByRange("product_id", "at", "move_id")
        .withColumn("__part", F.spark_partition_id())
        .checkpoint()
    )
    met = last_values(events, "stock", ("at", "move_id")).where(F.col("line").isNotNull()).select("line.*", "product_id", "stock")
    undated = lines.where(F.col("order_date").isNull()).withColumn("stock", F.lit(None).cast(met.schema["stock"].dataType))
    before = F.when(F.col("order_date").isNotNull(), F.when(F.col("stock").isNotNull(), F.col("stock.stock_after")).otherwise(F.col("start")))
    return met.unionByName(undated).join(start, "product_id", "left").select(
        "order_id", "order_date", "product_id", "quantity", before.alias("stock_before")
    )


def order_fulfilment_backlog(catalog: DataFrame, moves: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines that asked for more than was in stock, with the restock that would have covered them first.

    That is the first move at the order's time or later after which the stock,
    by the stock ledger, is at least the line's quantity. ``restock_id``,
    ``restocked_at`` and ``stock_after`` are NULL where none was. Each line is
    judged by itself: lines that wait for the same product don't compete.
    Lines without a date, a quantity or a known stock are left out; repeated
    lines each count.
    """
    ensure_checkpoint_dir(items.sparkSession)
    ledger = stock_ledger(catalog, moves).checkpoint()
    short = stock_at_order(catalog, moves, orders, items, ledger).where("quantity > stock_before").checkpoint()
    times = moves.dropDuplicates(["move_id"]).select("move_id", F.col("moved_at").alias("at"))
    levels = ledger.join(times, "move_id").select("product_id", "at", "move_id", F.col("stock_after").alias("level"))
    requests = short.select("product_id", F.col("order_date").alias("at"), F.col("quantity").alias("needed"))
    covered = first_reaching(levels, requests).select(
        "product_id", F.col("at").alias("order_date"), F.col("needed").alias("quantity"),
        F.col("move_id").alias("restock_id"), F.col("reached_at").alias("restocked_at"), F.col("level").alias("stock_after"),
    )
    return short.join(covered, ["product_id", "order_date", "quantity"], "left").select(
        "order_id", "order_date", "product_id", short["quantity"], "stock_before", "restock_id", "restocked_at", "stock_after"
    )


def _described(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of ``tables`` as text: ``table_name``, ``key``, ``row`` and the row's ``digest``."""
    parts = [
        df.select(
            F.lit(name).alias("table_name"), F.to_json(F.array(*[F.expr(f"CAST({k} AS string)") for k in ROW_KEYS[name]])).alias("key"),
            F.to_json(F.struct(*sorted(df.columns))).alias("row"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("digest", F.unhex(F.sha2("row", 256)))


def _left_over(counted: DataFrame, side: str, other: str) -> DataFrame:
    """Rows of one version without an equal partner in the other, numbered from 1 within their key."""
    rest = (
        counted.withColumn("rest", F.col(side) - F.col(other)).where("rest > 0").drop("old", "new")
        .repartitionByRange("place", "digest").withColumn("__part", F.spark_partition_id()).checkpoint()
    )
    numbered = running_sums(rest, {"ahead": F.col("rest")}, order=("digest",), key="place")
    number = F.explode(F.sequence(F.col("ahead_sum") + 1, F.col("ahead_sum") + F.col("rest")))
    return numbered.select("table_name", "key", "place", number.alias("number"), F.col("digest").alias(side))


def compare_tables(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Rows added, removed and changed between two versions of the same shop tables; one row of counts per table.

    Within a key, equal rows pair off as unchanged, the remaining old and new
    rows as changed, and what is left over was removed or added. Repeated rows
    count each time. Only digests are compared; every row that isn't unchanged
    is then written to ``<root>/audit/changes`` with its ``table_name``,
    ``key``, ``change`` and its ``old_row`` and ``new_row`` as JSON.
    """
    spark = next(iter(old.values())).sparkSession
    ensure_checkpoint_dir(spark)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    rows = _described(old).withColumns({"old": one, "new": none}).unionByName(_described(new).withColumns({"old": none, "new": one}))
    counted = (
        rows.groupBy("table_name", "key", "digest").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .withColumn("place", F.sha2(F.concat_ws(" ", "table_name", "key"), 256)).checkpoint()
    )
    pairs = _left_over(counted, "old", "new").join(_left_over(counted, "new", "old"), ["table_name", "key", "place", "number"], "full")
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    differing = counted.where("old <> new").select("table_name", "digest")
    texts = rows.join(differing, ["table_name", "digest"], "left_semi").groupBy("table_name", "digest").agg(F.first("row").alias("row"))
    log = pairs.withColumn("change", change)
    for side in ("old", "new"):
        named = texts.select("table_name", F.col("digest").alias(side), F.col("row").alias(f"{side}_row"))
        log = log.join(named, ["table_name", side], "left")
    log = write_table(log.select("table_name", "key", "change", "old_row", "new_row"), table_path(root, "audit", "changes"))

    kinds = ("changed", "added", "removed")
    found = log.groupBy("table_name").agg(*[F.count_if(F.col("change") == k).alias(k) for k in kinds])
    totals = counted.groupBy("table_name").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), F.sum(F.least("old", "new")).alias("unchanged")
    )
    names = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in old])).alias("table_name"))
    counts = ("old_rows", "new_rows", "unchanged", *kinds)
    return names.join(totals, "table_name", "left").join(found, "table_name", "left").select(
        "table_name", *[F.coalesce(c, none).alias(c) for c in counts]
    )


def run_maintenance(tables: Mapping[str, DataFrame], inputs: Mapping[str, DataFrame], root: str, now: dt.datetime) -> dict[str, DataFrame]:
    """The shop tables after new signups, a soft delete, restocks, new orders and the merge of duplicate accounts."""
    spark = tables["accounts"].sparkSession
    signed_up = write_table(
        shop_jobs.merge_signups(tables["accounts"], inputs["signups"], now.replace(tzinfo=None)), f"{root}/steps/signups"
    )
    accounts = changes.soft_delete(signed_up, (1,))
    current = {**tables, "accounts": accounts, "catalog": shop_jobs.restock(tables["catalog"])}
    placed_root, merged_root = f"{root}/steps/placed", f"{root}/steps/merged"
    shop_jobs.place_orders_each(current, inputs["order_batch"], inputs["order_batch_items"], now, placed_root)
    placed = shop_jobs.stored_shop_tables(spark, placed_root)
    shop_cleanup.merge_duplicate_accounts(accounts, placed["shop_orders"], tables["reviews"], merged_root)
    merged = {
        name: spark.read.parquet(table_path(merged_root, SHOP_SPECS[name].namespace, STORED_NAMES[name]))
        for name in ("accounts", "reviews", "shop_orders")
    }
    return {**placed, **merged}


def stock_at_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_at_order(*(read_input(spark, tables_dir, n) for n in ("catalog", "stock_moves", "shop_orders", "order_items")))


def order_fulfilment_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_fulfilment_backlog(*(read_input(spark, tables_dir, n) for n in ("catalog", "stock_moves", "shop_orders", "order_items")))


def shop_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a maintenance run changes in the shop's tables."""
    root = new_run_dir(spark, "shop-changes")
    old = read_shop_tables(spark, tables_dir)
    inputs = {n: read_input(spark, tables_dir, n) for n in ("signups", "order_batch", "order_batch_items")}
    return compare_tables(old, run_maintenance(old, inputs, root, dt.datetime.now(dt.timezone.utc)), root)
