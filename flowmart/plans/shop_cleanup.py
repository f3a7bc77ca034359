"""Bringing raw shop tables into order: merging duplicate accounts, and loading only rows that keep every rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.operators import changes, quality
from flowmart.sources.shop import SHOP_SPECS, STORED_NAMES, TableSpec, read_shop_tables
from flowmart.sources.store import new_run_dir, table_path, write_table

# Tables after those that they refer to.
LOAD_ORDER = ("catalog", "accounts", "reviews", "shop_orders", "order_items")


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """``id`` and ``kept_id`` of every account that another one with exactly the same email replaces.

    The smallest id that isn't deleted is kept, or the smallest of all if every
    one is deleted. Accounts without an email have no duplicates.
    """
    live = F.when(~F.coalesce("deleted", F.lit(False)), F.col("id"))
    kept = (
        accounts.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.coalesce(F.min(live), F.min("id")).alias("kept_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    # Two columns of all accounts are small in storage but not in memory, so they must not be broadcast.
    return accounts.join(kept.hint("merge"), "email").where(F.col("id") != F.col("kept_id")).select("id", "kept_id")


def reassign(table: DataFrame, removed: DataFrame) -> DataFrame:
    """``table`` with the kept account's id in place of every removed ``customer_id``."""
    mapping = removed.select(F.col("id").alias("__old"), F.col("kept_id").alias("__new"))
    customer = F.coalesce("__new", "customer_id").alias("customer_id")
    return table.join(mapping, F.col("customer_id") == F.col("__old"), "left").select(
        *[customer if c == "customer_id" else c for c in table.columns]
    )


def merge_duplicate_accounts(accounts: DataFrame, orders: DataFrame, reviews: DataFrame, root: str) -> DataFrame:
    """Store the three tables under ``root`` with one account an email; report what each removed account moved."""
    removed = write_table(duplicate_accounts(accounts), table_path(root, "customers", "merged_accounts"))
    write_table(changes.remove_keys(accounts, "id", removed), table_path(root, "customers", "accounts"))
    write_table(reassign(orders, removed), table_path(root, "sales", "orders"))
    write_table(reassign(reviews, removed), table_path(root, "products", "reviews"))
    moved = [
        changes.count_refs(removed.select("id"), orders, "customer_id", "orders_moved"),
        changes.count_refs(removed.select("id"), reviews, "customer_id", "reviews_moved"),
    ]
    return reduce(lambda all_, counts: all_.join(counts, "id"), moved, removed)


def merge_duplicate_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_shop_tables(spark, tables_dir, ("accounts", "shop_orders", "reviews"))
    return merge_duplicate_accounts(t["accounts"], t["shop_orders"], t["reviews"], new_run_dir(spark, "merge-accounts"))


def _key(column: str, ignore_case: bool) -> Column:
    return F.lower(column) if ignore_case else F.col(column)


def _with_missing_parents(rows: DataFrame, spec: TableSpec, loaded: dict[str, DataFrame]) -> DataFrame:
    """Fill ``reason`` of rows with a reference that no loaded row answers."""
    for fk in spec.foreign_keys:
        parents = loaded[fk.parent].select(_key(fk.parent_column, fk.ignore_case).alias("__parent")).distinct()
        missing = F.col(fk.column).isNotNull() & F.col("__parent").isNull()
        rows = rows.join(parents, _key(fk.column, fk.ignore_case) == F.col("__parent"), "left").withColumn(
            "reason", F.coalesce("reason", F.when(missing, F.lit(f"foreign_key: {fk.column}")))
        ).drop("__parent")
    return rows


def _with_shared_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill ``reason`` of otherwise good rows that share a key; of accounts with one email the first stays.

    Only keys that repeat are joined back, so no key gathers its rows in one task.
    """
    good = rows.where(F.col("reason").isNull())
    for key in spec.unique_keys:
        names = [f"__key{i}" for i in range(len(key.columns))]
        values = [_key(c, c in key.ignore_case) for c in key.columns]
        first = F.min("id") if key.label == "email" else F.lit(None).cast("bigint")
        shared = (
            good.groupBy(*[v.alias(n) for v, n in zip(values, names)])
            .agg(F.count(F.lit(1)).alias("__n"), first.alias("__first"))
            .where("__n > 1")
        )
        same = reduce(lambda a, b: a & b, [v == F.col(n) for v, n in zip(values, names)])
        stays = F.col("__first").isNotNull() & (F.col("id") == F.col("__first")) if key.label == "email" else F.lit(False)
        rows = rows.join(shared, same, "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("__n").isNotNull() & ~stays, F.lit(f"unique: {key.label}")))
        ).drop("__n", "__first", *names)
    return rows


def load_valid_rows(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store each table's distinct rows under ``root``: those that keep every rule, and the others with a reason.

    A row is loaded if its own values are valid, its references point to loaded
    rows, and no other such row shares a key with it. Returns counts per table.
    """
    loaded: dict[str, DataFrame] = {}
    counts = []
    for name in LOAD_ORDER:
        df, spec = tables[name], SHOP_SPECS[name]
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__rows"))
        broken = F.coalesce(*[F.when(hit.isNotNull(), F.concat_ws(": ", hit["check"], hit["detail"]))
                              for hit in quality.row_level_labels(spec)])
        checked = write_table(
            _with_missing_parents(distinct.withColumn("reason", broken), spec, loaded), f"{root}/checked/{name}"
        )
        judged = _with_shared_keys(checked, spec)
        loaded[name] = write_table(
            judged.where(F.col("reason").isNull()).select(*df.columns),
            table_path(root, spec.namespace, STORED_NAMES[name]),
        )
        aside = write_table(
            judged.where(F.col("reason").isNotNull()).select(*df.columns, "reason"), f"{root}/quarantine/{name}"
        )
        rows = checked.agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("input_rows"), F.count(F.lit(1)).alias("n"))
        counts.append(
            rows.select(
                F.lit(name).alias("table_name"),
                "input_rows",
                (F.col("input_rows") - F.col("n")).alias("copies"),
                loaded[name].agg(F.count(F.lit(1))).scalar().alias("loaded"),
                aside.agg(F.count(F.lit(1))).scalar().alias("quarantined"),
            )
        )
    return reduce(DataFrame.unionByName, counts)


def shop_validated_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_valid_rows(read_shop_tables(spark, tables_dir), new_run_dir(spark, "validated-load"))
