"""Shop jobs over a folder of input tables: reports, lookups, quality checks and table changes.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
change tables work on a fresh run folder: the input tables are stored there
first, inserts then add only their new rows, the small catalog is replaced,
and what was stored is returned, so generated values (ids, times) read the same
every time. The building blocks they call take DataFrames and the folder
holding the live tables. Each change is published as a whole
(:mod:`flowmart.sources.releases`), however many tables it concerns.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.operators import changes, quality
from flowmart.operators import orders as orders_ops
from flowmart.operators.ledger import stock_ledger
from flowmart.plans import shop_reports as reports
from flowmart.sources.releases import current_parts, publish, read_parts, register_tables, released_tables, store_part
from flowmart.sources.shop import SHOP_SPECS, STORED_NAMES, read_shop_tables
from flowmart.sources.store import new_run_dir, read_input, table_path, write_table


def _now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_shop_tables(spark, tables_dir, names)


# Reports -------------------------------------------------------------------


def top_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "accounts", "shop_orders")
    return reports.top_customers(t["accounts"], t["shop_orders"])


def order_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "shop_orders", "accounts", "order_items", "catalog")
    return reports.order_details(t["shop_orders"], t["accounts"], t["order_items"], t["catalog"])


def sales_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "shop_orders", "order_items", "catalog")
    return reports.sales_by_category(t["shop_orders"], t["order_items"], t["catalog"])


def customer_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "accounts", "shop_orders")
    return reports.customer_summary(t["accounts"], t["shop_orders"])


def customers_without_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "accounts", "shop_orders")
    return reports.customers_without_orders(t["accounts"], t["shop_orders"])


def product_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "catalog", "order_items")
    return reports.product_popularity(t["catalog"], t["order_items"])


def account_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_directory(read_input(spark, tables_dir, "accounts"))


def product_lookup_by_name_job(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Products called ``name``; by default those that share the name of the product with the smallest id."""
    catalog = read_input(spark, tables_dir, "catalog")
    if name is None:
        name = catalog.agg(F.min_by("name", "id")).first()[0]
    return reports.product_lookup_by_name(catalog, name)


def product_stock_lookup_job(spark: SparkSession, tables_dir: str, product_id: int = 1) -> DataFrame:
    return reports.product_stock_lookup(read_input(spark, tables_dir, "catalog"), product_id)


def order_total_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "shop_orders", "order_items")
    return reports.order_total_reconciliation(t["shop_orders"], t["order_items"])


# Quality checks ------------------------------------------------------------


def _all_shop(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return _tables(spark, tables_dir, *SHOP_SPECS)


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_violations(_all_shop(spark, tables_dir))


def check_predicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_violations(_tables(spark, tables_dir, "catalog", "reviews", "order_items"))


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_violations(_all_shop(spark, tables_dir))


def check_foreign_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reference_violations(_all_shop(spark, tables_dir))


def check_type_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.type_violations(_tables(spark, tables_dir, "catalog", "shop_orders", "order_items"))


def shop_quality_audit_job(spark: SparkSession, tables_dir: str, enforce: bool = False) -> DataFrame:
    """Violations per check, table and rule; with ``enforce``, fail when there is any."""
    audit = quality.quality_audit(_all_shop(spark, tables_dir))
    if enforce:
        quality.enforce(audit.where("violations > 0"), "the shop tables break a rule")
    return audit


# Table changes -------------------------------------------------------------


def new_accounts(signups: DataFrame, now: dt.datetime) -> DataFrame:
    """Signups as account rows without ids: omitted creation time and flag take their defaults."""
    return changes.with_defaults(signups, changes.account_defaults(now)).select(
        "seq", "name", "email", "passwd_hash", "created_at", "deleted"
    )


def apply_defaults_job(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return new_accounts(read_input(spark, tables_dir, "signups"), now or _now_utc())


def assign_serial_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts = read_input(spark, tables_dir, "accounts")
    signups = read_input(spark, tables_dir, "signups").select("seq")
    return changes.assign_serial_ids(signups, "seq", changes.max_id(accounts)).select("seq", "id")


def new_account_rows(accounts: DataFrame, signups: DataFrame, now: dt.datetime) -> DataFrame:
    """Account rows for the signups whose email is new (exact text), first signup per email winning.

    Ids continue after the largest stored id, in signup order. Fails, changing
    nothing, if any signup lacks a name, email or password hash.
    """
    quality.enforce(
        signups.where(F.col("name").isNull() | F.col("email").isNull() | F.col("passwd_hash").isNull()),
        "signup without a required value",
    )
    kept = changes.insert_if_absent(accounts, signups, [F.col("email")], [F.col("email")], "seq")
    numbered = changes.assign_serial_ids(kept, "seq", changes.max_id(accounts))
    inserted = new_accounts(numbered.select("seq", "id", "name", "email", "passwd_hash"), now).join(
        numbered.select("seq", "id"), "seq"
    )
    return inserted.select(*accounts.columns)


def merge_signups(accounts: DataFrame, signups: DataFrame, now: dt.datetime) -> DataFrame:
    """Accounts plus the signups whose email is new (see :func:`new_account_rows`)."""
    return accounts.unionByName(new_account_rows(accounts, signups, now))


def full_name(name: str) -> str:
    """Namespace and stored name of a shop table."""
    return f"{SHOP_SPECS[name].namespace}.{STORED_NAMES[name]}"


def create_absent_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Create those of ``tables`` that ``root`` doesn't have yet, all at once, and leave the others as they are."""
    spark = next(iter(tables.values())).sparkSession
    present = current_parts(spark, root)[1]
    absent = {full_name(name): df for name, df in tables.items() if full_name(name) not in present}
    if absent:
        publish(spark, root, replaced={table: store_part(df, root, table) for table, df in absent.items()})


def stored_shop_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The shop tables under ``root`` as last published."""
    released = released_tables(spark, root)
    return {name: released[full_name(name)] for name in SHOP_SPECS if full_name(name) in released}


def open_shop_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Store the given tables under ``root`` where none is stored yet, and read them from there."""
    create_absent_tables(tables, root)
    stored = stored_shop_tables(next(iter(tables.values())).sparkSession, root)
    return {name: stored[name] for name in tables}


def _add_rows(name: str, rows: DataFrame, root: str) -> DataFrame:
    """Add ``rows`` to a stored shop table without rewriting it, and return the whole table."""
    spark = rows.sparkSession
    publish(spark, root, added={full_name(name): store_part(rows, root, full_name(name))})
    return stored_shop_tables(spark, root)[name]


def account_signup_merge_job(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Add the signups with new emails to the accounts table and return the whole table."""
    root = new_run_dir(spark, "signup-merge")
    accounts = open_shop_tables({"accounts": read_input(spark, tables_dir, "accounts")}, root)["accounts"]
    rows = new_account_rows(accounts, read_input(spark, tables_dir, "signups"), now or _now_utc())
    return _add_rows("accounts", rows, root)


def soft_delete_accounts_job(spark: SparkSession, tables_dir: str, ids=(1,)) -> DataFrame:
    return changes.soft_delete(read_input(spark, tables_dir, "accounts"), ids)


def restock(catalog: DataFrame) -> DataFrame:
    """The two conditional restocks, in order: +100 for product 1, then +50 for products 1 and 3.

    A changed row whose stock ends below 0 rejects the change.
    """
    first = changes.update_where(catalog, F.col("id") == 1, {"stock_quantity": F.col("stock_quantity") + 100})
    second = changes.update_where(
        first, (F.col("id") == 1) | (F.col("id") == 3), {"stock_quantity": F.col("stock_quantity") + 50}
    )
    quality.enforce(
        second.where(F.col("id").isin(1, 3) & (F.col("stock_quantity") < 0)), "stock would fall below zero"
    )
    return second


def update_stock_where_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restock(read_input(spark, tables_dir, "catalog"))


def adjust_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = read_input(spark, tables_dir, "catalog")
    adjusted = changes.adjust_stock(catalog, changes.net_moves(read_input(spark, tables_dir, "stock_moves")))
    root = new_run_dir(spark, "adjust-stock")
    return write_table(adjusted, table_path(root, "products", "catalog"))


def stock_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_ledger(read_input(spark, tables_dir, "catalog"), read_input(spark, tables_dir, "stock_moves"))


def purge_deleted_accounts(accounts: DataFrame, reviews: DataFrame, orders: DataFrame):
    """Soft-deleted accounts no order refers to, with their review counts; and the tables without them."""
    buyers = orders.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id")).distinct()
    purged = accounts.where(F.col("deleted") == F.lit(True)).select("id").join(buyers, "id", "left_anti")
    report = changes.count_refs(purged, reviews, "customer_id", "reviews_removed")
    return report, changes.remove_keys(accounts, "id", purged), changes.remove_keys(reviews, "customer_id", purged)


def purge_deleted_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "accounts", "reviews", "shop_orders")
    report, accounts, reviews = purge_deleted_accounts(t["accounts"], t["reviews"], t["shop_orders"])
    root = new_run_dir(spark, "purge-accounts")
    stored_report = write_table(report, table_path(root, "customers", "purged_accounts"))
    write_table(accounts, table_path(root, "customers", "accounts"))
    write_table(reviews, table_path(root, "products", "reviews"))
    return stored_report


def delete_products_cascade(catalog: DataFrame, reviews: DataFrame, items: DataFrame, ids: DataFrame):
    """Remove products ``ids`` (column ``id``) and their reviews; refuse if an order line refers to one."""
    changes.refuse_if_referenced(items, "product_id", ids, "order lines refer to a product being deleted")
    removed = catalog.select("id").join(ids.select("id"), "id", "left_semi")
    report = changes.count_refs(removed, reviews, "product_id", "reviews_removed")
    return report, changes.remove_keys(catalog, "id", removed), changes.remove_keys(reviews, "product_id", removed)


def unsold_products(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Ids of catalog products that no order line refers to."""
    sold = items.select(F.col("product_id").alias("id")).distinct()
    return catalog.select("id").join(sold, "id", "left_anti")


def delete_products_cascade_job(spark: SparkSession, tables_dir: str, product_ids: Sequence[int] | None = None) -> DataFrame:
    """Delete the given products with their reviews, or fail if any was ever ordered; by default all unsold ones."""
    t = _tables(spark, tables_dir, "catalog", "reviews", "order_items")
    if product_ids is None:
        ids = unsold_products(t["catalog"], t["order_items"])
    else:
        ids = t["catalog"].select("id").where(F.col("id").isin(list(product_ids)))
    report, catalog, reviews = delete_products_cascade(t["catalog"], t["reviews"], t["order_items"], ids)
    root = new_run_dir(spark, "delete-products")
    stored_report = write_table(report, table_path(root, "products", "deleted_products"))
    write_table(catalog, table_path(root, "products", "catalog"))
    write_table(reviews, table_path(root, "products", "reviews"))
    return stored_report


def setup_shop_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Create each shop table under ``root`` unless it exists; report stored row counts.

    A table exists once it is published, so a run that was stopped halfway is
    completed by the next one. Tables that exist are left untouched.
    """
    stored = open_shop_tables(tables, root)
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def shop_table_setup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the five shop tables and make them known to SQL as ``products.catalog``, ``sales.orders`` and so on."""
    root = new_run_dir(spark, "shop-setup")
    report = setup_shop_tables(_all_shop(spark, tables_dir), root)
    register_tables(spark, root)
    return report


# Placing orders -------------------------------------------------------------


def _now_aware() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _store_new_orders(inserted: DataFrame, orders: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Store ``inserted`` rows as a part of the orders table, which fixes generated ids; the part and its rows."""
    spark, table = inserted.sparkSession, full_name("shop_orders")
    part = store_part(inserted.withColumnRenamed("order_id", "id"), root, table)
    rows = read_parts(spark, root, [part]).withColumnRenamed("id", "order_id")
    quality.enforce(orders_ops.id_clashes(rows, orders), "generated id clashes")
    return part, rows


def insert_returning_orders(
    tables: dict[str, DataFrame], batch: DataFrame, now: dt.datetime, root: str
) -> DataFrame:
    """Add the batch orders that arrive without an id, with generated ids; return the stored rows.

    Only the new rows are written: they are added to the orders table under ``root``.
    """
    new = orders_ops.new_orders_without_ids(tables["shop_orders"], tables["accounts"], batch, now)
    create_absent_tables({"shop_orders": tables["shop_orders"]}, root)
    part, inserted = _store_new_orders(new, tables["shop_orders"], root)
    publish(batch.sparkSession, root, added={full_name("shop_orders"): part})
    return inserted


def insert_returning_orders_job(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Insert the batch orders that arrive without an id and return their stored generated ids."""
    root = new_run_dir(spark, "insert-orders")
    tables = open_shop_tables(_tables(spark, tables_dir, "shop_orders", "accounts"), root)
    return insert_returning_orders(tables, read_input(spark, tables_dir, "order_batch"), now or _now_aware(), root)


def insert_items_if_absent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the lines whose (order, product) pair is new to the order lines; return the whole table."""
    root = new_run_dir(spark, "insert-items")
    t = open_shop_tables(_tables(spark, tables_dir, "order_items"), root) | _tables(spark, tables_dir, "shop_orders", "catalog")
    added = read_input(spark, tables_dir, "added_items")
    return _add_rows("order_items", orders_ops.items_to_insert(t["order_items"], added, t["shop_orders"], t["catalog"]), root)


def _publish_placement(tables: dict[str, DataFrame], orders_part: str, lines: DataFrame, root: str) -> None:
    """Add stored new orders and their lines and take the lines' quantities from stock, all in one release."""
    items, catalog = full_name("order_items"), full_name("catalog")
    lines_part = store_part(lines, root, items)
    stored_lines = read_parts(lines.sparkSession, root, [lines_part])
    catalog_part = store_part(orders_ops.take_stock(tables["catalog"], stored_lines), root, catalog)
    publish(
        lines.sparkSession, root, added={full_name("shop_orders"): orders_part, items: lines_part}, replaced={catalog: catalog_part}
    )


_PLACED_TABLES = ("shop_orders", "order_items", "catalog")


def place_order_batch(
    tables: dict[str, DataFrame], batch: DataFrame, batch_items: DataFrame, now: dt.datetime, root: str
) -> DataFrame:
    """Place a whole batch of orders or none: check every rule, then publish orders, lines and stock together.

    ``tables`` are the current shop tables; those not stored under ``root`` yet
    are stored there first. New orders and lines are added without rewriting
    stored ones, and the catalog is replaced with the reduced stock. A job that
    is stopped halfway changes nothing. Returns the stored new orders
    (``order_id``, ``customer_id``, ``order_date``, ``total_amount``).
    """
    orders, items, catalog = (tables[name] for name in _PLACED_TABLES)
    quality.enforce(
        orders_ops.batch_violations(orders, items, catalog, tables["accounts"], batch, batch_items),
        "order batch breaks a rule",
    )
    create_absent_tables({name: tables[name] for name in _PLACED_TABLES}, root)
    new = orders_ops.with_generated_ids(batch).select(
        F.col("id").alias("order_id"), "customer_id", F.lit(now).cast("timestamp").alias("order_date"), "total_amount"
    )
    part, inserted = _store_new_orders(new, orders, root)
    _publish_placement(tables, part, batch_items.select(*orders_ops.ITEM_COLUMNS), root)
    return inserted


def place_order_batch_job(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Place the orders of one checkout run together and return them as stored."""
    root = new_run_dir(spark, "place-batch")
    tables = _tables(spark, tables_dir, "shop_orders", "order_items", "catalog", "accounts")
    return place_order_batch(
        tables,
        read_input(spark, tables_dir, "checkout_orders"),
        read_input(spark, tables_dir, "checkout_items"),
        now or _now_aware(),
        root,
    )


def place_orders_each(
    tables: dict[str, DataFrame], batch: DataFrame, batch_items: DataFrame, now: dt.datetime, root: str
) -> DataFrame:
    """Place each batch order as its own step; publish accepted orders, their lines and the reduced stock together.

    Returns one row per batch order row: ``order_id``, ``accepted``, ``reason``.
    The decisions are also stored under ``root`` with each order's step.
    """
    orders, catalog = tables["shop_orders"], tables["catalog"]
    decisions, steps = orders_ops.place_each(orders, catalog, tables["accounts"], batch, batch_items)
    outcome = write_table(
        steps.join(decisions, "step").select("step", F.col("id").alias("order_id"), "id_key", "customer_id",
                                             "total_amount", "accepted", "reason"),
        f"{root}/sales/placements/{uuid.uuid4().hex}",
    )
    placed = outcome.where(F.col("accepted"))
    new_lines = batch_items.join(
        placed.select(F.col("id_key").alias("__k")), F.lower(F.col("order_id")) == F.col("__k"), "left_semi"
    ).select(*orders_ops.ITEM_COLUMNS)
    new_orders = placed.select(
        F.col("order_id").alias("id"), "customer_id", F.lit(now).cast("timestamp").alias("order_date"), "total_amount"
    )
    create_absent_tables({name: tables[name] for name in _PLACED_TABLES}, root)
    _publish_placement(tables, store_part(new_orders, root, full_name("shop_orders")), new_lines, root)
    return outcome.select("order_id", "accepted", "reason")


def place_orders_each_job(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    root = new_run_dir(spark, "place-each")
    tables = _tables(spark, tables_dir, "shop_orders", "order_items", "catalog", "accounts")
    return place_orders_each(
        tables,
        read_input(spark, tables_dir, "order_batch"),
        read_input(spark, tables_dir, "order_batch_items"),
        now or _now_aware(),
        root,
    )


def price_mismatch_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_items", "catalog")
    return reports.price_mismatch_lines(t["order_items"], t["catalog"])
