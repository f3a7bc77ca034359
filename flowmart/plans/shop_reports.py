"""Reports over the shop tables: customers, orders, order lines and products.

Order ids are UUID text and match ignoring case, so joins on them use the
lower-cased id. Large sides are aggregated before they are joined (orders per
customer, quantities per product, order-row multiplicity per id), which keeps
each join one row per key on the aggregated side: a hot customer or product is
combined map-side and cannot skew the join. Small dimension tables (catalog)
are left to Spark's adaptive planner, which broadcasts them only when their
measured size is under the broadcast threshold. Accounts are merge-joined: a few
of their columns look small in storage, but take many times as much memory on
the driver when they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_key(column: str) -> F.Column:
    """Join key of an order id: its lower-case text."""
    return F.lower(F.col(column))


def top_customers(accounts: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customers with most order rows, with the sum of their order totals."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("total_spent"))
    )
    return (
        accounts.join(per_customer.hint("merge"), accounts["id"] == per_customer["customer_id"], "inner")
        .select(accounts["name"], accounts["id"], "total_orders", "total_spent")
        .orderBy(F.desc("total_orders"), F.asc("id"))
        .limit(k)
    )


def order_details(orders: DataFrame, accounts: DataFrame, items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every order line with its order, customer and product, newest first (NULL dates first)."""
    o = orders.select(
        F.col("id").alias("order_id"), order_key("id").alias("order_key"), "customer_id", "order_date"
    )
    i = items.select(order_key("order_id").alias("order_key"), "product_id", "quantity", "price")
    a = accounts.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "email")
    p = catalog.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (
        o.join(i, "order_key")
        .join(a.hint("merge"), "customer_id")
        .join(p, "product_id")
        .select(
            "order_id",
            "order_date",
            "customer_name",
            "email",
            "product_name",
            "quantity",
            "price",
            (F.col("quantity") * F.col("price")).alias("line_total"),
        )
        .orderBy(F.desc_nulls_first("order_date"), F.asc("order_id"))
    )


def _order_multiplicity(orders: DataFrame) -> DataFrame:
    # How many order rows carry each id (ignoring case): repeated rows multiply their lines.
    return orders.groupBy(order_key("id").alias("order_key")).agg(F.count(F.lit(1)).alias("order_rows"))


def sales_by_category(orders: DataFrame, items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per category: distinct orders touching it, items sold and line revenue, highest revenue first."""
    lines = items.select(
        order_key("order_id").alias("order_key"),
        "product_id",
        "quantity",
        (F.col("quantity") * F.col("price")).alias("amount"),
    )
    weighted = lines.join(_order_multiplicity(orders), "order_key").join(
        catalog.select(F.col("id").alias("product_id"), "category"), "product_id"
    )
    return (
        weighted.groupBy("category")
        .agg(
            F.count_distinct("order_key").alias("order_count"),
            F.sum(F.col("quantity") * F.col("order_rows")).cast("bigint").alias("total_items_sold"),
            F.sum(F.col("amount") * F.col("order_rows").cast("decimal(10,0)"))
            .cast("decimal(31,2)")
            .alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("category"))
    )


def customer_summary(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Every live account (``deleted`` false) with order count, lifetime value and last order date."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("lifetime_value"),
        F.max("order_date").alias("last_order_date"),
    )
    live = accounts.where(F.col("deleted") == F.lit(False))
    return (
        live.join(per_customer, live["id"] == per_customer["customer_id"], "left")
        .select(
            live["id"],
            live["name"],
            live["email"],
            F.coalesce(F.col("order_count"), F.lit(0)).alias("order_count"),
            "lifetime_value",
            "last_order_date",
        )
        .orderBy(F.desc_nulls_last("lifetime_value"), F.asc("id"))
        .drop("id")
    )


def customers_without_orders(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Names of accounts that no order row refers to (one row per account)."""
    # One row per buyer: a customer with very many orders becomes one key before the join.
    buyers = orders.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id")).distinct()
    return accounts.join(buyers, "id", "left_anti").select("name")


def product_popularity(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Every product with units sold (NULL if none), best sellers first, then by price."""
    sold = items.groupBy("product_id").agg(F.sum("quantity").alias("total_sold"))
    return (
        catalog.join(sold, catalog["id"] == sold["product_id"], "left")
        .select(catalog["id"], "name", "category", "price", F.col("total_sold").cast("bigint").alias("total_sold"))
        .orderBy(F.desc_nulls_last("total_sold"), F.desc_nulls_first("price"), F.asc("id"))
        .drop("id")
    )


def account_directory(accounts: DataFrame) -> DataFrame:
    """Every account's id and name."""
    return accounts.select("id", "name")


def product_lookup_by_name(catalog: DataFrame, name: str) -> DataFrame:
    """Products whose name equals ``name`` exactly (nothing trimmed)."""
    return catalog.where(F.col("name") == F.lit(name)).select("id", "name")


def product_stock_lookup(catalog: DataFrame, product_id: int = 1) -> DataFrame:
    """Current stock of one product; no row if the product does not exist."""
    return catalog.where(F.col("id") == F.lit(product_id)).select("id", "stock_quantity")


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is missing or differs from the sum of their line amounts."""
    headers = orders.groupBy(order_key("id").alias("order_id")).agg(F.max("total_amount").alias("total_amount"))
    line_sums = items.groupBy(order_key("order_id").alias("order_id")).agg(
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(31,2)").alias("items_total"),
        F.count(F.lit(1)).alias("line_count"),
    )
    joined = headers.join(line_sums, "order_id", "left")
    return joined.where(
        F.col("total_amount").isNull()
        | F.col("items_total").isNull()
        | (F.col("total_amount") != F.col("items_total"))
    ).select(
        "order_id",
        "total_amount",
        "items_total",
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
        (F.col("total_amount") - F.col("items_total")).cast("decimal(32,2)").alias("difference"),
    )


def price_mismatch_lines(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order lines whose price differs from their product's catalog price (both known).

    ``order_id`` (as stored), ``product_id``, ``quantity``, ``line_price``,
    ``catalog_price`` and ``difference`` (line minus catalog). Lines of unknown
    products, or with a NULL price on either side, are left out. The catalog
    side is one row per product, so the best-selling product's many lines
    meet a single catalog row.
    """
    prices = catalog.select(F.col("id").alias("product_id"), F.col("price").alias("catalog_price"))
    return (
        items.join(prices, "product_id")
        .where(F.col("price").isNotNull() & F.col("catalog_price").isNotNull() & (F.col("price") != F.col("catalog_price")))
        .select(
            "order_id",
            "product_id",
            "quantity",
            F.col("price").alias("line_price"),
            "catalog_price",
            (F.col("price") - F.col("catalog_price")).alias("difference"),
        )
    )
