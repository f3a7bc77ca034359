"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.functions import exact_percent
from flowmart.functions.epoch import utc_day
from flowmart.sources.shop import read_shop_tables
from flowmart.sources.store import read_input


def bought_together(catalog: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Per catalog product, the ``k`` products that most orders have beside it; ties go to the smaller id.

    Lines are first reduced to one per order and product, so an order has at
    most as many as the catalog has products. Each pair is counted once, before
    the shuffle where possible, and then read in both directions.
    """
    known = catalog.select(F.col("id").alias("product_id"))
    lines = (
        items.select(F.lower("order_id").alias("order_key"), "product_id")
        .where(F.col("order_key").isNotNull())
        .join(known, "product_id", "left_semi")
        .distinct()
    )
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    pairs = (
        lines.join(lines.withColumnRenamed("product_id", "partner_id"), "order_key")
        .where(F.col("product_id") < F.col("partner_id"))
        .groupBy("product_id", "partner_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    ways = F.array(
        F.struct(F.col("product_id").alias("of"), F.col("partner_id").alias("beside")),
        F.struct(F.col("partner_id").alias("of"), F.col("product_id").alias("beside")),
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "partner_id")
    return (
        pairs.select(F.explode(ways).alias("way"), "orders_together")
        .select(F.col("way.of").alias("product_id"), F.col("way.beside").alias("partner_id"), "orders_together")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k)
        .join(orders, "product_id")
        .select("product_id", "partner_id", "place", "orders_together", "product_orders")
    )


def customer_retention(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Of the customers whose first order fell in a month, how many ordered in each month from then on.

    Orders of unknown customers and orders without a date don't count. Orders
    are first reduced to one row per customer and month.
    """
    month = F.trunc(utc_day(F.unix_timestamp("order_date")), "month")
    active = (
        orders.where(F.col("order_date").isNotNull())
        .select("customer_id", month.alias("month"))
        .distinct()
        .join(accounts.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    )
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months = F.months_between("month", "cohort_month").cast("int")
    first_month = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return (
        cohorts.groupBy("cohort_month", months.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("cohort_size", first_month)
        .withColumn("retention", exact_percent("customers", "cohort_size"))
    )


def bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(**_named(spark, tables_dir, catalog="catalog", items="order_items"))


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(**_named(spark, tables_dir, accounts="accounts", orders="shop_orders"))


def _named(spark: SparkSession, tables_dir: str, **names: str) -> dict[str, DataFrame]:
    tables = read_shop_tables(spark, tables_dir, names.values())
    return {argument: tables[name] for argument, name in names.items()}


def product_ratings(catalog: DataFrame, reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every product's mean rank, over all reviews and over those of customers who ordered it.

    Reviews with a rank outside 1 to 5 don't count. Purchases are reduced to
    distinct pairs of customer and product before they meet the reviews.
    """
    buyers = orders.where(F.col("customer_id").isNotNull()).select(F.lower("id").alias("order_id"), "customer_id").distinct()
    bought = items.select(F.lower("order_id").alias("order_id"), "product_id").distinct().join(buyers, "order_id")
    bought = bought.select("customer_id", "product_id").distinct().withColumn("verified", F.lit(True))
    rated = reviews.where(F.col("rank").between(1, 5)).join(bought, ["customer_id", "product_id"], "left")
    verified = F.when(F.col("verified"), F.col("rank"))
    totals = rated.groupBy(F.col("product_id").alias("id")).agg(
        F.count("rank").alias("reviews"), F.count(verified).alias("verified_reviews"), F.sum("rank").alias("ranks"), F.sum(verified).alias("verified_ranks")
    )
    none = F.lit(0).cast("bigint")

    def mean(total: str, count: str):
        # A rank as a share of 100 keeps two exact places.
        return exact_percent(total, f"(100 * {count})").cast("decimal(3,2)")

    return catalog.select("id", "name").join(totals, "id", "left").select(
        "id", "name", F.coalesce("reviews", none).alias("reviews"), F.coalesce("verified_reviews", none).alias("verified_reviews"),
        mean("ranks", "reviews").alias("avg_rank"), mean("verified_ranks", "verified_reviews").alias("verified_avg_rank"),
    )


def product_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_ratings(*(read_input(spark, tables_dir, n) for n in ("catalog", "reviews", "shop_orders", "order_items")))
