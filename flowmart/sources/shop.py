"""Declarations of the five shop tables: namespaces, keys, rules and references.

Parquet tables accept these rules without enforcing them, so they are kept
here as data and checked by the jobs in :mod:`flowmart.operators.quality` and
:mod:`flowmart.operators.changes`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.sources.store import read_input

# Product categories a catalog row may have.
CATEGORIES: tuple[str, ...] = ("coffee", "mug", "t-shirt")

# 8-4-4-4-12 hexadecimal digits, either case; version and variant digits are not checked.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"
    ignore_case: bool = False


@dataclass(frozen=True)
class UniqueKey:
    label: str
    columns: tuple[str, ...]
    ignore_case: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """What a shop table declares: where it lives and the rules its rows must keep."""

    name: str
    namespace: str
    row_ref: Callable[[], Column]
    required: tuple[str, ...] = ()
    rules: dict[str, Callable[[], Column]] = field(default_factory=dict)
    unique_keys: tuple[UniqueKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_text_length: dict[str, int] = field(default_factory=dict)
    decimal_bounds: dict[str, tuple[int, int]] = field(default_factory=dict)
    uuid_columns: tuple[str, ...] = ()


def _id_ref() -> Column:
    return F.col("id").cast("string")


def _item_ref() -> Column:
    return F.concat(
        F.coalesce(F.col("order_id"), F.lit("")),
        F.lit("/"),
        F.coalesce(F.col("product_id").cast("string"), F.lit("")),
    )


CATALOG = TableSpec(
    name="catalog",
    namespace="products",
    row_ref=_id_ref,
    required=("id", "name", "description", "category", "price", "stock_quantity"),
    rules={
        "category_in_list": lambda: F.col("category").isin(list(CATEGORIES)),
        "price_positive": lambda: F.col("price") > 0,
        "stock_not_negative": lambda: F.col("stock_quantity") >= 0,
    },
    unique_keys=(UniqueKey("id", ("id",)),),
    max_text_length={"name": 100},
    decimal_bounds={"price": (10, 2)},
)

ACCOUNTS = TableSpec(
    name="accounts",
    namespace="customers",
    row_ref=_id_ref,
    required=("id", "name", "email", "passwd_hash"),
    unique_keys=(UniqueKey("id", ("id",)), UniqueKey("email", ("email",))),
)

REVIEWS = TableSpec(
    name="reviews",
    namespace="products",
    row_ref=_id_ref,
    required=("id", "product_id", "customer_id", "review", "rank"),
    rules={"rank_1_to_5": lambda: F.col("rank").between(1, 5)},
    unique_keys=(UniqueKey("id", ("id",)),),
    foreign_keys=(ForeignKey("product_id", "catalog"), ForeignKey("customer_id", "accounts")),
)

ORDERS = TableSpec(
    name="shop_orders",
    namespace="sales",
    row_ref=lambda: F.col("id"),
    required=("id",),
    unique_keys=(UniqueKey("id", ("id",), ignore_case=("id",)),),
    foreign_keys=(ForeignKey("customer_id", "accounts"),),
    decimal_bounds={"total_amount": (10, 2)},
    uuid_columns=("id",),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    namespace="sales",
    row_ref=_item_ref,
    required=("order_id", "product_id"),
    rules={"quantity_positive": lambda: F.col("quantity") > 0},
    unique_keys=(UniqueKey("order_id,product_id", ("order_id", "product_id"), ignore_case=("order_id",)),),
    foreign_keys=(
        ForeignKey("order_id", "shop_orders", ignore_case=True),
        ForeignKey("product_id", "catalog"),
    ),
    decimal_bounds={"price": (10, 2)},
    uuid_columns=("order_id",),
)

SHOP_SPECS: dict[str, TableSpec] = {
    spec.name: spec for spec in (CATALOG, ACCOUNTS, REVIEWS, ORDERS, ORDER_ITEMS)
}

# Stored name of each shop table inside its namespace.
STORED_NAMES: dict[str, str] = {
    "catalog": "catalog",
    "accounts": "accounts",
    "reviews": "reviews",
    "shop_orders": "orders",
    "order_items": "order_items",
}


def read_shop_tables(spark: SparkSession, tables_dir: str, names=tuple(SHOP_SPECS)) -> dict[str, DataFrame]:
    """Read the named shop input tables from ``tables_dir``."""
    return {name: read_input(spark, tables_dir, name) for name in names}
