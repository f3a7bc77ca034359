"""Shop reports give the same rows however the data is partitioned, with a customer and a product holding a third."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from flowmart.plans import shop_reports as reports

T0 = dt.datetime(2026, 1, 1)


def shop(spark, partitions):
    accounts = spark.createDataFrame(
        [(i, f"name{i % 7}", f"u{i}@example.com", "h", None, i % 5 == 0) for i in range(1, 61)],
        "id long, name string, email string, passwd_hash string, created_at timestamp_ntz, deleted boolean",
    )
    catalog = spark.createDataFrame(
        [(p, f"product{p}", "d", ["coffee", "mug", "t-shirt"][p % 3], Decimal(f"{p}.50"), 100) for p in range(1, 21)],
        "id long, name string, description string, category string, price decimal(10,2), stock_quantity int",
    )
    orders, items = [], []
    for n in range(900):
        customer = 1 if n % 3 == 0 else 2 + n % 59  # customer 1 holds a third of the orders
        oid = f"{n:08d}-0000-4000-8000-000000000000"
        orders.append((oid, customer, T0 + dt.timedelta(hours=n), Decimal(n % 97)))
        for j in range(2):
            product = 1 if (n + j) % 3 == 0 else 2 + (n + j) % 19  # product 1 holds a third of the lines
            items.append((oid.upper() if n % 10 == 0 else oid, product, 1 + j, Decimal(f"{product}.50")))
    o = spark.createDataFrame(orders, "id string, customer_id long, order_date timestamp, total_amount decimal(10,2)")
    i = spark.createDataFrame(items, "order_id string, product_id long, quantity int, price decimal(10,2)")
    return accounts.repartition(partitions), o.repartition(partitions), i.repartition(partitions), catalog


def test_shop_reports_do_not_depend_on_partitioning(spark):
    one, many = shop(spark, 1), shop(spark, 11)
    for name, build in [
        ("top_customers", lambda a, o, i, c: reports.top_customers(a, o)),
        ("customer_summary", lambda a, o, i, c: reports.customer_summary(a, o)),
        ("sales_by_category", lambda a, o, i, c: reports.sales_by_category(o, i, c)),
        ("product_popularity", lambda a, o, i, c: reports.product_popularity(c, i)),
        ("reconciliation", lambda a, o, i, c: reports.order_total_reconciliation(o, i).orderBy("order_id")),
    ]:
        assert [tuple(r) for r in build(*one).collect()] == [tuple(r) for r in build(*many).collect()], name
    top = reports.top_customers(*one[:2]).first()
    assert top.id == 1 and top.total_orders == 300
