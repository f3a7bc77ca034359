"""Placing orders: one by one against a brute-force replay, all-or-nothing batches, generated ids."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from flowmart.operators.quality import ConstraintViolation
from flowmart.plans import shop_jobs

NOW = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def brute_force_each(orders, catalog, accounts, batch, lines):
    """Sequential replay of one-by-one placement over plain Python rows (orders with given ids only)."""
    stored = {o.id.lower() for o in orders}
    stock = {c.id: c.stock_quantity for c in catalog}
    customers = {a.id for a in accounts}
    by_order = {}
    for line in lines:
        by_order.setdefault(line.order_id.lower(), []).append(line)
    taken, result = set(), {}
    steps = sorted(batch, key=lambda b: b.id.lower())
    for b in steps:
        key = b.id.lower()
        mine = by_order.get(key, [])
        products = [ln.product_id for ln in mine]
        if key in stored or key in taken:
            ok = False
        elif b.customer_id is not None and b.customer_id not in customers:
            ok = False
        elif any(p not in stock for p in products) or any(ln.quantity is not None and ln.quantity <= 0 for ln in mine):
            ok = False
        elif len(set(products)) != len(products):
            ok = False
        else:
            need = {}
            for ln in mine:
                if ln.quantity is not None:
                    need[ln.product_id] = need.get(ln.product_id, 0) + ln.quantity
            ok = all(stock[p] is None or stock[p] - q >= 0 for p, q in need.items())
            if ok:
                for p, q in need.items():
                    if stock[p] is not None:
                        stock[p] -= q
                taken.add(key)
        result.setdefault(key, []).append(ok)
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_place_each_matches_brute_force(spark, scale, scratch):
    folder = tables_dir(scale)
    t = {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet"))
         for n in ("shop_orders", "order_items", "catalog", "accounts", "order_batch", "order_batch_items")}
    batch = t["order_batch"].where(F.col("id").isNotNull())
    out = shop_jobs.place_orders_each(t, batch, t["order_batch_items"], NOW, scratch).collect()
    expected = brute_force_each(t["shop_orders"].collect(), t["catalog"].collect(), t["accounts"].collect(),
                                batch.collect(), t["order_batch_items"].collect())
    got = {}
    for r in out:
        got.setdefault(r.order_id.lower(), []).append(r.accepted)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
    assert all((r.reason is None) == r.accepted for r in out)


def test_place_each_generates_ids_for_missing_ones(spark, scratch):
    folder = tables_dir("sf0.1")
    t = {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet"))
         for n in ("shop_orders", "order_items", "catalog", "accounts", "order_batch", "order_batch_items")}
    out = shop_jobs.place_orders_each(t, t["order_batch"], t["order_batch_items"], NOW, scratch).collect()
    assert len(out) == t["order_batch"].count()
    generated = [r.order_id for r in out if r.order_id and UUID4.match(r.order_id)]
    assert len(generated) >= t["order_batch"].where(F.col("id").isNull()).count()


PLACED = "id string, customer_id long, total_amount double"
PLACED_LINES = "order_id string, product_id long, quantity int, price double, line_no long"


def small_shop(spark):
    catalog = spark.createDataFrame([(1, "mug", "d", "mug", 9.99, 5), (2, "tee", "d", "t-shirt", 19.99, 1)],
                                    "id long, name string, description string, category string, price double, stock_quantity int")
    accounts = spark.createDataFrame([(1, "A"), (2, "B")], "id long, name string")
    orders = spark.createDataFrame([("aaaaaaaa-0000-4000-8000-000000000001", 1, NOW, 1.0)],
                                   "id string, customer_id long, order_date timestamp, total_amount double")
    items = spark.createDataFrame([("aaaaaaaa-0000-4000-8000-000000000001", 1, 1, 9.99)],
                                  "order_id string, product_id long, quantity int, price double")
    return {"catalog": catalog, "accounts": accounts, "shop_orders": orders, "order_items": items}


def test_place_batch_all_or_nothing(spark, scratch):
    t = small_shop(spark)
    batch = spark.createDataFrame([("BBBBBBBB-0000-4000-8000-000000000002", 2, 29.97), (None, 1, 0.0)],
                                  "id string, customer_id long, total_amount double")
    lines = spark.createDataFrame([("bbbbbbbb-0000-4000-8000-000000000002", 1, 3, 9.99, 1)],
                                  "order_id string, product_id long, quantity int, price double, line_no long")
    inserted = shop_jobs.place_order_batch(t, batch, lines, NOW, scratch)
    rows = inserted.collect()
    assert len(rows) == 2 and sum(1 for r in rows if UUID4.match(r.order_id)) == 1
    assert [r.order_id for r in inserted.collect()] == [r.order_id for r in rows]  # stored ids are stable
    stock = shop_jobs.stored_shop_tables(spark, scratch)["catalog"].where("id = 1").first().stock_quantity
    assert stock == 2
    too_much = lines.withColumn("quantity", F.lit(9))
    with pytest.raises(ConstraintViolation):
        shop_jobs.place_order_batch(t, batch, too_much, NOW, os.path.join(scratch, "second"))
    assert not os.path.exists(os.path.join(scratch, "second"))


def parquet_files(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def one_order(spark):
    batch = spark.createDataFrame([("bbbbbbbb-0000-4000-8000-000000000002", 2, 9.99)],
                                  "id string, customer_id long, total_amount double")
    lines = spark.createDataFrame([("bbbbbbbb-0000-4000-8000-000000000002", 1, 1, 9.99, 1)],
                                  "order_id string, product_id long, quantity int, price double, line_no long")
    return batch, lines


def test_placement_appends_without_rewriting_stored_orders(spark, scratch):
    stored = shop_jobs.open_shop_tables(small_shop(spark), scratch)
    orders_dir = os.path.join(scratch, "sales", "orders")
    before = {f: os.stat(f).st_mtime_ns for f in parquet_files(orders_dir)}
    shop_jobs.place_orders_each(stored, *one_order(spark), NOW, scratch).collect()
    after = {f: os.stat(f).st_mtime_ns for f in parquet_files(orders_dir)}
    assert before.items() < after.items()
    assert shop_jobs.stored_shop_tables(spark, scratch)["shop_orders"].count() == 2


def test_a_stopped_placement_changes_nothing(spark, scratch, monkeypatch):
    """Stop the job before and halfway through every write: readers keep the old tables, and a rerun places the order once."""
    stored = shop_jobs.open_shop_tables(small_shop(spark), scratch)
    writer = type(stored["catalog"].write)
    write = writer.parquet

    def contents():
        return {n: sorted(map(tuple, t.collect())) for n, t in shop_jobs.stored_shop_tables(spark, scratch).items()}

    old, done, stops = contents(), False, 0
    while not done:
        writes = 0

        def stopping(self, path, *args, **kwargs):
            nonlocal writes
            writes += 1
            if writes > stops:
                # What a lost job leaves: a folder with unfinished files.
                os.makedirs(os.path.join(path, "_temporary", "0"), exist_ok=True)
                raise KeyboardInterrupt
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(writer, "parquet", stopping)
        try:
            shop_jobs.place_order_batch(stored, *one_order(spark), NOW, scratch)
            done = True
        except KeyboardInterrupt:
            monkeypatch.setattr(writer, "parquet", write)
            assert contents() == old
            stops += 1
    assert stops >= 4  # orders, lines, catalog and the release
    new = contents()
    assert len(new["shop_orders"]) == len(new["order_items"]) == 2 and new["accounts"] == old["accounts"]
    assert [r[-1] for r in new["catalog"]] == [4, 1]
