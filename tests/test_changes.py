"""Table changes: defaults, serial ids, conflict-skipping inserts, updates, deletes and the ledger."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from flowmart.operators import changes
from flowmart.operators.ledger import stock_ledger
from flowmart.operators.quality import ConstraintViolation
from flowmart.plans import shop_jobs

NOW = dt.datetime(2026, 3, 1, 12, 0, 0)

ACCOUNTS = "id long, name string, email string, passwd_hash string, created_at timestamp_ntz, deleted boolean"
CATALOG = "id long, name string, description string, category string, price decimal(10,2), stock_quantity int"


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, None)], "seq long, deleted boolean")
    out = changes.with_defaults(rows, changes.account_defaults(NOW)).first()
    assert out.deleted is None and out.created_at == NOW


def test_serial_ids_are_dense_unique_and_ordered(spark):
    seqs = random.Random(3).sample(range(1, 10**9), 5000)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(7)
    out = changes.assign_serial_ids(df, "seq", 41).collect()
    by_seq = sorted((r.seq, r.id) for r in out)
    assert [i for _, i in by_seq] == list(range(42, 42 + 5000))


def test_serial_ids_on_tables(spark):
    folder = tables_dir("odd")
    got = {r.seq: r.id for r in shop_jobs.assign_serial_ids_job(spark, folder).collect()}
    m = spark.read.parquet(f"{folder}/accounts.parquet").agg(F.max("id")).first()[0]
    assert [got[s] for s in sorted(got)] == list(range(m + 1, m + 1 + len(got)))


def test_signup_merge_skips_taken_emails_and_is_idempotent(spark):
    accounts = spark.createDataFrame([(1, "A", "a@x", "h", NOW, False), (7, "B", "b@x", "h", None, None)], ACCOUNTS)
    signups = spark.createDataFrame(
        [(1, "C", "c@x", "h"), (2, "A2", "a@x", "h"), (3, "C2", "c@x", "h"), (4, "D", "C@x", "h")],
        "seq long, name string, email string, passwd_hash string",
    )
    merged = shop_jobs.merge_signups(accounts, signups, NOW)
    got = sorted((r.id, r.email, r.name) for r in merged.collect())
    assert got == [(1, "a@x", "A"), (7, "b@x", "B"), (8, "c@x", "C"), (9, "C@x", "D")]
    again = shop_jobs.merge_signups(spark.createDataFrame(merged.collect(), ACCOUNTS), signups, NOW)
    assert again.count() == 4


def test_signup_merge_fails_on_missing_values(spark):
    accounts = spark.createDataFrame([], ACCOUNTS)
    signups = spark.createDataFrame([(1, None, "c@x", "h")], "seq long, name string, email string, passwd_hash string")
    with pytest.raises(ConstraintViolation):
        shop_jobs.merge_signups(accounts, signups, NOW)


def test_soft_delete_is_idempotent_and_keeps_null_flags(spark):
    accounts = spark.createDataFrame([(1, "A", "a", "h", None, None), (2, "B", "b", "h", None, None)], ACCOUNTS)
    once = changes.soft_delete(accounts, [1, 99])
    twice = changes.soft_delete(once, spark.createDataFrame([(1,), (1,)], "id long"))
    assert sorted((r.id, r.deleted) for r in twice.collect()) == [(1, True), (2, None)]


def catalog(spark, stocks):
    return spark.createDataFrame([(i, f"p{i}", "d", "mug", Decimal("1.00"), s) for i, s in stocks], CATALOG)


def test_restock_reads_old_values(spark):
    out = shop_jobs.restock(catalog(spark, [(1, 5), (2, 5), (3, None)]))
    assert sorted((r.id, r.stock_quantity) for r in out.collect()) == [(1, 155), (2, 5), (3, None)]


def test_adjust_stock_counts_replays_once_and_rejects_negative(spark):
    cat = catalog(spark, [(1, 10), (2, None), (3, 4)])
    moves = spark.createDataFrame(
        [(1, 1, -3), (1, 1, -3), (2, 2, 5), (3, 9, -100), (4, 3, 2)], "move_id long, product_id long, delta int"
    )
    out = changes.adjust_stock(cat, changes.net_moves(moves))
    assert sorted((r.id, r.stock_quantity) for r in out.collect()) == [(1, 7), (2, None), (3, 6)]
    bad = spark.createDataFrame([(5, 3, -5)], "move_id long, product_id long, delta int")
    with pytest.raises(ConstraintViolation):
        changes.adjust_stock(cat, changes.net_moves(bad))


def replay(start, moves):
    """Brute-force ledger over one product's moves, in order."""
    stock, out = start, []
    for delta in moves:
        if stock is None:
            out.append((True, None))
        elif stock + delta >= 0:
            stock += delta
            out.append((True, stock))
        else:
            out.append((False, stock))
    return out


@pytest.mark.parametrize("few_open", [0, 30, 50_000])
def test_ledger_matches_brute_force(spark, few_open):
    rng = random.Random(11)
    starts = {1: 5, 2: 0, 3: None, 4: 50, 5: -4, 6: -1000}
    rows, expected = [], {}
    move_id = 0
    for product, start in starts.items():
        deltas = [rng.randint(-9, 6) for _ in range(300 if product == 1 else 40)]
        base = dt.datetime(2026, 1, 1)
        ids = []
        for j, d in enumerate(deltas):
            move_id += 1
            ids.append(move_id)
            when = base + dt.timedelta(minutes=j // 2)  # pairs share a time: ties go by move id
            rows.append((move_id, product, d, when, "sale"))
            if j % 17 == 0:
                rows.append((move_id, product, d, when, "sale"))  # an exact replay
        for mid, (ok, after), d in zip(ids, replay(start, deltas), deltas):
            expected[mid] = (product, d, ok, after)
    rows.append((10**6, 77, -1, dt.datetime(2026, 1, 1), "sale"))  # unknown product: left out
    rng.shuffle(rows)
    moves = spark.createDataFrame(rows, "move_id long, product_id long, delta int, moved_at timestamp, reason string")
    got = {r.move_id: (r.product_id, r.delta, r.accepted, r.stock_after)
           for r in stock_ledger(catalog(spark, list(starts.items())), moves.repartition(5), few_open).collect()}
    assert got == expected


def test_purge_and_cascade(spark):
    accounts = spark.createDataFrame(
        [(1, "A", "a", "h", None, True), (2, "B", "b", "h", None, True), (3, "C", "c", "h", None, None)], ACCOUNTS
    )
    orders = spark.createDataFrame([("o1", 2)], "id string, customer_id long")
    reviews = spark.createDataFrame([(10, 5, 1), (11, 5, 1), (12, 6, 3)], "id long, product_id long, customer_id long")
    report, acc, rev = shop_jobs.purge_deleted_accounts(accounts, reviews, orders)
    assert [tuple(r) for r in report.collect()] == [(1, 2)]
    assert sorted(r.id for r in acc.collect()) == [2, 3] and sorted(r.id for r in rev.collect()) == [12]
    cat = catalog(spark, [(5, 1), (6, 1)])
    items = spark.createDataFrame([("o1", 6)], "order_id string, product_id long")
    report, cat2, rev2 = shop_jobs.delete_products_cascade(cat, reviews, items, spark.createDataFrame([(5,), (8,)], "id long"))
    assert [tuple(r) for r in report.collect()] == [(5, 2)] and sorted(r.id for r in cat2.collect()) == [6]
    with pytest.raises(ConstraintViolation):
        shop_jobs.delete_products_cascade(cat, reviews, items, spark.createDataFrame([(6,)], "id long"))


def test_table_setup_leaves_existing_tables(spark, scratch):
    first = spark.createDataFrame([(1, "A", "a", "h", None, None)], ACCOUNTS)
    assert [tuple(r) for r in shop_jobs.setup_shop_tables({"accounts": first}, scratch).collect()] == [("accounts", 1)]
    second = spark.createDataFrame([(1, "A", "a", "h", None, None)] * 3, ACCOUNTS)
    assert [tuple(r) for r in shop_jobs.setup_shop_tables({"accounts": second}, scratch).collect()] == [("accounts", 1)]
