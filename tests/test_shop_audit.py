"""The stock before each order and the comparison of table versions, against plain loops over all rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import same_rows, tables_dir
from flowmart.operators.ledger import stock_ledger
from flowmart.operators.lookahead import first_reaching
from flowmart.plans import shop_audit
from flowmart.sources.store import read_input, table_path


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_at_order_matches_a_loop_over_all_moves(spark, scale):
    t = {n: read_input(spark, tables_dir(scale), n) for n in ("catalog", "stock_moves", "shop_orders", "order_items")}
    times = {m.move_id: m.moved_at for m in t["stock_moves"].collect()}
    ledger = {}
    for m in stock_ledger(t["catalog"], t["stock_moves"]).collect():
        ledger.setdefault(m.product_id, []).append((times[m.move_id], m.move_id, m.stock_after))
    start = {c.id: c.stock_quantity for c in t["catalog"].collect()}
    dates = {}
    for o in t["shop_orders"].collect():
        dates.setdefault(o.id.lower(), set()).add(o.order_date)
    expected = []
    for line in t["order_items"].collect():
        if line.order_id.lower() not in dates:
            continue
        date = min((d for d in dates[line.order_id.lower()] if d), default=None)
        earlier = [m for m in ledger.get(line.product_id, []) if date and m[0] < date]
        stock = max(earlier, key=lambda m: m[:2])[2] if earlier else start.get(line.product_id)
        expected.append((line.order_id.lower(), date, line.product_id, line.quantity, stock if date else None))
    same_rows(shop_audit.stock_at_order(*t.values()).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backlog_matches_a_loop_over_all_moves(spark, scale):
    t = {n: read_input(spark, tables_dir(scale), n) for n in ("catalog", "stock_moves", "shop_orders", "order_items")}
    # Far larger quantities than the shop sells, so that many lines wait and some are never covered.
    t["order_items"] = t["order_items"].withColumn("quantity", (F.col("quantity") * (1 + F.col("product_id") % 90)).cast("int"))
    times = {m.move_id: m.moved_at for m in t["stock_moves"].collect()}
    ledger = [(times[m.move_id], m.move_id, m.stock_after, m.product_id) for m in stock_ledger(t["catalog"], t["stock_moves"]).collect()]
    expected = []
    for line in shop_audit.stock_at_order(*t.values()).collect():
        if None in (line.quantity, line.stock_before) or line.quantity <= line.stock_before:
            continue
        covering = [m for m in ledger if m[3] == line.product_id and m[0] >= line.order_date and m[2] is not None and m[2] >= line.quantity]
        at, move, stock = min(covering)[:3] if covering else (None, None, None)
        expected.append((*line, move, at, stock))
    assert expected
    same_rows(shop_audit.order_fulfilment_backlog(*t.values()).collect(), expected)


@pytest.fixture
def unmerged_partitions(spark):
    """Keep the partitions of small tables apart, as those of large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_first_reaching_looks_across_partitions(spark, unmerged_partitions):
    rng = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    # Most rows belong to product 1, which is therefore spread over all partitions.
    levels = [(1 if i % 5 else 2, start + dt.timedelta(minutes=rng.randrange(900)), i, rng.randrange(50) ** 2) for i in range(1500)]
    requests = [(rng.choice([1, 1, 2, 3]), start + dt.timedelta(minutes=rng.randrange(950)), rng.randrange(2600)) for _ in range(400)]
    expected = set()
    for product, at, needed in requests:
        later = [m[1:] for m in levels if m[0] == product and m[1] >= at and m[3] >= needed]
        if later:
            expected.add((product, at, needed, *min(later)))
    odd_levels, odd_requests = [(1, None, 5000, 9999), (None, start, 5001, 9999), (1, start, 5002, None)], [(1, None, 5), (None, start, 5), (1, start, None)]
    columns = "product_id bigint, at timestamp"
    offers = spark.createDataFrame(levels + odd_levels, f"{columns}, move_id bigint, level int")
    asked = spark.createDataFrame(requests * 2 + odd_requests, f"{columns}, needed int")
    found = first_reaching(offers, asked).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert first_reaching(offers.limit(0), asked).count() == 0 and first_reaching(offers, asked.limit(0)).count() == 0


def test_compared_versions_count_repeated_rows(spark, scratch):
    def versions(*catalogs):
        lines = [("A", 1, 2), ("A", 1, 2), ("a", 1, 3), ("b", 1, None)], [("a", 1, 3), ("A", 1, 4), ("c", 1, None), ("b", 1, None)]
        return [{"catalog": spark.createDataFrame(c, "id bigint, name string"),
                 "order_items": spark.createDataFrame(i, "order_id string, product_id bigint, quantity int"),
                 "reviews": spark.createDataFrame([], "id bigint")} for c, i in zip(catalogs, lines)]

    old, new = versions([(1, "x"), (2, None), (3, "z"), (None, "n")], [(1, "x"), (2, "y"), (4, "z"), (None, "n"), (None, "n")])
    found = {tuple(r) for r in shop_audit.compare_tables(old, new, f"{scratch}/a").collect()}
    # table, old rows, new rows, unchanged, changed, added, removed
    assert found == {("catalog", 4, 5, 2, 1, 2, 1), ("order_items", 4, 4, 2, 1, 1, 1), ("reviews", 0, 0, 0, 0, 0, 0)}
    back = {tuple(r) for r in shop_audit.compare_tables(new, old, f"{scratch}/b").collect()}
    assert back == {(n, b, a, same, changed, removed, added) for n, a, b, same, changed, added, removed in found}
    log = spark.read.parquet(table_path(f"{scratch}/a", "audit", "changes")).where("table_name = 'catalog'").collect()
    rows = {(r.change, *(r[c] and tuple(sorted(json.loads(r[c]).items())) for c in ("old_row", "new_row"))) for r in log}
    assert rows == {("changed", (("id", 2),), (("id", 2), ("name", "y"))), ("removed", (("id", 3), ("name", "z")), None),
                    ("added", None, (("id", 4), ("name", "z"))), ("added", None, (("name", "n"),))}


def test_changes_of_a_maintenance_run(spark, scratch):
    folder = tables_dir("odd")
    old = {n: read_input(spark, folder, n) for n in shop_audit.ROW_KEYS}
    inputs = {n: read_input(spark, folder, n) for n in ("signups", "order_batch", "order_batch_items")}
    new = shop_audit.run_maintenance(old, inputs, scratch, dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc))
    keys = {"order_items": lambda r: (r.order_id.lower(), r.product_id), "shop_orders": lambda r: r.id.lower()}
    for r in shop_audit.compare_tables(old, new, scratch).collect():
        key = keys.get(r.table_name, lambda row: row.id)
        a, b = (Counter((key(row), tuple(row[c] for c in sorted(row.asDict()))) for row in v[r.table_name].collect()) for v in (old, new))
        gone, come = Counter(), Counter()
        for (k, _), n in (a - b).items():
            gone[k] += n
        for (k, _), n in (b - a).items():
            come[k] += n
        changed = (gone & come).total()
        assert tuple(r)[1:] == (a.total(), b.total(), (a & b).total(), changed, come.total() - changed, gone.total() - changed)
        assert r.table_name == "reviews" or changed + r.added > 0
