"""Streams survive restarts: results after several runs equal the batch answers, with nothing lost or doubled."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import same_rows, tables_dir
from flowmart.plans import flow_jobs, stream_jobs
from flowmart.streaming.jobs import (
    hourly_attack_windows,
    ingest_flow_stream,
    stream_hourly_attack_windows,
    stream_stock_levels,
)
from flowmart.streaming.ledger import  stream_stock_ledger


def split_into_arrivals(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files that arrive one after another (a test fixture)."""
    pieces = df.randomSplit([1.0] * parts, seed=5)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i}"))
    return [os.path.join(folder, f"arrival-{i}") for i in range(parts)]


def test_flow_ingest_stream_restarts_without_loss_or_repeats(spark, scratch):
    raw = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "flows.parquet"))
    staged = split_into_arrivals(spark, raw, os.path.join(scratch, "staged"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    target, ckpt = os.path.join(scratch, "cleaned"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(inbox, f"{i}-{name}"))
        ingest_flow_stream(spark, inbox, target, ckpt)  # a restart per arrival
    ingest_flow_stream(spark, inbox, target, ckpt)  # nothing new: nothing added
    expected = flow_jobs.cleaned_flows(spark, tables_dir("sf0.01")).collect()
    same_rows(spark.read.parquet(target).collect(), expected)


def test_flow_ingest_stream_stops_before_a_bad_batch(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    good = flow_jobs.raw_flows(spark, tables_dir("sf0.001"))
    good.coalesce(1).write.parquet(os.path.join(inbox, "a"))
    target, ckpt = os.path.join(scratch, "cleaned"), os.path.join(scratch, "ckpt")
    ingest_flow_stream(spark, os.path.join(inbox, "a"), target, ckpt)
    bad = good.limit(3).withColumn("sbytes", F.lit("twelve"))
    bad.coalesce(1).write.mode("append").parquet(os.path.join(inbox, "a"))
    with pytest.raises(Exception):
        ingest_flow_stream(spark, os.path.join(inbox, "a"), target, ckpt)
    assert spark.read.parquet(target).count() == good.count()


def test_hourly_windows_count_late_rows(spark, scratch):
    cleaned = flow_jobs.cleaned_flows(spark, tables_dir("sf0.01"))
    staged = split_into_arrivals(spark, cleaned, os.path.join(scratch, "staged"), 2)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    target, ckpt = os.path.join(scratch, "windows"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(inbox, f"{i}-{name}"))
        stream_hourly_attack_windows(spark, inbox, target, ckpt)
    same_rows(spark.read.parquet(target).collect(), hourly_attack_windows(cleaned).collect())
    total = cleaned.where(F.col("stime").isNotNull()).count()
    assert spark.read.parquet(target).agg(F.sum("flows")).first()[0] == total


def test_stock_stream_applies_each_move_once(spark, scratch):
    folder = tables_dir("odd")
    catalog = spark.read.parquet(os.path.join(folder, "catalog.parquet"))
    moves = spark.read.parquet(os.path.join(folder, "stock_moves.parquet"))
    inbox = os.path.join(scratch, "moves")
    target, ckpt = os.path.join(scratch, "stock"), os.path.join(scratch, "ckpt")
    moves.coalesce(1).write.parquet(os.path.join(inbox, "first"))
    stream_stock_levels(spark, catalog, inbox + "/first", target, ckpt)
    moves.limit(50).coalesce(1).write.mode("append").parquet(os.path.join(inbox, "first"))  # replays arrive later
    stream_stock_levels(spark, catalog, inbox + "/first", target, ckpt)
    net = moves.dropDuplicates(["move_id"]).groupBy("product_id").agg(F.sum("delta").alias("net"))
    expected = catalog.join(net, catalog.id == net.product_id, "left").select(
        "id", (F.col("stock_quantity") + F.coalesce("net", F.lit(0))).cast("int"))
    same_rows(spark.read.parquet(target).collect(), expected.collect())


def test_flow_ingest_stream_reads_latin1_csv_files(spark, scratch):
    inbox = os.path.join(scratch, "csv")
    os.makedirs(inbox)
    # Made-up flow lines for the test.
    fields = ["10.0.0.1", "80", "10.0.0.2", "53", "udp", "CON", "0.25", "120", "NA", "1"] + ["0"] * 18 + [
        "1700002799", "1700002800"] + ["0"] * 17 + ["Caf\xe9", "1"]
    line = ",".join(fields) + "\n"
    with open(os.path.join(inbox, "part-1.csv"), "wb") as handle:
        handle.write((line * 3).encode("latin-1"))
    target, ckpt = os.path.join(scratch, "cleaned"), os.path.join(scratch, "ckpt")
    ingest_flow_stream(spark, inbox, target, ckpt, fmt="csv")
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 3
    assert rows[0].sbytes == 120 and rows[0].dbytes is None and rows[0].attack_cat == "Caf\xe9"
    assert rows[0].stime == 1700002799.0 and rows[0].dur == 0.25


def test_stream_jobs_read_folders_of_files_once(spark, scratch):
    folder = f"{scratch}/tables"
    for name in ("flows", "stock_moves", "catalog"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for name in ("flow_stream_ingest", "hourly_attack_windows_stream", "stock_stream_apply"):
        job = getattr(stream_jobs, f"{name}_job")
        expected = sorted(map(str, job(spark, tables_dir("sf0.001")).collect()))
        for _ in range(2):  # a second run finds nothing new
            assert sorted(map(str, job(spark, folder, f"{scratch}/{name}").collect())) == expected


def test_stock_ledger_stream_matches_the_ledger_after_each_delivery(spark, scratch):
    folder = tables_dir("odd")
    catalog = spark.read.parquet(os.path.join(folder, "catalog.parquet"))
    feed = spark.read.parquet(os.path.join(folder, "stock_feed.parquet"))
    last = feed.agg(F.max("delivery")).first()[0]
    inbox, target, ckpt = (os.path.join(scratch, n) for n in ("feed", "ledger", "ckpt"))
    feed.where(F.col("delivery") < last).coalesce(1).write.parquet(inbox)
    stream_stock_ledger(spark, catalog, inbox, target, ckpt)
    feed.where(F.col("delivery") == last).coalesce(1).write.mode("append").parquet(inbox)
    stream_stock_ledger(spark, catalog, inbox, target, ckpt)  # a restart brings the last delivery
    got = stream_stock_ledger(spark, catalog, inbox, target, ckpt).collect()  # nothing new

    starts = {r.id: r.stock_quantity for r in catalog.collect()}
    moves = {r.move_id: r for r in feed.collect() if r.product_id in starts}

    def ledger(delivery):
        stock, out = dict(starts), {}
        for m in sorted((m for m in moves.values() if m.delivery <= delivery), key=lambda m: (m.moved_at, m.move_id)):
            before = stock[m.product_id]
            ok = before is None or before + m.delta >= 0
            if ok and before is not None:
                stock[m.product_id] = before + m.delta
            out[m.move_id] = (ok, stock[m.product_id])
        return out

    after = {d: ledger(d) for d in range(1, last + 1)}
    expected = [(i, m.product_id, m.delta, *after[last][i], after[m.delivery][i][0]) for i, m in moves.items()]
    same_rows(got, expected)
