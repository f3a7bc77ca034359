"""The stock ledger kept up to date from a stream of deliveries of stock moves.

A delivery may bring moves that happened before others already in the ledger.
These change what was decided after them, but only for their own products. So
beside the ledger the stock that each product had at the end of every day is
kept. A delivery starts from the stock before the first day on which it has a
move of a product, and decides that product's moves anew from there on. All
other products, and all earlier days, are neither decided nor written again.

Rows and balances that a delivery decides are added with its revision number;
of one move or one product's day, the newest revision counts. Both tables are
published together, so a delivery that is stopped halfway leaves the ledger as
it was. Repeated after a restart, a delivery finds its moves in the ledger and
adds none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.operators.ledger import stock_ledger
from flowmart.sources.releases import current_parts, publish, read_parts, store_part
from flowmart.sources.store import ensure_checkpoint_dir
from flowmart.streaming.jobs import AVAILABLE_NOW, _source

FEED_SCHEMA = "move_id bigint, product_id bigint, delta int, moved_at timestamp, delivery int"
LEDGER, BALANCES = "stock.ledger", "stock.balances"
_SCHEMAS = {
    LEDGER: (
        "move_id bigint, product_id bigint, delta int, moved_at timestamp, accepted boolean, stock_after int, "
        "accepted_on_arrival boolean, revision bigint"
    ),
    BALANCES: "product_id bigint, day date, stock int, revision bigint",
}
# Deliveries after which superseded revisions are dropped.
TIDY_AFTER = 64


def _rows(spark: SparkSession, target: str, parts: dict[str, list[str]], table: str) -> DataFrame:
    return read_parts(spark, target, parts[table]) if table in parts else spark.createDataFrame([], _SCHEMAS[table])


def _newest(rows: DataFrame, *key: str) -> DataFrame:
    """Of rows that share ``key``, the one with the largest revision."""
    rest = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "revision").alias("newest")).select(*key, "newest.*")


def stored_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The ledger at ``target`` as it stands: one row per move of a known product that has arrived."""
    parts = current_parts(spark, target)[1]
    return _newest(_rows(spark, target, parts, LEDGER), "move_id").drop("moved_at", "revision")


def add_delivery(catalog: DataFrame, moves: DataFrame, target: str) -> None:
    """Bring the ledger at ``target`` up to date with the ``moves`` of one delivery."""
    spark = moves.sparkSession
    ensure_checkpoint_dir(spark)
    columns = ["move_id", "product_id", "delta", "moved_at"]
    day = F.to_date("moved_at")
    opening = catalog.select(F.col("id").alias("product_id"), F.col("stock_quantity").alias("opening"))
    arrived = moves.select(*columns).dropDuplicates(["move_id"]).join(opening.select("product_id"), "product_id", "left_semi")
    touched = arrived.groupBy("product_id").agg(F.min(day).alias("since")).checkpoint()
    first_day = touched.agg(F.min("since")).first()[0]
    if first_day is None:
        return

    number, parts = current_parts(spark, target)
    ledger = _rows(spark, target, parts, LEDGER).where(F.col("moved_at") >= F.lit(first_day).cast("timestamp"))
    known = _newest(ledger.join(touched, "product_id").where(day >= F.col("since")).select(*ledger.columns), "move_id")
    new = arrived.join(known.select("move_id"), "move_id", "left_anti")
    unheard = F.lit(None).cast("boolean").alias("accepted_on_arrival")
    replayed = known.select(*columns, "accepted_on_arrival").unionByName(new.select(*columns, unheard)).checkpoint()

    balances = _rows(spark, target, parts, BALANCES)
    before = balances.join(touched, "product_id").where(F.col("day") < F.col("since")).select(*balances.columns)
    # By day, then by revision: the newest balance of the last day before.
    last = before.groupBy("product_id").agg(F.max_by(F.struct("stock"), F.struct("day", "revision")).alias("last"))
    start = opening.join(touched.select("product_id"), "product_id").join(last, "product_id", "left").select(
        F.col("product_id").alias("id"), F.coalesce("last.stock", "opening").alias("stock_quantity")
    )

    revision = F.lit(number + 1).cast("bigint")
    decided = stock_ledger(start, replayed.select(*columns)).select("move_id", "accepted", "stock_after")
    rows = replayed.join(decided, "move_id").select(
        *columns, "accepted", "stock_after", F.coalesce("accepted_on_arrival", "accepted").alias("accepted_on_arrival"),
        revision.alias("revision"),
    )
    ledger_part = store_part(rows, target, LEDGER)
    closing = F.max_by(F.struct("stock_after"), F.struct("moved_at", "move_id"))["stock_after"].alias("stock")
    days = read_parts(spark, target, [ledger_part]).groupBy("product_id", day.alias("day")).agg(closing)
    publish(spark, target, added={LEDGER: ledger_part, BALANCES: store_part(days.withColumn("revision", revision), target, BALANCES)})


def tidy(spark: SparkSession, target: str) -> None:
    """Rewrite ledger and balances without superseded revisions, as one part each."""
    parts = current_parts(spark, target)[1]
    ledger = _newest(_rows(spark, target, parts, LEDGER), "move_id").repartitionByRange("moved_at")
    balances = _newest(_rows(spark, target, parts, BALANCES), "product_id", "day")
    publish(spark, target, replaced={LEDGER: store_part(ledger, target, LEDGER), BALANCES: store_part(balances, target, BALANCES)})


def stream_stock_ledger(
    spark: SparkSession,
    catalog: DataFrame,
    feed_source: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply newly arriving deliveries, smaller numbers first, and return the ledger.

    ``catalog`` holds each product's stock before its first move. Returns one
    row per move of a known product: ``accepted`` and ``stock_after`` in the
    ledger as it stands, and ``accepted_on_arrival`` as of the move's own delivery.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        # A batch holds few deliveries, each of many moves.
        for row in batch.select("delivery").distinct().orderBy("delivery").toLocalIterator():
            add_delivery(catalog, batch.where(F.col("delivery").eqNullSafe(F.lit(row.delivery))), target)
        if len(current_parts(spark, target)[1].get(LEDGER, [])) > TIDY_AFTER:
            tidy(spark, target)

    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    query = (
        _source(spark, schema, feed_source, "parquet", files_per_batch)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    query.awaitTermination()
    return stored_ledger(spark, target)
