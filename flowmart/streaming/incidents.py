"""Attack incidents from a stream of flows: each reported once, when no flow can join it any more.

Flows may arrive late. One that starts up to :data:`LATEST` seconds before the
newest flow of earlier deliveries still counts; a later one is set aside in a
table of its own. An incident therefore closes once its last flow lies further
back than that and its quiet time together. The flows of open incidents are kept
until then, so what a job remembers is bounded by a few hours of attacks.

Closed incidents, late flows, open incidents' flows and the deliveries seen are
published together for each batch. A batch that is repeated after a restart is
known by its number and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.operators.cleaning import clean_flows
from flowmart.plans.flow_patterns import QUIET_SECONDS, attack_incidents
from flowmart.sources.flows import RAW_FLOW_SCHEMA, null_missing_tokens
from flowmart.sources.releases import current_parts, publish, read_parts, store_part
from flowmart.sources.store import ensure_checkpoint_dir
from flowmart.streaming.jobs import AVAILABLE_NOW, _source

LATEST = 6 * 3600
CLOSED, OPEN, LATE, SEEN = "incidents.closed", "incidents.open_flows", "incidents.late_flows", "incidents.deliveries"
_ATTACK = "srcip string, dstip string, attack_cat string, sbytes int, label int, stime double"
_INCIDENT = "srcip string, started_at timestamp, last_flow_at timestamp, flows bigint, targets bigint, bytes_sent bigint, attack_types string"
_SCHEMAS = {CLOSED: _INCIDENT, OPEN: _ATTACK, LATE: _ATTACK, SEEN: "delivery bigint, newest double, batch bigint"}


def _stored(spark: SparkSession, target: str, parts: dict[str, list[str]], table: str) -> DataFrame:
    return read_parts(spark, target, parts[table]) if table in parts else spark.createDataFrame([], _SCHEMAS[table])


def add_flows(flows: DataFrame, delivery: Column, batch_id: int, target: str, latest: int = LATEST, gap: int = QUIET_SECONDS) -> None:
    """Take one batch of cleaned flows into the incidents at ``target``; ``delivery`` numbers them in order of arrival."""
    spark = flows.sparkSession
    ensure_checkpoint_dir(spark)
    parts = current_parts(spark, target)[1]
    seen = _stored(spark, target, parts, SEEN)
    if not seen.where(F.col("batch") == batch_id).isEmpty():
        return
    columns = spark.createDataFrame([], _ATTACK).columns
    attacks = flows.where((F.col("label") == 1) & F.col("stime").isNotNull())
    arrived = attacks.select(*columns, delivery.cast("bigint").alias("delivery")).checkpoint()
    newest = arrived.groupBy("delivery").agg(F.max("stime").alias("newest")).withColumn("batch", F.lit(batch_id).cast("bigint"))
    # One row for each delivery so far.
    seen_part = store_part(seen.unionByName(newest), target, SEEN)
    seen = read_parts(spark, target, [seen_part])
    earlier = Window.orderBy("delivery").rangeBetween(Window.unboundedPreceding, -1)
    limits = seen.select("delivery", "batch", (F.max("newest").over(earlier) - latest).alias("limit")).where(F.col("batch") == batch_id)
    judged = arrived.join(limits.drop("batch"), "delivery", "left").withColumn("late", F.coalesce(F.col("stime") < F.col("limit"), F.lit(False)))

    current = _stored(spark, target, parts, OPEN).unionByName(judged.where(~F.col("late")).select(*columns)).checkpoint()
    incidents = attack_incidents(current, gap).checkpoint()
    last = F.timestamp_seconds(F.lit(seen.agg(F.max("newest")).first()[0]) - (latest + gap))
    is_open = incidents.where(~F.coalesce(F.col("last_flow_at") < last, F.lit(False)))
    spans = is_open.select(F.col("srcip").alias("source"), "started_at", "last_flow_at")
    at = F.timestamp_seconds("stime")
    kept = current.join(spans, F.col("srcip").eqNullSafe(F.col("source")) & at.between(F.col("started_at"), F.col("last_flow_at")), "left_semi")
    publish(
        spark, target,
        added={
            CLOSED: store_part(incidents.where(F.col("last_flow_at") < last), target, CLOSED),
            LATE: store_part(judged.where("late").select(*columns), target, LATE),
        },
        replaced={OPEN: store_part(kept, target, OPEN), SEEN: seen_part},
    )


def stored_incidents(spark: SparkSession, target: str, gap: int = QUIET_SECONDS) -> DataFrame:
    """All incidents at ``target`` with ``closed``: false for those that later flows may still join."""
    parts = current_parts(spark, target)[1]
    closed = _stored(spark, target, parts, CLOSED).withColumn("closed", F.lit(True))
    return closed.unionByName(attack_incidents(_stored(spark, target, parts, OPEN), gap).withColumn("closed", F.lit(False)))


def stream_attack_incidents(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    delivery: Column | None = None,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Follow raw flow files arriving at ``source`` and return the incidents so far.

    ``delivery`` numbers the flows in order of arrival; by default each batch is a delivery.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        add_flows(batch, F.lit(batch_id) if delivery is None else delivery, batch_id, target)

    flows = clean_flows(null_missing_tokens(_source(spark, RAW_FLOW_SCHEMA, source, "parquet", files_per_batch)))
    query = (
        flows.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    query.awaitTermination()
    return stored_incidents(spark, target)
