"""Structured Streaming jobs: continuous flow ingest, hourly attack windows and live stock levels.

All three keep their progress in a checkpoint folder, so a stopped job
restarts where it left off:

* Flow ingest appends cleaned batches with Spark's file sink, whose commit log
  makes each batch visible exactly once. A batch holding a value that does not
  convert fails inside the cleaning projection, so the query stops before
  that batch is committed; earlier batches stay.
* Hourly windows keep one running count per UTC hour in the state store. No
  watermark is set, because a late flow must still count in its hour; the
  state holds one small row per hour of data (24 a day), so it stays small.
  Each batch rewrites the whole window table from the complete result.
* Stock levels drop replayed moves with streaming deduplication on
  ``move_id`` (the state remembers every move id, so a replay after a restart
  is still dropped) and keep a running net change per product; each batch
  rewrites the current stock table from the catalog and the complete result.

``trigger`` defaults to "process what is there now, then stop"; pass
``{"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmart.operators.cleaning import TYPED_FLOW_COLUMNS, clean_flows
from flowmart.sources.flows import CSV_OPTIONS, RAW_FLOW_SCHEMA, null_missing_tokens

AVAILABLE_NOW = {"availableNow": True}

_SPARK_TYPES = {"float": T.FloatType(), "int": T.IntegerType(), "double": T.DoubleType()}

CLEANED_FLOW_SCHEMA = T.StructType(
    [
        T.StructField(f.name, _SPARK_TYPES[TYPED_FLOW_COLUMNS[f.name]] if f.name in TYPED_FLOW_COLUMNS else T.StringType())
        for f in RAW_FLOW_SCHEMA.fields
    ]
)


def _source(spark: SparkSession, schema: T.StructType, path: str, fmt: str, files_per_batch: int | None):
    """A file stream over ``path``: a folder of files, or a single file."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name one file as well as a folder of files; a plain path must be a folder.
    path = path.rstrip("/")
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def ingest_flow_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Clean newly arriving raw flow files and append them to the cleaned table at ``target``."""
    raw = null_missing_tokens(_source(spark, RAW_FLOW_SCHEMA, source, fmt, files_per_batch))
    query = (
        clean_flows(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    query.awaitTermination()


def hourly_attack_windows(flows: DataFrame) -> DataFrame:
    """Flows and attacks per one-hour event-time window of ``stime`` (UTC hours); NULL times skipped."""
    return (
        flows.where(F.col("stime").isNotNull())
        .groupBy(F.window(F.timestamp_seconds(F.col("stime")), "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col("label") == 1).alias("attacks"))
    )


def _overwrite(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def stream_hourly_attack_windows(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
    raw: bool = False,
) -> None:
    """Keep the hourly window table at ``target`` up to date from a stream of flow files, cleaned or ``raw``."""
    flows = _source(spark, RAW_FLOW_SCHEMA if raw else CLEANED_FLOW_SCHEMA, source, "parquet", files_per_batch)
    if raw:
        flows = clean_flows(null_missing_tokens(flows))
    query = (
        hourly_attack_windows(flows)
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite(target))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    query.awaitTermination()


def current_stock(catalog: DataFrame, net: DataFrame) -> DataFrame:
    """Catalog stock plus each product's net moves (``product_id``, ``net``); unknown products ignored."""
    joined = catalog.select("id", "stock_quantity").join(net, catalog["id"] == net["product_id"], "left")
    return joined.select(
        "id", (F.col("stock_quantity") + F.coalesce(F.col("net"), F.lit(0))).cast("int").alias("stock_quantity")
    )


def stream_stock_levels(
    spark: SparkSession,
    catalog: DataFrame,
    moves_source: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Keep the stock table at ``target`` current from a stream of stock moves, each move counted once."""
    schema = T.StructType(
        [
            T.StructField("move_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("delta", T.IntegerType()),
            T.StructField("moved_at", T.TimestampType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    moves = _source(spark, schema, moves_source, "parquet", files_per_batch)
    net = moves.dropDuplicates(["move_id"]).groupBy("product_id").agg(F.sum("delta").alias("net"))

    def write(batch: DataFrame, batch_id: int) -> None:
        current_stock(catalog, batch).write.mode("overwrite").parquet(target)

    query = (
        net.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    query.awaitTermination()
