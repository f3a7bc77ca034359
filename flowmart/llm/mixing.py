"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed pseudo-random position from its id and text. Words are
summed per source and position bucket; the bucket in which a source's budget
runs out is the only one refined, by the next bits of the position. What
remains is one threshold per source, so taking documents is a filter. A larger
budget gives a higher threshold: smaller mixes are contained in larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.storage import stored_once
from flowmart.sources.store import read_input

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# Bits of the position that the first and the second histogram use.
COARSE_BITS, FINE_BITS = 12, 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def position(doc_id: Column, text: Column) -> Column:
    """A document's place in its source's fixed random order, as COARSE_BITS + FINE_BITS bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("string"), text, F.lit("mixing")), 64 - COARSE_BITS - FINE_BITS)


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source gives: all sources' words shared by weight, at most ``max_repeats`` times its own.

    The excess of sources at that limit goes to the others by weight. With
    sources in order of limit per weight, those before some place are at their
    limit and the rest share one level; that level is the largest of the levels
    left over at each place. ``sizes`` and the result have one row per source.
    """
    rows = sizes.join(weights.withColumnRenamed("source", "weighted"), F.col("source").eqNullSafe(F.col("weighted")), "left")
    rows = rows.select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    rows = rows.withColumn("cap", cap).withColumn("ratio", F.try_divide("cap", "weight"))
    order = Window.orderBy(F.col("ratio").asc_nulls_last(), F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("level", F.try_divide(F.sum("source_size").over(everything) - spent, left))
    rows = rows.withColumn("level", F.coalesce(F.max("level").over(everything), F.lit(0.0)))
    target = F.least("cap", F.greatest(F.col("level") * F.col("weight"), F.lit(0.0)))
    return rows.select("source", "source_size", target.alias("target"))


def _boundary(rows: DataFrame, bucket: Column, budget: str) -> DataFrame:
    """Per source the bucket in which ``budget`` runs out, and the words before it."""
    sums = rows.groupBy("source", budget, bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    sums = sums.withColumn("before", upto - F.col("words"))
    return sums.where((F.col("before") <= F.col(budget)) & (F.col(budget) < F.col("before") + F.col("words")))


def mix_plan(measured: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole ``rounds`` over all its documents, and
    ``threshold``, below which documents are taken once more.

    ``measured`` has ``source``, ``size`` and ``position`` of each document.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    targets = targets.withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))
    targets = stored_once(targets, "mixing-targets")

    def joined(rows: DataFrame, other: DataFrame, *more: Column) -> DataFrame:
        other = other.withColumnRenamed("source", "of")
        same = F.col("source").eqNullSafe(F.col("of"))
        for condition in more:
            same = same & condition
        return rows.join(other, same).drop("of")

    coarse = F.shiftright("position", FINE_BITS)
    first = _boundary(joined(measured, targets.select("source", "rest")), coarse, "rest").select(
        "source", F.col("bucket").alias("edge"), (F.col("rest") - F.col("before")).alias("left")
    )
    first = stored_once(first, "mixing-edges")
    inside = joined(measured, first, coarse == F.col("edge"))
    second = _boundary(inside, F.col("position"), "left")
    # The last position is taken too when that ends nearer to the target.
    nearer = (F.col("before") + F.col("words") - F.col("left") < F.col("left") - F.col("before")).cast("bigint")
    second = second.select(F.col("source").alias("of"), (F.col("bucket") + nearer).alias("threshold"))
    plan = targets.join(second, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "rounds",
        F.when(F.col("rest") > 0, F.coalesce("threshold", F.lit(0))).otherwise(0).alias("threshold"),
    )
    # Stored, so that its size is known: with few sources the documents then need no shuffle to meet it.
    return stored_once(plan, "mixing-plan")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (with ``source`` and ``position``) with their source's plan and ``copies``, how often each is taken."""
    plan = plan.withColumnRenamed("source", "of")
    copies = F.col("rounds") + (F.col("position") < F.col("threshold")).cast("int")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("copies", copies)


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, over the distinct ``source`` values by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source").distinct().select("source", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``position`` of every document, stored for the later passes."""
    return stored_once(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), position(F.col("doc_id"), F.col("text")).alias("position")),
        "mixing-sizes",
    )


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: ``docs`` with each document as often as its source's budget takes it, columns unchanged.

    ``weights`` has ``source`` and ``weight``; by default sources weigh 1, 2, 3,
    repeating. NULL is a source of its own, a source without a weight gives
    nothing, and a NULL or empty text has no words and goes with its position.
    Rows that repeat both id and text share a position and are taken together.
    """
    measured = measure(docs)
    plan = mix_plan(measured, cyclic_weights(measured) if weights is None else weights, max_repeats)
    keyed = docs.select(F.struct("*").alias("doc"), "source", position(F.col("doc_id"), F.col("text")).alias("position"))
    taken = with_copies(keyed, plan).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size and how many of its words the mix takes, with its source's size and target."""
    measured = measure(read_input(spark, tables_dir, "documents"))
    plan = mix_plan(measured, cyclic_weights(measured))
    return with_copies(measured, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
