"""Connected components of a distributed graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmart.llm.storage import stored_once

# The edges of one node are dealt into this many shares, so that a root linked with a whole component is spread over many tasks.
SHARES = 64


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges with the smallest neighbour of their first node.

    Each share of a node's edges has a minimum of its own. Only these, at most
    ``SHARES`` rows a node, meet in one task; the edges stay in their shares.
    """
    edges = edges.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)).cast("int"))
    least = edges.groupBy("a", "share").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.min("least").over(Window.partitionBy("a")))
    return edges.join(least, ["a", "share"]).drop("share")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    found = _with_least(edges)
    return found.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the smallest node of its component, for every node with a link to another.

    ``edges`` has two integer columns. Rounds go on until one
    changes nothing; their number grows with the logarithm of the graph's size. Only a count
    and a checksum reach the driver. Edges with NULL and loops are ignored.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = stored_once(edges.where("a > b").distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        edges = stored_once(_small_star(_large_star(edges).distinct()).where("a > b").distinct(), "links")
