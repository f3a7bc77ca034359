"""Approximate answers in bounded memory: heavy hitters, distinct counts and quantiles.

* Heavy hitters use Spark's frequent-items aggregate (``approx_top_k``), whose
  summaries have a fixed size and merge across partitions.
* Distinct counts use Spark's DataSketches HLL aggregate (``hll_sketch_agg``):
  a group with few distinct values keeps an exact list of hashed coupons and
  only switches to the fixed-size HLL array (2^14 four-bit registers, 8 KB,
  about 0.8% error) when it grows, so small groups are counted exactly and
  large ones in bounded memory.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
  which returns values that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def heavy_hitters(df: DataFrame, column: str, k: int = 20, tracked: int = 10_000, count_alias: str = "approx_flows") -> DataFrame:
    """The ``k`` most frequent values of ``column`` with estimated counts (NULL is a value).

    The summary keeps about ``tracked`` values whatever the data's size, so an
    estimate can be off by a few times the row count over ``tracked``.
    """
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"))
    return (
        top.select(F.inline("top"))
        .select(F.col("item").alias(column), F.col("count").alias(count_alias))
        .orderBy(F.desc(count_alias), F.asc_nulls_last(column))
    )


def approx_distinct_per_group(df: DataFrame, group: str, column: str, lg_k: int = 14) -> DataFrame:
    """Rows per ``group`` (exact) and estimated distinct non-NULL ``column`` values (HLL sketch)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("flows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("double").alias("approx_sources"),
    )


def approx_quantiles_per_group(
    df: DataFrame, group: str, column: str, quantiles=(0.5, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Rows per ``group`` and approximate quantiles of ``column`` (groups with a non-NULL value only).

    The rank error is at most n / ``accuracy`` for a group of n values.
    """
    summary = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count(column).alias("__values"),
        F.percentile_approx(column, list(quantiles), accuracy).alias("__q"),
    )
    return summary.where(F.col("__values") > 0).select(
        group,
        "flows",
        *[F.col("__q")[i].alias(name) for i, name in enumerate(("median_duration", "p95_duration")[: len(quantiles)])],
    )
