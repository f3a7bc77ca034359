"""Session settings the jobs are designed for, and a builder that applies them.

The jobs run on any session; these settings are what makes them hold up on
large, skewed data:

* adaptive execution re-plans at run time: it broadcasts a join side only
  when its measured size is small, coalesces small shuffle partitions, and
  splits a partition skewed by a hot key (the scanner address, the wholesale
  account, the best-selling product) into several tasks;
* input splits of 256 MB and an advisory shuffle partition size of 256 MB
  keep tasks large enough to amortise scheduling on big clusters;
* UTC and ANSI mode make times and casts behave the same everywhere;
* streaming state lives in RocksDB, so the move-id deduplication state of the
  stock stream can grow beyond executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "flowmart", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, plus any ``overrides`` (dots written as underscores)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in overrides.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()
