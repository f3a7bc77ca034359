"""Where jobs read their inputs and keep the tables they write.

Inputs are Parquet tables named ``<dir>/<name>.parquet``. Written tables are
Parquet directories under a root folder that the caller names; when a caller
names none, a fresh run folder is made under the session's shared checkpoint
folder (``spark.checkpoint.dir``), or in local mode under the warehouse when that
is unset.
A written table is read back from storage, which cuts the lineage and makes
generated values (ids, timestamps) stable for every later read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _session_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one under the warehouse if unset in local mode.

    On a cluster it must be set: the warehouse may lie on the driver's own disk.
    """
    current = _session_checkpoint_dir(spark)
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    try:
        context = spark.sparkContext
    except Exception:
        return current or fallback
    if not context.getCheckpointDir():
        if not current and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(current or fallback)
    return context.getCheckpointDir() or current or fallback


def storage_root(spark: SparkSession) -> str:
    """The shared folder this session keeps job output in."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, empty folder for one run of a job (never reused, never cleared)."""
    return f"{storage_root(spark)}/flowmart-runs/{label}-{uuid.uuid4().hex}"


def table_path(root: str, namespace: str, table: str) -> str:
    """Location of table ``namespace.table`` under ``root``."""
    return f"{root.rstrip('/')}/{namespace}/{table}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.parquet(path)


def append_rows(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the table at ``path`` as new files; existing files are not rewritten."""
    rows.write.mode("append").parquet(path)


def create_if_absent(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path`` unless a table is already there (then nothing is written)."""
    df.write.mode("ignore").parquet(path)
