"""Shared fixtures: one local Spark session, the test-table folders, and a DuckDB runner."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("flowmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowmart-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new empty folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="flowmart-test-")


def duck(sql: str, folder: str) -> list[tuple]:
    """Run DuckDB SQL with every test table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(folder):
        name, ending = os.path.splitext(file)
        if ending == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "nan"
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in tuple(r)) for r in rows]


def same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert two row lists are equal as multisets (or as lists with ``ordered``)."""
    a, e = normalized(actual), normalized(expected)
    if not ordered:
        a, e = sorted(a, key=repr), sorted(e, key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
