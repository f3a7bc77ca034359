"""Storage helpers: create once, append without rewriting."""

from __future__ import annotations

import os

from flowmart.sources.store import append_rows, create_if_absent, new_run_dir, storage_root, table_path


def parquet_files(path):
    return {f for f in os.listdir(path) if f.endswith(".parquet")}


def test_create_and_append(spark, scratch):
    path = table_path(scratch, "products", "catalog")
    first = spark.createDataFrame([(1, 5), (2, 7)], "id long, stock int")
    create_if_absent(first, path)
    create_if_absent(spark.createDataFrame([(9, 9)], first.schema), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, 5), (2, 7)]

    before = parquet_files(path)
    append_rows(spark.createDataFrame([(3, 1)], first.schema), path)
    assert before < parquet_files(path)


def test_run_folders_are_new_and_under_the_session_folder(spark):
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(storage_root(spark))
