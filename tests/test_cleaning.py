"""Ingest and cleaning of flow records: token mapping, typing, failures, audits and CSV input."""

from __future__ import annotations

import os
import re

import pytest

from conftest import tables_dir
from flowmart.operators.cleaning import clean_flows, duplicate_audit, fill_null, flow_quality_audit, retype
from flowmart.plans import flow_jobs
from flowmart.sources.flows import (
    FLOW_COLUMNS,
    RAW_FLOW_SCHEMA,
    infer_column_types,
    null_missing_tokens,
    read_raw_flows,
)


def raw_rows(spark, rows):
    """Raw flow rows from dicts of the fields given; every other field is NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in FLOW_COLUMNS) for r in rows], RAW_FLOW_SCHEMA)


def test_token_mapping_is_exact_and_idempotent(spark):
    df = raw_rows(spark, [{"srcip": v} for v in ["NA", " NA", "", " ", "-", "null", "Null", "n/a", "<NA>", "x"]])
    once = null_missing_tokens(df)
    got = [r.srcip for r in once.collect()]
    assert got == [None, " NA", None, " ", "-", None, "Null", None, None, "x"]
    assert [r.srcip for r in null_missing_tokens(once).collect()] == got


def test_cleaning_types_and_fills(spark):
    df = raw_rows(spark, [
        {"dur": " 1.5 ", "sbytes": "+12", "dbytes": "-3", "label": "1", "stime": "1.7e9", "ltime": "5", "attack_cat": None},
        {"dur": None, "sbytes": None, "dbytes": "0", "label": "0", "stime": None, "ltime": ".5", "attack_cat": " "},
    ])
    out = clean_flows(df)
    types = dict(out.dtypes)
    assert (types["dur"], types["sbytes"], types["label"], types["stime"]) == ("float", "int", "int", "double")
    rows = out.select("dur", "sbytes", "dbytes", "label", "stime", "ltime", "attack_cat").collect()
    assert tuple(rows[0]) == (1.5, 12, -3, 1, 1.7e9, 5.0, "Normal")
    assert tuple(rows[1]) == (None, None, 0, 0, None, 0.5, " ")
    assert out.columns == list(FLOW_COLUMNS)


@pytest.mark.parametrize("column,value", [("sbytes", "x"), ("sbytes", "1.5"), ("sbytes", "0x1f"),
                                           ("label", "99999999999"), ("dur", "1.5d"), ("stime", "inf")])
def test_cleaning_fails_on_values_that_do_not_convert(spark, column, value):
    with pytest.raises(Exception, match="not a"):
        clean_flows(raw_rows(spark, [{column: value}])).collect()


def test_failed_clean_writes_nothing(spark, scratch):
    target = os.path.join(scratch, "cleaned")
    with pytest.raises(Exception):
        flow_jobs.store_cleaned_flows(raw_rows(spark, [{"sbytes": "12"}, {"sbytes": "oops"}]), target)
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))


def test_quality_audit_counts_nulls_and_invalid_values(spark):
    raw = null_missing_tokens(raw_rows(spark, [{"sbytes": "NA"}, {"sbytes": "x"}, {"sbytes": "7"}, {"sbytes": " 8 "}]))
    audit = {r.column_name: tuple(r)[1:] for r in flow_quality_audit(raw).collect()}
    assert len(audit) == 7
    assert audit["sbytes"] == (4, 1, 1)
    assert audit["attack_cat"] == (4, 4, 0)


def test_quality_audit_law_on_real_tables(spark):
    folder = tables_dir("odd")
    audit = flow_jobs.flow_quality_audit_job(spark, folder).collect()
    assert all(r.null_count + r.invalid_count <= r.total_rows for r in audit)
    if all(r.invalid_count == 0 for r in audit):
        assert flow_jobs.cleaned_flows(spark, folder).count() == audit[0].total_rows


def test_duplicate_audit_shuffles_no_whole_rows(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), ("a", None), (None, "a"), ("-", "a"), ("1:a", "b"), ("a", "1:b"), ("a", "b")]
    found = duplicate_audit(spark.createDataFrame(rows, "x string, y string"))
    assert tuple(found.first()) == (9, 8, 1, 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\((\w+)", plan) and set(re.findall(r"hashpartitioning\((\w+)", plan)) <= {"digest", "_groupingexpression"}


def test_duplicate_audit(spark):
    df = raw_rows(spark, [{"srcip": "a"}, {"srcip": "a"}, {"srcip": "a"}, {"srcip": None}, {"srcip": None}, {"srcip": "b"}])
    assert tuple(duplicate_audit(df).first()) == (6, 3, 3, 2)


def test_latin1_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "flows.csv")
    fields = ["10.0.0.1", "80", "10.0.0.2", "-", "tcp", "FIN", "0.5", "NA", "", " padded "] + ["1"] * 37 + ["Caf\xe9", "1"]
    with open(path, "wb") as handle:
        handle.write((",".join(fields) + "\n").encode("latin-1"))
    row = read_raw_flows(spark, path, fmt="csv").first()
    assert row.dsport == "-" and row.sbytes is None and row.dbytes is None
    assert row.sttl == " padded " and row.attack_cat == "Caf\xe9" and row.label == "1"


def test_notebook_preview_is_first_rows_in_stored_order(spark):
    folder = tables_dir("sf0.01")
    first = flow_jobs.flow_notebook_preview_job(spark, folder).collect()
    expected = null_missing_tokens(spark.read.parquet(f"{folder}/flows.parquet")).take(5)
    assert [tuple(r) for r in first] == [tuple(r) for r in expected]


def test_inferred_types(spark):
    df = null_missing_tokens(raw_rows(spark, [{"sport": "1", "dur": "0.5", "sbytes": "NA", "srcip": "a"},
                                              {"sport": "70000000000", "dur": "2", "sbytes": "3", "srcip": "b"}]))
    types = dict(infer_column_types(df.select("sport", "dur", "sbytes", "srcip")).dtypes)
    assert types == {"sport": "bigint", "dur": "double", "sbytes": "int", "srcip": "string"}


def test_fill_null_and_retype_building_blocks(spark):
    df = spark.createDataFrame([(None, " 7 "), ("", None), ("x", "8")], "c string, n string")
    filled = fill_null(df, "c", "Normal")
    assert [r.c for r in filled.collect()] == ["Normal", "", "x"]
    assert [r.n for r in retype(df, {"n": "bigint"}).collect()] == [7, None, 8]
