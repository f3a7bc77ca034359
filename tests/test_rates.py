"""Edge cases of percentages, rounded means, rounding and category lists on small made-up rows."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from math import floor

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from flowmart.functions import (
    distinct_list,
    exact_percent,
    rounded_decimal,
    rounded_integer_mean,
    rounded_percent_double,
    truncated_percent,
    truncated_percent_double,
    utc_hour_of_day,
)


def test_truncated_and_exact_percentages(spark):
    df = spark.createDataFrame([(2, 3), (1, 800), (0, 5), (5, 5), (1, 0)], "part long, whole long")
    rows = df.select(
        truncated_percent("part", "whole").alias("t"),
        exact_percent("part", "whole").alias("e"),
        truncated_percent_double("part", "whole").alias("td"),
        rounded_percent_double("part", "whole").alias("rd"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("66.00"), Decimal("66.67"), 66.0, 67.0),
        (Decimal("0.00"), Decimal("0.13"), 0.0, 0.0),
        (Decimal("0.00"), Decimal("0.00"), 0.0, 0.0),
        (Decimal("100.00"), Decimal("100.00"), 100.0, 100.0),
        (None, None, None, None),
    ]
    assert str(df.select(exact_percent("part", "whole").alias("p")).schema["p"].dataType) == "DecimalType(5,2)"


def test_rounded_integer_mean_rounds_once(spark):
    # 49,996 ones and 50,004 zeros: the mean 0.49996 must round to 0, not to 1.
    df = spark.range(100000).select(F.when(F.col("id") < 49996, 1).otherwise(0).alias("v"))
    agg = df.agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    assert agg.select(rounded_integer_mean("s", "n")).first()[0] == 0
    halves = spark.createDataFrame([(5, 2), (-5, 2), (-7, 3), (0, 0)], "s long, n long")
    assert [r[0] for r in halves.select(rounded_integer_mean("s", "n")).collect()] == [3, -3, -2, None]


def test_decimal_rounding_goes_through_numeric(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(rounded_decimal(F.col("x"), 2)).collect()] == [
        Decimal("1.01"), Decimal("2.50"), Decimal("-2.50")
    ]


def test_distinct_list_sorts_by_code_point_and_is_null_when_empty(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, " Fuzzers"), (1, "b"), (1, "Fuzzers"), (1, "Normal"), (2, None)], "g int, c string"
    )
    out = {r[0]: r[1] for r in df.groupBy("g").agg(distinct_list("c")).collect()}
    assert out == {1: " Fuzzers, Fuzzers, Normal, b", 2: None}


def test_hour_is_utc_and_keeps_fractions(spark):
    df = spark.createDataFrame([(1700002799.75,), (1700002800.0,), (0.0,)], "t double")
    assert [r[0] for r in df.select(utc_hour_of_day(F.col("t"))).collect()] == [22, 23, 0]


def _half_away(value: Fraction) -> int:
    """Round a fraction to an integer, halves away from zero."""
    sign = -1 if value < 0 else 1
    return sign * int(floor(abs(value) + Fraction(1, 2)))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), min_size=50, max_size=200),
       st.lists(st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**6)), min_size=50, max_size=200))
def test_rates_match_exact_fractions(spark, shares, means):
    shares = [(min(p, w), w) for p, w in shares]
    df = spark.createDataFrame(shares, "part long, whole long")
    got = df.select(
        "part", "whole",
        exact_percent("part", "whole").alias("e"), truncated_percent("part", "whole").alias("t"),
    ).collect()
    for r in got:
        exact = Fraction(100 * r.part, r.whole)
        assert r.e == Decimal(_half_away(exact * 100)) / 100
        assert r.t == Decimal(floor(exact))
    mdf = spark.createDataFrame(means, "s long, n long")
    for r in mdf.select("s", "n", rounded_integer_mean("s", "n").alias("m")).collect():
        assert r.m == _half_away(Fraction(r.s, r.n))
