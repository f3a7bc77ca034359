"""Exact percentages and rounded means.

Every rate here is computed in integer arithmetic, so the result does not
depend on floating-point rounding or on the order in which partial sums are
combined across partitions. The helpers take column *names* because Spark's
integer division (``div``) has no Column operator in PySpark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hundredths_to_percent(hundredths_sql: str) -> Column:
    # n hundredths -> decimal(5,2); the multiplication by 0.01 is exact.
    return (F.expr(hundredths_sql).cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(
        "decimal(5,2)"
    )


def truncated_percent(part: str, whole: str) -> Column:
    """floor(100 * part / whole) as decimal(5,2): 2 of 3 gives 66.00.

    This is what a percentage of two integer counts gives when the division
    truncates before rounding. NULL when ``whole`` is 0 or NULL.
    """
    return _hundredths_to_percent(
        f"CASE WHEN {whole} > 0 THEN ((100 * {part}) div {whole}) * 100 END"
    )


def exact_percent(part: str, whole: str) -> Column:
    """100 * part / whole rounded to two places, halves away from zero: 2 of 3 gives 66.67."""
    return _hundredths_to_percent(
        f"CASE WHEN {whole} > 0 THEN (20000 * {part} + {whole}) div (2 * {whole}) END"
    )


def truncated_percent_double(part: str, whole: str) -> Column:
    """floor(100 * part / whole) as a whole-number double: 2 of 3 gives 66.0."""
    return F.expr(f"CASE WHEN {whole} > 0 THEN CAST((100 * {part}) div {whole} AS DOUBLE) END")


def rounded_percent_double(part: str, whole: str) -> Column:
    """100 * part / whole rounded to a whole number, halves away from zero, as a double."""
    return F.expr(
        f"CASE WHEN {whole} > 0 THEN CAST((200 * {part} + {whole}) div (2 * {whole}) AS DOUBLE) END"
    )


def rounded_integer_mean(total: str, count: str) -> Column:
    """Mean of integers rounded to a whole number, halves away from zero, as bigint.

    ``total`` is the sum of the non-NULL values and ``count`` their number;
    NULL when there are none. Rounding happens once, on the exact quotient,
    so a mean of 0.49996 gives 0 (a decimal average rounded at an
    intermediate scale would give 1).
    """
    return F.expr(
        f"CASE WHEN {count} > 0 THEN "
        f"CASE WHEN {total} >= 0 THEN (2 * {total} + {count}) div (2 * {count}) "
        f"ELSE -((-2 * {total} + {count}) div (2 * {count})) END END"
    )


def rounded_decimal(value: Column, places: int) -> Column:
    """Round a float or double to ``places`` decimals, halves away from zero.

    The value goes through decimal(38,10) first, as a cast to numeric would,
    so the double 1.005 rounds to 1.01. Returns decimal(38, places).
    """
    return F.round(value.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})")


def rounded_whole(value: Column) -> Column:
    """Round a float or double to a whole number, halves away from zero, as bigint."""
    return F.round(value.cast("decimal(38,10)"), 0).cast("bigint")
