"""Aggregate helpers that build text from groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_list(column: str, separator: str = ", ") -> Column:
    """The group's distinct non-NULL values, sorted by code point and joined.

    NULL when the group has no non-NULL value. Built on ``collect_set``, which
    aggregates partially before the shuffle, so the memory per group is bounded
    by the number of distinct values (a small domain such as attack categories),
    not by the number of rows. ``array_sort`` compares UTF-8 bytes, which is
    code-point order.
    """
    values = F.array_sort(F.collect_set(F.col(column)))
    return F.when(F.size(values) > 0, F.array_join(values, separator))
