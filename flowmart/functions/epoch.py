"""Calendar fields of epoch-second columns, always in UTC.

The arithmetic form is independent of the session time zone, so a report
gives the same hours on any cluster, and it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_hour_of_day(epoch_seconds: Column) -> Column:
    """Hour 0-23 of the instant ``epoch_seconds`` after 1970-01-01 UTC (fractions kept)."""
    return F.pmod(F.floor(epoch_seconds / SECONDS_PER_HOUR), 24).cast("int")


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour_start(epoch_seconds: Column) -> Column:
    """Start of the whole UTC hour holding the instant, as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)
