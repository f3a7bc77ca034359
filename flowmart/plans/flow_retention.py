"""Old flows made fewer: recent days stay whole, older ones are thinned out, the oldest dropped.

Works on the days that :mod:`flowmart.plans.flow_days` stores. Before a day loses
flows, its summary is stored, and both take effect together. So daily totals
stay right for as long as summaries are kept, whatever became of the flows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.plans.flow_days import NAMESPACE, day_parts, flow_day, replace_days, store_days, stored_days
from flowmart.plans.flow_jobs import cleaned_flows
from flowmart.plans.flow_reports import flow_daily_summary
from flowmart.sources.releases import current_parts, publish, read_parts, store_part
from flowmart.sources.store import new_run_dir

SUMMARIES = "network_day_summaries"
WHOLE_DAYS, KEPT_DAYS = 30, 365
ONE_IN = 10
# Days that have lost flows lie in these folders; all others are whole.
_THINNED, _DROPPED = f"{NAMESPACE}.thinned", f"{NAMESPACE}.dropped"


def _lies_in(parts: list[str], table: str) -> bool:
    return parts[0].startswith(table.replace(".", "/") + "/")


def stays_when_thinned(one_in: int) -> Column:
    """Whether a flow outlives thinning: attacks do, and of all other connections one in ``one_in``, with all their flows."""
    connection = F.md5(F.concat_ws("|", "srcip", "sport", "dstip", "dsport", "proto").cast("binary"))
    return F.coalesce(F.col("label") == 1, F.lit(False)) | (F.substring(connection, 1, 8) <= f"{(2**32 - 1) // one_in:08x}")


def apply_retention(
    spark: SparkSession, root: str, today: dt.date, whole_days: int = WHOLE_DAYS, kept_days: int = KEPT_DAYS, one_in: int = ONE_IN
) -> dict[str, list[str]]:
    """Thin out stored days more than ``whole_days`` before ``today`` and drop those more than ``kept_days`` before.

    Returns the days ``thinned`` and ``dropped`` by this run. It reads these days
    only, and a day is thinned once: running again changes nothing. A day that
    a corrected export has made whole again is treated as new. Flows without a time have no age and stay.

    Files of the flows left out stay in storage until no reader of an older
    release needs them; removing them is up to the storage's owner.
    """
    days = day_parts(spark, root)
    # Names are ISO dates, which sort by time; the name of the day without a date comes after all of them.
    oldest_whole, oldest_kept = (str(today - dt.timedelta(days=n)) for n in (whole_days, kept_days))
    reduced = {day for day, parts in days.items() if _lies_in(parts, _THINNED) or _lies_in(parts, _DROPPED)}
    dropped = sorted(day for day, parts in days.items() if day < oldest_kept and not _lies_in(parts, _DROPPED))
    thinned = sorted(day for day in days if oldest_kept <= day < oldest_whole and day not in reduced)
    if not dropped and not thinned:
        return {"thinned": [], "dropped": []}

    changed = {}
    whole = [p for day in [*dropped, *thinned] if day not in reduced for p in days[day]]
    if whole:
        summary = flow_daily_summary(read_parts(spark, root, whole)).withColumn("name", F.col("day").cast("string"))
        part = store_part(summary.repartition("name"), root, f"{SUMMARIES}.parts", partition_by="name")
        changed |= {f"{SUMMARIES}.{day}": f"{part}/name={day}" for day in [*dropped, *thinned] if day not in reduced}
    # An empty part keeps the columns known, also once every day is dropped.
    nothing = store_part(read_parts(spark, root, days[(dropped + thinned)[0]]).limit(0), root, _DROPPED)
    changed |= {f"{NAMESPACE}.{day}": nothing for day in dropped}
    if thinned:
        flows = read_parts(spark, root, [p for day in thinned for p in days[day]]).where(stays_when_thinned(one_in))
        left = store_days(flows, root, _THINNED)
        changed |= {f"{NAMESPACE}.{day}": left.get(day, nothing) for day in thinned}
    publish(spark, root, replaced=changed)
    return {"thinned": thinned, "dropped": dropped}


def day_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary of all flows ever stored, with ``stored_flows``, how many of them are still there."""
    days = day_parts(spark, root)
    whole = {day: parts for day, parts in days.items() if not (_lies_in(parts, _THINNED) or _lies_in(parts, _DROPPED))}
    tables = current_parts(spark, root)[1]
    kept = [p for day in days.keys() - whole.keys() for p in tables[f"{SUMMARIES}.{day}"]]
    summaries = [read_parts(spark, root, kept)] if kept else []
    if whole:
        summaries.append(flow_daily_summary(read_parts(spark, root, [p for parts in whole.values() for p in parts])))
    every = summaries[0] if len(summaries) == 1 else summaries[0].unionByName(summaries[1])
    stored = stored_days(spark, root).groupBy(flow_day().alias("day")).agg(F.count(F.lit(1)).alias("stored_flows"))
    return every.join(stored, "day", "left").fillna(0, ["stored_flows"])


def flow_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all flows by day, keep the newest two days whole, thin out the two before and drop the rest."""
    root = new_run_dir(spark, "flow-retention")
    flows = cleaned_flows(spark, tables_dir)
    replace_days(flows, root)
    newest = stored_days(spark, root).agg(F.max(flow_day())).first()[0]
    if newest:
        apply_retention(spark, root, newest + dt.timedelta(days=1), whole_days=2, kept_days=4)
    return day_summaries(spark, root)
