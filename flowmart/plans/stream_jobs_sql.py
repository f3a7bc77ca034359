"""Reference SQL (DuckDB dialect) for what the streaming jobs hold once all input is read."""

from __future__ import annotations

from flowmart.plans.flow_reports_sql import CLEANED_FLOWS_CTE, FLOW_CLEAN_SQL
from flowmart.plans.shop_changes_sql import STOCK_STREAM_APPLY_SQL

FLOW_STREAM_INGEST_SQL = FLOW_CLEAN_SQL

HOURLY_ATTACK_WINDOWS_STREAM_SQL = CLEANED_FLOWS_CTE + """
SELECT make_timestamp(CAST(floor(stime / 3600) AS BIGINT) * 3600 * 1000000) AS window_start,
       count(*) AS flows, count(*) FILTER (WHERE label = 1) AS attacks
FROM c WHERE stime IS NOT NULL
GROUP BY 1
"""

__all__ = ["FLOW_STREAM_INGEST_SQL", "HOURLY_ATTACK_WINDOWS_STREAM_SQL", "STOCK_STREAM_APPLY_SQL"]
