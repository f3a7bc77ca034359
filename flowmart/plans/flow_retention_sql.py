"""Reference SQL (DuckDB dialect) for the retention job, over a view ``flows`` with the raw export."""

from __future__ import annotations

from flowmart.plans.flow_reports_sql import CLEANED_FLOWS_CTE, FLOW_DAILY_SUMMARY_SQL

# One connection in ten outlives thinning: 0x19999999 is a tenth of the largest 32-bit number.
FLOW_RETENTION_SQL = CLEANED_FLOWS_CTE + f"""
, k AS (
  SELECT DATE '1970-01-01' + CAST(floor(stime / 86400) AS INTEGER) AS day,
         coalesce(label = 1, FALSE) OR md5(concat_ws('|', srcip, sport, dstip, dsport, proto))[:8] <= '19999999' AS stays
  FROM c WHERE stime IS NOT NULL
),
a AS (SELECT day, stays, date_diff('day', day, max(day) OVER ()) AS age FROM k),
n AS (SELECT day, count(*) FILTER (WHERE age < 2 OR age < 4 AND stays) AS stored_flows FROM a GROUP BY day)
SELECT s.*, n.stored_flows FROM ({FLOW_DAILY_SUMMARY_SQL}) s JOIN n USING (day)
"""
