"""Reference SQL (DuckDB dialect) for incidents and traffic spikes, over a view ``flows`` with the raw export."""

from __future__ import annotations

from flowmart.plans.flow_reports_sql import CLEANED_FLOWS_CTE

ATTACK_INCIDENTS_SQL = CLEANED_FLOWS_CTE + """
, a AS (
  SELECT *, stime - lag(stime) OVER (PARTITION BY srcip ORDER BY stime) AS quiet
  FROM c WHERE label = 1 AND stime IS NOT NULL
), i AS (
  SELECT *, count(*) FILTER (WHERE quiet > 1800) OVER (PARTITION BY srcip ORDER BY stime) AS incident FROM a
)
SELECT srcip, make_timestamp(CAST(min(stime) * 1000000 AS BIGINT)) AS started_at,
       make_timestamp(CAST(max(stime) * 1000000 AS BIGINT)) AS last_flow_at,
       count(*) AS flows, count(DISTINCT dstip) AS targets, CAST(sum(sbytes) AS BIGINT) AS bytes_sent,
       array_to_string(list_sort(list_distinct(list(attack_cat))), ', ') AS attack_types
FROM i GROUP BY srcip, incident
"""

TRAFFIC_SPIKES_SQL = CLEANED_FLOWS_CTE + """
, h AS (
  SELECT dstip, CAST(floor(stime / 3600) AS BIGINT) AS hour, count(*) AS flows,
         count(DISTINCT srcip) AS sources, count(*) FILTER (WHERE label = 1) AS attacks
  FROM c WHERE stime IS NOT NULL GROUP BY ALL
), w AS (
  SELECT *,
    coalesce(sum(flows) OVER d, 0) AS total,
    coalesce(sum(flows * flows) OVER d, 0) AS squares
  FROM h WINDOW d AS (PARTITION BY dstip ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT dstip, make_timestamp(hour * 3600000000) AS hour_start, flows, total / 24.0::DOUBLE AS usual_flows,
       sources, attacks
FROM w
WHERE hour >= (SELECT min(hour) FROM h) + 24 AND flows >= 10 AND 24 * flows > total
  AND (24 * flows - total) * (24 * flows - total) > 9 * (24 * squares - total * total)
"""
