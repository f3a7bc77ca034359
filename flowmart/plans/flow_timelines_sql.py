"""Reference SQL (DuckDB dialect) for open flows and attack sequences, over a view ``flows`` with the raw export."""

from __future__ import annotations

from flowmart.plans.flow_reports_sql import CLEANED_FLOWS_CTE

PEAK_OPEN_FLOWS_SQL = CLEANED_FLOWS_CTE + """
, k AS (SELECT dstip, stime, ltime FROM c WHERE ltime >= stime),
o AS (
  SELECT a.dstip, a.stime AS instant,
         (SELECT count(*) FROM k b WHERE b.dstip IS NOT DISTINCT FROM a.dstip AND b.stime <= a.stime AND b.ltime >= a.stime) AS open
  FROM k a
)
SELECT dstip, count(*) AS flows, max(open) AS peak_open,
       make_timestamp(CAST(min(instant) FILTER (WHERE open = most) * 1000000 AS BIGINT)) AS peak_at
FROM (SELECT *, max(open) OVER (PARTITION BY dstip) AS most FROM o) GROUP BY dstip
"""

ATTACK_SEQUENCES_SQL = CLEANED_FLOWS_CTE + """
, a AS (
  SELECT DISTINCT coalesce('=' || srcip, '') AS source, stime, lower(trim(attack_cat)) AS category
  FROM c WHERE label = 1 AND stime IS NOT NULL AND lower(trim(attack_cat)) <> 'normal'
),
two AS (
  SELECT DISTINCT x.source, x.stime AS first, y.stime AS last, [x.category, y.category] AS p
  FROM a x JOIN a y ON x.source = y.source AND y.stime > x.stime AND y.stime <= x.stime + 3600 AND x.category <> y.category
),
three AS (
  SELECT DISTINCT t.source, t.first, y.stime AS last, list_append(t.p, y.category) AS p
  FROM two t JOIN a y ON t.source = y.source AND y.stime > t.last AND y.stime <= t.first + 3600 AND NOT list_contains(t.p, y.category)
),
four AS (
  SELECT DISTINCT t.source, list_append(t.p, y.category) AS p
  FROM three t JOIN a y ON t.source = y.source AND y.stime > t.last AND y.stime <= t.first + 3600 AND NOT list_contains(t.p, y.category)
),
shown AS (SELECT source, p FROM two UNION ALL SELECT source, p FROM three UNION ALL SELECT source, p FROM four)
SELECT CAST(len(p) AS INTEGER) AS length, array_to_string(p, ' > ') AS pattern, count(DISTINCT source) AS sources
FROM shown GROUP BY p
QUALIFY row_number() OVER (PARTITION BY len(p) ORDER BY count(DISTINCT source) DESC, array_to_string(p, ' > ')) <= 20
"""

BEACONING_PAIRS_SQL = CLEANED_FLOWS_CTE + """
, t AS (SELECT DISTINCT srcip, dstip, stime FROM c WHERE srcip IS NOT NULL AND dstip IS NOT NULL AND stime IS NOT NULL),
g AS (SELECT *, stime - lag(stime) OVER (PARTITION BY srcip, dstip ORDER BY stime) AS gap FROM t),
m AS (SELECT *, median(gap) OVER (PARTITION BY srcip, dstip) AS middle FROM g WHERE gap IS NOT NULL),
r AS (
  SELECT srcip, dstip, count(*) AS intervals, any_value(middle) AS median_seconds,
         count(*) FILTER (WHERE 10 * abs(gap - middle) <= middle) AS regular
  FROM m GROUP BY srcip, dstip HAVING count(*) >= 7
)
SELECT srcip, dstip, intervals, median_seconds,
       CAST(CAST((20000 * regular + intervals) // (2 * intervals) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS regular_rate
FROM r ORDER BY regular / intervals DESC, intervals DESC, srcip, dstip LIMIT 20
"""
