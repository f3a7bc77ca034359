"""Reference SQL (DuckDB dialect) for the flow jobs, used to test them.

Each constant states what one job returns over a view named ``flows`` holding
the raw export: the reports share one CTE that maps missing-value tokens to
NULL, types the six numeric columns and fills the attack category; the ingest,
cleaning and audit statements spell out all 49 columns. ``//`` is DuckDB's
integer division.
"""

from __future__ import annotations

from flowmart.sources.flows import FLOW_COLUMNS, MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _nulled(column: str) -> str:
    return f"CASE WHEN {column} IN ({_TOKENS}) THEN NULL ELSE {column} END"


CLEANED_FLOWS_CTE = f"""
WITH c AS (
  SELECT
    {_nulled('srcip')} AS srcip,
    {_nulled('dstip')} AS dstip,
    {_nulled('sport')} AS sport,
    {_nulled('dsport')} AS dsport,
    {_nulled('proto')} AS proto,
    {_nulled('service')} AS service,
    {_nulled('state')} AS state,
    CAST(trim({_nulled('dur')}) AS FLOAT) AS dur,
    CAST(trim({_nulled('sbytes')}) AS INTEGER) AS sbytes,
    CAST(trim({_nulled('dbytes')}) AS INTEGER) AS dbytes,
    CAST(trim({_nulled('label')}) AS INTEGER) AS label,
    CAST(trim({_nulled('stime')}) AS DOUBLE) AS stime,
    CAST(trim({_nulled('ltime')}) AS DOUBLE) AS ltime,
    coalesce({_nulled('attack_cat')}, 'Normal') AS attack_cat
  FROM flows
)
"""


def _exact(part: str, whole: str) -> str:
    return f"CAST(CAST((20000 * {part} + {whole}) // (2 * {whole}) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2))"


def _trunc(part: str, whole: str) -> str:
    return f"CAST(CAST(((100 * {part}) // {whole}) * 100 AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2))"


def _mean(col: str) -> str:
    s, n = f"sum({col})", f"count({col})"
    return (
        f"CAST(CASE WHEN {n} > 0 THEN CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) "
        f"ELSE -((-2 * {s} + {n}) // (2 * {n})) END END AS BIGINT)"
    )


_LIST = "nullif(array_to_string(list_sort(list_distinct(list(attack_cat))), ', '), '')"
_ATTACKS = "count(*) FILTER (WHERE label = 1)"

ATTACK_DISTRIBUTION_SQL = CLEANED_FLOWS_CTE + f"""
SELECT attack_cat, frequency,
       {_exact('frequency', 'sum(frequency) OVER ()')} AS percentage,
       avg_duration, avg_bytes_sent, avg_bytes_downloaded
FROM (
  SELECT attack_cat, count(*) AS frequency,
         CAST(round(CAST(avg(CAST(dur AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS avg_duration,
         {_mean('sbytes')} AS avg_bytes_sent,
         {_mean('dbytes')} AS avg_bytes_downloaded
  FROM c GROUP BY attack_cat
) g
ORDER BY frequency DESC, attack_cat ASC NULLS LAST
"""

TOP_ATTACK_TYPES_SQL = CLEANED_FLOWS_CTE + f"""
SELECT attack_cat, frequency, {_exact('frequency', 'sum(frequency) OVER ()')} AS percentage
FROM (SELECT attack_cat, count(*) AS frequency FROM c WHERE attack_cat <> 'Normal' GROUP BY attack_cat) g
ORDER BY frequency DESC, attack_cat ASC NULLS LAST
LIMIT 10
"""


def _by_hour(rate) -> str:
    return CLEANED_FLOWS_CTE + f"""
SELECT hour_of_day, total_traffic, attacks, {rate('attacks', 'total_traffic')} AS attack_rate_percentage
FROM (
  SELECT CAST(CAST(floor(stime / 3600) AS BIGINT) % 24 AS INTEGER) AS hour_of_day,
         count(*) AS total_traffic, {_ATTACKS} AS attacks
  FROM c WHERE stime IS NOT NULL GROUP BY 1
) g
ORDER BY total_traffic DESC, hour_of_day ASC
"""


ATTACKS_BY_HOUR_SQL = _by_hour(_trunc)
ATTACKS_BY_HOUR_EXACT_SQL = _by_hour(_exact)


def _suspicious(rate) -> str:
    return CLEANED_FLOWS_CTE + f"""
SELECT srcip, total_connections, attack_connections,
       {rate('attack_connections', 'total_connections')} AS attack_rate,
       total_bytes_sent, attack_types
FROM (
  SELECT srcip, count(*) AS total_connections, {_ATTACKS} AS attack_connections,
         CAST(sum(sbytes) AS BIGINT) AS total_bytes_sent, {_LIST} AS attack_types
  FROM c GROUP BY srcip
) g
ORDER BY attack_connections DESC, srcip ASC NULLS LAST
LIMIT 20
"""


SUSPICIOUS_SOURCES_SQL = _suspicious(_trunc)
SUSPICIOUS_SOURCES_EXACT_SQL = _suspicious(_exact)

TOP_SENDERS_SQL = CLEANED_FLOWS_CTE + f"""
SELECT srcip, count(*) AS total_connections, CAST(sum(sbytes) AS BIGINT) AS total_bytes_sent,
       {_mean('sbytes')} AS avg_bytes_sent, {_ATTACKS} AS attack_count
FROM c GROUP BY srcip
HAVING sum(sbytes) > 0
ORDER BY total_bytes_sent DESC, srcip ASC NULLS LAST
LIMIT 20
"""

SMALL_PAYLOAD_ATTACKERS_SQL = CLEANED_FLOWS_CTE + """
SELECT srcip, count(*) AS total_connections
FROM c WHERE label = 1 AND sbytes < 100
GROUP BY srcip
"""

TARGETED_DESTINATIONS_SQL = CLEANED_FLOWS_CTE + f"""
SELECT dstip, total_connections, attack_count, {_exact('attack_count', 'total_connections')} AS attack_rate,
       attack_types, unique_attackers
FROM (
  SELECT dstip, count(*) AS total_connections, {_ATTACKS} AS attack_count,
         {_LIST} AS attack_types, count(DISTINCT srcip) AS unique_attackers
  FROM c GROUP BY dstip
) g
WHERE attack_count > 5
ORDER BY unique_attackers DESC, dstip ASC NULLS LAST
LIMIT 20
"""


def _ports(rate) -> str:
    return CLEANED_FLOWS_CTE + f"""
SELECT dsport, proto, connection_count, attack_count,
       {rate('attack_count', 'connection_count')} AS attack_rate, attack_types
FROM (
  SELECT dsport, proto, count(*) AS connection_count, {_ATTACKS} AS attack_count, {_LIST} AS attack_types
  FROM c GROUP BY dsport, proto
) g
WHERE connection_count > 5
ORDER BY connection_count DESC, dsport ASC NULLS LAST, proto ASC NULLS LAST
LIMIT 20
"""


TARGETED_PORTS_SQL = _ports(_trunc)
TARGETED_PORTS_EXACT_SQL = _ports(_exact)


def _protocols(rate_sql: str) -> str:
    return CLEANED_FLOWS_CTE + f"""
SELECT proto, total_connections, attack_count, {rate_sql} AS attack_rate,
       avg_duration, average_bytes_sent, average_bytes_downloaded
FROM (
  SELECT proto, count(*) AS total_connections, {_ATTACKS} AS attack_count,
         CAST(round(CAST(avg(CAST(dur AS DOUBLE)) AS DECIMAL(38,10)), 4) AS DECIMAL(38,4)) AS avg_duration,
         {_mean('sbytes')} AS average_bytes_sent, {_mean('dbytes')} AS average_bytes_downloaded
  FROM c GROUP BY proto
) g
WHERE total_connections > 100
ORDER BY total_connections DESC, proto ASC NULLS LAST
LIMIT 20
"""


EXPLOITED_PROTOCOLS_SQL = _protocols("CAST(100 AS DECIMAL(5,2))")
EXPLOITED_PROTOCOLS_TRUE_RATE_SQL = _protocols(_exact("attack_count", "total_connections"))


def _services(rate_sql: str) -> str:
    return CLEANED_FLOWS_CTE + f"""
SELECT service, usage_count, attack_count, {rate_sql} AS vulnerability_rate, common_attacks
FROM (
  SELECT service, count(*) AS usage_count, {_ATTACKS} AS attack_count, {_LIST} AS common_attacks
  FROM c WHERE service IS NOT NULL AND service <> '-' GROUP BY service
) g
WHERE usage_count > 50
ORDER BY vulnerability_rate DESC, service ASC NULLS LAST
LIMIT 20
"""


HIGH_RISK_SERVICES_SQL = _services("CAST((100 * attack_count) // usage_count AS DOUBLE)")
HIGH_RISK_SERVICES_EXACT_SQL = _services("CAST((200 * attack_count + usage_count) // (2 * usage_count) AS DOUBLE)")

PROTOCOL_DURATIONS_SQL = CLEANED_FLOWS_CTE + """
SELECT proto, count(*) AS usage_count,
       CAST(round(CAST(avg(CAST(dur AS DOUBLE)) AS DECIMAL(38,10)), 4) AS DECIMAL(38,4)) AS average_duration,
       CAST(round(CAST(max(dur) AS DECIMAL(38,10)), 0) AS BIGINT) AS maximum_duration,
       CAST(round(CAST(stddev_samp(CAST(dur AS DOUBLE)) AS DECIMAL(38,10)), 0) AS BIGINT) AS stdev_duration,
       count(*) FILTER (WHERE label = 1) AS attack_count
FROM c GROUP BY proto
HAVING count(*) > 100
ORDER BY average_duration DESC NULLS FIRST, proto ASC NULLS LAST
LIMIT 20
"""

ATTACK_CATEGORY_BY_HOUR_SQL = CLEANED_FLOWS_CTE + f"""
SELECT CAST(CAST(floor(stime / 3600) AS BIGINT) % 24 AS INTEGER) AS hour_of_day, attack_cat,
       count(*) AS flows, {_ATTACKS} AS attacks
FROM c WHERE stime IS NOT NULL
GROUP BY 1, 2
ORDER BY hour_of_day, attack_cat
"""

FLOW_DAILY_SUMMARY_SQL = CLEANED_FLOWS_CTE + f"""
SELECT DATE '1970-01-01' + CAST(floor(stime / 86400) AS INTEGER) AS day,
       count(*) AS flows, {_ATTACKS} AS attacks,
       CAST(sum(sbytes) AS BIGINT) AS bytes_sent, CAST(sum(dbytes) AS BIGINT) AS bytes_received,
       count(DISTINCT srcip) AS distinct_sources, count(DISTINCT dstip) AS distinct_destinations
FROM c WHERE stime IS NOT NULL
GROUP BY 1
ORDER BY day
"""



_ALL_NULLED = ",\n    ".join(f"{_nulled(c)} AS {c}" for c in FLOW_COLUMNS)

FLOW_INGEST_SQL = f"""
SELECT
    {_ALL_NULLED}
FROM flows
"""

FLOW_NOTEBOOK_PREVIEW_SQL = FLOW_INGEST_SQL + "LIMIT 5\n"

_TYPES = {"dur": "FLOAT", "sbytes": "INTEGER", "dbytes": "INTEGER", "label": "INTEGER", "stime": "DOUBLE", "ltime": "DOUBLE"}
_CLEANED_COLUMNS = ",\n    ".join(
    f"CAST(trim({c}) AS {_TYPES[c]}) AS {c}" if c in _TYPES
    else ("coalesce(attack_cat, 'Normal') AS attack_cat" if c == "attack_cat" else c)
    for c in FLOW_COLUMNS
)

FLOW_CLEAN_SQL = f"""
SELECT
    {_CLEANED_COLUMNS}
FROM ({FLOW_INGEST_SQL}) m
"""

_INT_TEXT = "'^ *[+-]?[0-9]+ *$'"
_DEC_TEXT = "'^ *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *$'"


def _invalid(c: str) -> str:
    if _TYPES[c] == "INTEGER":
        return f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, {_INT_TEXT}) OR TRY_CAST(trim({c}) AS INTEGER) IS NULL)"
    return (
        f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, {_DEC_TEXT}) "
        f"OR NOT isfinite(TRY_CAST(trim({c}) AS {_TYPES[c]})))"
    )


FLOW_QUALITY_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {_invalid(c)}) AS invalid_count FROM ({FLOW_INGEST_SQL}) m"
        for c in _TYPES
    ]
    + [
        "SELECT 'attack_cat', count(*), count(*) FILTER (WHERE attack_cat IS NULL), CAST(0 AS BIGINT) "
        f"FROM ({FLOW_INGEST_SQL}) m"
    ]
)

FLOW_DUPLICATE_AUDIT_SQL = f"""
SELECT CAST(sum(copies) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE copies > 1) AS rows_with_copies
FROM (SELECT *, count(*) AS copies FROM ({FLOW_INGEST_SQL}) m GROUP BY ALL) g
"""

ATTACK_CATEGORY_VARIANTS_SQL = CLEANED_FLOWS_CTE + f"""
SELECT attack_cat, lower(trim(attack_cat)) AS normalized_category, count(*) AS flows, {_ATTACKS} AS attacks
FROM c GROUP BY attack_cat
ORDER BY normalized_category ASC NULLS LAST, attack_cat ASC NULLS LAST
"""

PORT_SCAN_SOURCES_SQL = CLEANED_FLOWS_CTE + f"""
SELECT srcip, count(DISTINCT dsport) AS distinct_ports, count(DISTINCT dstip) AS distinct_destinations,
       count(*) AS flows, {_ATTACKS} AS attacks
FROM c GROUP BY srcip
ORDER BY distinct_ports DESC, srcip ASC NULLS LAST
LIMIT 20
"""

TRAFFIC_CUBE_SQL = CLEANED_FLOWS_CTE + f"""
SELECT concat_ws(', ', CASE WHEN grouping(proto) = 0 THEN 'proto' END, CASE WHEN grouping(service) = 0 THEN 'service' END,
                 CASE WHEN grouping(state) = 0 THEN 'state' END) AS grouped_by,
       proto, service, state, count(*) AS flows, {_ATTACKS} AS attacks, {_exact(_ATTACKS, 'count(*)')} AS attack_rate,
       CAST(sum(sbytes) AS BIGINT) AS bytes_sent, CAST(sum(dbytes) AS BIGINT) AS bytes_received, count(DISTINCT srcip) AS sources
FROM c GROUP BY CUBE (proto, service, state)
"""
