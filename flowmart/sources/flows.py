"""The raw network-flow export: its 49 fields, missing-value tokens and readers.

The export is a headerless Latin-1 CSV with one row per observed connection.
Every field is read as text first; typing happens in
:mod:`flowmart.operators.cleaning`, where a bad value can fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 49 field names of the flow export, lower-cased, in file order.
FLOW_COLUMNS: tuple[str, ...] = (
    "srcip", "sport", "dstip", "dsport", "proto", "state", "dur",
    "sbytes", "dbytes", "sttl", "dttl", "sloss", "dloss", "service",
    "sload", "dload", "spkts", "dpkts", "swin", "dwin", "stcpb",
    "dtcpb", "smeansz", "dmeansz", "trans_depth", "res_bdy_len",
    "sjit", "djit", "stime", "ltime", "sintpkt", "dintpkt", "tcprtt",
    "synack", "ackdat", "is_sm_ips_ports", "ct_state_ttl",
    "ct_flw_http_mthd", "is_ftp_login", "ct_ftp_cmd", "ct_srv_src",
    "ct_srv_dst", "ct_dst_ltm", "ct_src_ltm", "ct_src_dport_ltm",
    "ct_dst_sport_ltm", "ct_dst_src_ltm", "attack_cat", "label",
)

# Whole-field texts that mean "missing" (the usual CSV-reader NA tokens).
# Matching is exact and case-sensitive: ' NA', ' ' and '-' are values.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

RAW_FLOW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in FLOW_COLUMNS])

CSV_ENCODING = "ISO-8859-1"


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def missing_to_null_sql(name: str) -> str:
    """SQL expression: column ``name`` with missing-value tokens as NULL."""
    tokens = ", ".join(sql_string(t) for t in MISSING_TOKENS)
    return f"CASE WHEN `{name}` IN ({tokens}) THEN NULL ELSE `{name}` END"


def null_missing_tokens(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Turn every whole-field missing-value token into NULL; nothing else changes.

    One projection over all columns, given to Spark as SQL expressions so it
    is built in a single call: no trimming, no case change, and applying it
    twice gives the same rows.
    """
    targets = set(columns if columns is not None else df.columns)
    return df.selectExpr(
        *[f"{missing_to_null_sql(name)} AS `{name}`" if name in targets else f"`{name}`" for name in df.columns]
    )


# Batch and stream readers alike fail on a malformed line, and keep empty fields as empty text, so that the
# mapping of missing-value tokens decides.
CSV_OPTIONS = {"header": "false", "encoding": CSV_ENCODING, "mode": "FAILFAST", "nullValue": "\u0000", "emptyValue": ""}


def read_raw_flows(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a flow export with the fixed 49-column text schema.

    ``fmt`` is ``"parquet"`` for a stored export or ``"csv"`` for the raw
    headerless Latin-1 export. Missing-value tokens are mapped to NULL. Scanning
    is split across executors by file blocks; no column is inferred.
    """
    if fmt == "csv":
        raw = (
            spark.read.schema(RAW_FLOW_SCHEMA).options(**CSV_OPTIONS).csv(path)
        )
    else:
        raw = spark.read.schema(RAW_FLOW_SCHEMA).format(fmt).load(path)
    return null_missing_tokens(raw.select(*FLOW_COLUMNS))


# Types a text column can be inferred to, narrowest first; the last keeps the text.
INFERRED_TYPES: tuple[str, ...] = ("int", "bigint", "double", "string")

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _type_rank_sql(name: str) -> str:
    """SQL: 0-3, the narrowest of INFERRED_TYPES that holds this value (NULL for a NULL value).

    Only text that looks like an integer is ever cast, so non-numeric text
    costs one pattern match and no failed cast.
    """
    trimmed = f"trim(`{name}`)"
    return (
        f"CASE WHEN `{name}` IS NULL THEN NULL "
        f"WHEN {trimmed} RLIKE {sql_string(_INTEGER_TEXT)} THEN "
        f"CASE WHEN try_cast({trimmed} AS INT) IS NOT NULL THEN 0 "
        f"WHEN try_cast({trimmed} AS BIGINT) IS NOT NULL THEN 1 ELSE 2 END "
        f"WHEN {trimmed} RLIKE {sql_string(_DECIMAL_TEXT)} THEN 2 ELSE 3 END"
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Give each text column the narrowest of int, bigint or double that holds all its values.

    A column keeps ``string`` if some non-NULL value is not a number (or if it
    has no value at all). One aggregation pass over all rows decides the
    types: per column, the widest type any value needs (a ``max`` with partial
    aggregates per partition). One projection then casts.
    """
    ranks = df.selectExpr(*[f"max({_type_rank_sql(name)}) AS `{name}`" for name in df.columns]).first().asDict()
    projected = []
    for name in df.columns:
        rank = ranks[name]
        target = INFERRED_TYPES[rank] if rank is not None else "string"
        projected.append(F.col(name) if target == "string" else F.trim(F.col(name)).cast(target).alias(name))
    return df.select(*projected)
