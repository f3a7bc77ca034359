"""Typing and filling of raw flow records, and audits of what typing would do.

Cleaning is one projection: six columns get numeric types and a missing
attack category becomes ``'Normal'``. A value that does not convert raises an
error inside the projection itself (``raise_error``), so a job that writes the
cleaned rows fails before its output is committed, in the same single pass and
whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.sources.flows import sql_string

# Columns typed by cleaning, and their Spark types.
TYPED_FLOW_COLUMNS: dict[str, str] = {
    "dur": "float",
    "sbytes": "int",
    "dbytes": "int",
    "label": "int",
    "stime": "double",
    "ltime": "double",
}

# Text accepted as a number: optional spaces, sign and digits; floating types
# also accept a fraction and an exponent.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

NORMAL_CATEGORY = "Normal"


def _parsed_sql(name: str, target: str) -> str:
    return f"try_cast(trim(`{name}`) AS {target})"


def converts_sql(name: str, target: str) -> str:
    """SQL condition: the non-NULL text of ``name`` converts to ``target`` (NULL where it is NULL).

    The pattern is tested first, so only number-shaped text is ever cast.
    """
    parsed = _parsed_sql(name, target)
    if target in ("int", "bigint", "smallint"):
        return f"(`{name}` RLIKE {sql_string(INTEGER_TEXT)} AND {parsed} IS NOT NULL)"
    return (
        f"(`{name}` RLIKE {sql_string(DECIMAL_TEXT)} AND {parsed} IS NOT NULL "
        f"AND abs({parsed}) < double('inf'))"
    )


def converts(name: str, target: str) -> Column:
    """True where the non-NULL text of ``name`` converts to ``target`` (NULL where it is NULL)."""
    return F.expr(converts_sql(name, target))


def checked_cast_sql(name: str, target: str) -> str:
    """SQL expression: text ``name`` cast to ``target``; NULL stays NULL, any other bad value fails the job."""
    message = sql_string(f"flow cleaning: column {name} holds a value that is not a {target}: ")
    return (
        f"CASE WHEN `{name}` IS NULL THEN CAST(NULL AS {target}) "
        f"WHEN {converts_sql(name, target)} THEN {_parsed_sql(name, target)} "
        f"ELSE CAST(raise_error(concat({message}, `{name}`)) AS {target}) END"
    )


def checked_cast(name: str, target: str) -> Column:
    """Cast text ``name`` to ``target``; NULL stays NULL and any other bad value fails the job."""
    return F.expr(checked_cast_sql(name, target)).alias(name)


def retype(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Give the named columns new types at once, in place; one bad value fails the whole change.

    The projection goes to Spark as SQL expressions, so it is built in one call.
    """
    return df.selectExpr(
        *[f"{checked_cast_sql(c, types[c])} AS `{c}`" if c in types else f"`{c}`" for c in df.columns]
    )


def fill_null(df: DataFrame, column: str, value: str) -> DataFrame:
    """Replace NULL in ``column`` with ``value``; empty or blank text is kept."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def clean_flows(raw: DataFrame) -> DataFrame:
    """The cleaned flow table every report reads: six typed columns and filled categories.

    ``raw`` holds the 49 text columns with missing-value tokens already NULL.
    Row count and column order are kept. One projection, built in one call.
    """

    def cleaned(c: str) -> str:
        if c in TYPED_FLOW_COLUMNS:
            return f"{checked_cast_sql(c, TYPED_FLOW_COLUMNS[c])} AS `{c}`"
        if c == "attack_cat":
            return f"coalesce(`attack_cat`, {sql_string(NORMAL_CATEGORY)}) AS `attack_cat`"
        return f"`{c}`"

    return raw.selectExpr(*[cleaned(c) for c in raw.columns])


def flow_quality_audit(raw: DataFrame) -> DataFrame:
    """Missing and unconvertible values per typed column, before cleaning.

    One row per column among the six typed columns and ``attack_cat``:
    ``column_name``, ``total_rows``, ``null_count`` and ``invalid_count`` (values
    that cleaning would reject). One aggregation pass with partial aggregates.
    """
    audited = list(TYPED_FLOW_COLUMNS) + ["attack_cat"]
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name in audited:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        if name in TYPED_FLOW_COLUMNS:
            bad = F.col(name).isNotNull() & ~converts(name, TYPED_FLOW_COLUMNS[name])
            aggs.append(F.count_if(bad).alias(f"{name}__invalid"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{name}__invalid"))
    counts = raw.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__null").alias("null_count"),
                    F.col(f"{name}__invalid").alias("invalid_count"),
                )
                for name in audited
            ]
        )
    ).alias("audit")
    return counts.select("total_rows", per_column).select(
        "audit.column_name",
        "total_rows",
        F.col("audit.null_count").cast("bigint").alias("null_count"),
        F.col("audit.invalid_count").cast("bigint").alias("invalid_count"),
    )


def duplicate_audit(df: DataFrame) -> DataFrame:
    """Exact repeats over all columns: total, distinct, surplus copies, rows with copies.

    NULL equals NULL here, as in grouping. Rows are grouped by the SHA-256 digest
    of all their fields, so only a digest and a count travel for each row, however
    wide it is and however many rows have copies. Each field goes into the digest
    with its length, so different rows never give the same text to digest.
    """
    fields = []
    for name in df.columns:
        text = F.col(name).cast("string")
        fields.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    different = df.groupBy(F.unhex(F.sha2(F.concat(*fields), 256)).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    return different.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("rows_with_copies"),
    ).select("total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"), "rows_with_copies")
