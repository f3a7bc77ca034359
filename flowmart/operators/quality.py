"""Data-quality checks of declared table rules, as Spark jobs that return the violations.

Each check returns one row per violation and names the table, the row and the
rule, so it can be counted, joined back or written out. Row-level checks scan
each table once, emitting a row per broken rule with ``explode`` (no shuffle).
Key checks group by the key with map-side partial counts, so a key held by a
third of the rows is combined before the shuffle. Reference checks are
anti-joins of the child rows against the parent keys; the adaptive planner
broadcasts a small parent and splits a skewed child partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.sources.shop import SHOP_SPECS, UUID_PATTERN, TableSpec


class ConstraintViolation(Exception):
    """Raised when a batch or table breaks a declared rule."""


def _explode_labels(df: DataFrame, spec: TableSpec, labelled: list[Column], label: str) -> DataFrame:
    """One row per (row, label) where the label expression is not NULL."""
    if not labelled:
        return None
    hits = F.filter(F.array(*labelled), lambda x: x.isNotNull())
    return (
        df.select(spec.row_ref().alias("row_ref"), hits.alias("hits"))
        .where(F.size("hits") > 0)
        .select(F.lit(spec.name).alias("table_name"), "row_ref", F.explode("hits").alias(label))
    )


def null_violations(tables: dict[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """NULL in required columns: ``table_name``, ``row_ref``, ``column_name``."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        labelled = [F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]
        part = _explode_labels(df, spec, labelled, "column_name")
        if part is not None:
            parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def check_violations(tables: dict[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """Broken value rules (a NULL result passes): ``table_name``, ``row_ref``, ``rule``."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        labelled = [F.when(~predicate(), F.lit(rule)) for rule, predicate in spec.rules.items()]
        part = _explode_labels(df, spec, labelled, "rule")
        if part is not None:
            parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def _key_text(column: str, lower: bool) -> Column:
    text = F.col(column).cast("string")
    return F.lower(text) if lower else text


def key_violations(tables: dict[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """Key values held by two or more rows (NULL key parts skipped).

    Columns: ``table_name``, ``key_columns``, ``key_value`` (order ids
    lower-cased, composite parts joined with '/'), ``occurrences``.
    """
    parts = []
    for name, df in tables.items():
        for key in specs[name].unique_keys:
            present = reduce(lambda acc, c: acc & F.col(c).isNotNull(), key.columns, F.lit(True))
            value = F.concat_ws("/", *[_key_text(c, c in key.ignore_case) for c in key.columns])
            parts.append(
                df.where(present)
                .groupBy(value.alias("key_value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit(key.label).alias("key_columns"),
                    "key_value",
                    "occurrences",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def orphans(child: DataFrame, parent: DataFrame, column: str, parent_column: str = "id", ignore_case: bool = False) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent_column`` of ``parent``."""
    key = (lambda c: F.lower(F.col(c))) if ignore_case else (lambda c: F.col(c))
    parent_keys = (
        parent.select(key(parent_column).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    )
    return child.where(F.col(column).isNotNull()).join(
        parent_keys, key(column) == F.col("__parent_key"), "left_anti"
    )


def keys_found(table: DataFrame, table_keys: list[Column], probe: DataFrame, probe_keys: list[Column]) -> DataFrame:
    """The distinct non-NULL keys of ``probe`` that occur in ``table`` (columns ``__key0``, ``__key1``, ...).

    Meant for a small probe (a batch) against a large table: adaptive execution
    measures the probe's distinct keys and broadcasts them when they are few
    bytes, so that the table is filtered in place; otherwise both are shuffled.
    """
    names = [f"__key{i}" for i in range(len(probe_keys))]
    present = reduce(lambda acc, n: acc & F.col(n).isNotNull(), names, F.lit(True))
    wanted = probe.select(*[k.alias(n) for k, n in zip(probe_keys, names)]).where(present).distinct()
    return table.select(*[k.alias(n) for k, n in zip(table_keys, names)]).join(wanted, names, "left_semi").distinct()


def batch_orphans(
    batch: DataFrame, parent: DataFrame, column: str, parent_column: str = "id", ignore_case: bool = False
) -> DataFrame:
    """Like :func:`orphans`, for a small ``batch`` against a large ``parent``: the parent is only filtered."""
    key = (lambda c: F.lower(F.col(c))) if ignore_case else (lambda c: F.col(c))
    found = keys_found(parent, [key(parent_column)], batch, [key(column)])
    return batch.where(F.col(column).isNotNull()).join(found, key(column) == F.col("__key0"), "left_anti")


def reference_violations(tables: dict[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """References to no parent: ``table_name``, ``row_ref``, ``column_name``, ``missing_value``."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        for fk in spec.foreign_keys:
            if fk.parent not in tables:
                continue
            parts.append(
                orphans(df, tables[fk.parent], fk.column, fk.parent_column, fk.ignore_case).select(
                    F.lit(name).alias("table_name"),
                    spec.row_ref().alias("row_ref"),
                    F.lit(fk.column).alias("column_name"),
                    F.col(fk.column).cast("string").alias("missing_value"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def _outside_decimal(column: str, precision: int, scale: int) -> Column:
    value = F.col(column).cast("decimal(38,10)")
    too_wide = F.abs(value) >= F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    too_fine = value != F.round(value, scale)
    return too_wide | too_fine


def type_violations(tables: dict[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """Values outside declared type bounds: ``table_name``, ``row_ref``, ``column_name``, ``rule``.

    Rules: ``name_length`` (more code points than allowed), ``amount_range``
    (more digits than the declared decimal allows) and ``uuid_shape``.
    """
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        labelled = []
        for c, limit in spec.max_text_length.items():
            labelled.append(F.when(F.length(F.col(c)) > limit, F.struct(F.lit(c).alias("c"), F.lit("name_length").alias("r"))))
        for c, (p, s) in spec.decimal_bounds.items():
            labelled.append(F.when(_outside_decimal(c, p, s), F.struct(F.lit(c).alias("c"), F.lit("amount_range").alias("r"))))
        for c in spec.uuid_columns:
            labelled.append(F.when(~F.col(c).rlike(UUID_PATTERN), F.struct(F.lit(c).alias("c"), F.lit("uuid_shape").alias("r"))))
        if not labelled:
            continue
        part = _explode_labels(df, spec, labelled, "hit")
        parts.append(part.select("table_name", "row_ref", F.col("hit.c").alias("column_name"), F.col("hit.r").alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def row_level_labels(spec: TableSpec) -> list[Column]:
    """Per row, one (check, detail) struct for each broken row-level rule, NULL otherwise."""

    def label(condition: Column, check: str, detail: str) -> Column:
        return F.when(condition, F.struct(F.lit(check).alias("check"), F.lit(detail).alias("detail")))

    labels = [label(F.col(c).isNull(), "not_null", c) for c in spec.required]
    labels += [label(~predicate(), "predicate", rule) for rule, predicate in spec.rules.items()]
    labels += [label(F.length(F.col(c)) > limit, "type_bounds", c) for c, limit in spec.max_text_length.items()]
    labels += [label(_outside_decimal(c, p, s), "type_bounds", c) for c, (p, s) in spec.decimal_bounds.items()]
    labels += [label(~F.col(c).rlike(UUID_PATTERN), "type_bounds", c) for c in spec.uuid_columns]
    return labels


def quality_audit(tables: dict[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """Violations per (check, table, detail) over all five checks; groups with none are absent.

    The row-level checks (required columns, value rules, type bounds) share
    one scan per table; key and reference checks add their own aggregation
    and anti-join. Counts are summed with map-side partial aggregates.
    """
    frames = []
    for name, df in tables.items():
        labels = row_level_labels(specs[name])
        if labels:
            hits = F.filter(F.array(*labels), lambda x: x.isNotNull())
            frames.append(
                df.select(F.explode(hits).alias("hit")).select(
                    F.col("hit.check").alias("check_name"), F.lit(name).alias("table_name"), F.col("hit.detail").alias("detail")
                )
            )
    frames.append(
        key_violations(tables, specs).select(
            F.lit("unique").alias("check_name"), "table_name", F.col("key_columns").alias("detail")
        )
    )
    frames.append(
        reference_violations(tables, specs).select(
            F.lit("foreign_key").alias("check_name"), "table_name", F.col("column_name").alias("detail")
        )
    )
    return (
        reduce(DataFrame.unionByName, frames)
        .groupBy("check_name", "table_name", "detail")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def enforce(violations: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` if ``violations`` has any row (reads at most one row)."""
    first = violations.limit(1).collect()
    if first:
        raise ConstraintViolation(f"{what}: {first[0].asDict()}")
