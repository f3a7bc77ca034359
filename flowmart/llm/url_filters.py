"""URL allow and block rules matched as host-suffix and path-prefix expressions.

Each distinct host and path is expanded into the few expressions that a rule
could equal, and these meet the rules in an equi-join on a 32-bit hash prefix.
The full digest then confirms a match, and the longest rule wins. Work grows
with distinct addresses times the shapes that rules have, not with the number
of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.sources.store import read_input

# host, path prefix, verdict
DOMAIN_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DEFAULT_VERDICT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules=DOMAIN_RULES) -> DataFrame:
    """``rules`` as a table of ``rule_host``, ``rule_path`` and ``rule_verdict``."""
    rows = [F.struct(*(F.lit(v).alias(n) for v, n in zip(r, ("rule_host", "rule_path", "rule_verdict")))) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://``."""
    marker = F.instr(url, "://")
    rest = F.when(marker > 0, url.substr(marker + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    after = rest.substr(F.length(host) + 1, F.length(rest))
    return F.translate(host, UPPER, LOWER), F.regexp_extract(after, r"^[^?#]*", 0)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of its ``url``.

    A rule fits its host and all subdomains when the path starts with the
    rule's. The longest fitting rule wins; at equal length the one with the
    longer host, then ``block`` before ``allow``. Without a rule the verdict is
    ``default`` and ``rule`` is NULL. A NULL url has an empty host and path.
    Columns of ``pages`` with those four names are replaced; rules with a NULL
    host, path or verdict are ignored; repeated rows are each judged.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").select("*", host.alias("host"), path.alias("path"))
    kept = rules.dropna(subset=["rule_host", "rule_path", "rule_verdict"]).select(
        F.translate("rule_host", UPPER, LOWER).alias("rule_host"), "rule_path", "rule_verdict"
    )
    kept = kept.groupBy("rule_host", "rule_path").agg(F.max("rule_verdict").alias("rule_verdict"))
    kept = kept.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
    kept = kept.withColumn("short", _prefix(F.col("digest")))

    # The shapes of rules (labels in the host, characters in the path): bounded by the lengths a URL can have.
    shapes = kept.agg(
        F.collect_set(F.struct(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars")))
    ).scalar()
    address = pages.select("host", "path").distinct()
    expression = F.struct(
        F.expr("substring_index(host, '.', -shape.labels)").alias("suffix"),
        F.substring(F.col("path"), F.lit(1), F.col("shape.chars")).alias("prefix"),
    )
    expanded = (
        address.select("host", "path", F.explode(shapes).alias("shape"))
        .where((F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.chars")))
        .select("host", "path", expression.alias("e"))
        .withColumn("full", _digest(F.col("e.suffix"), F.col("e.prefix")))
        .withColumn("short", _prefix(F.col("full")))
    )
    fits = (F.col("full") == F.col("digest")) & (F.col("e.suffix") == F.col("rule_host")) & (F.col("e.prefix") == F.col("rule_path"))
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict",
    )
    best = expanded.join(kept, "short").where(fits).groupBy("host", "path").agg(F.max(rank).alias("__best"))
    return pages.join(best, ["host", "path"], "left").select(
        *(c for c in pages.columns), F.col("__best.rule").alias("rule"),
        F.coalesce("__best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def url_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page of ``pages`` by the rule list."""
    pages = read_input(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
