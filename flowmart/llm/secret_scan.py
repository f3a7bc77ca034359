"""Secret scanning through an incremental ledger of blobs.

Every version of every text is addressed by the SHA-256 of its content. The
ledger records which rule versions have been applied to which blob and what
they found, so a run scans each distinct text once, and only for rules it has
not seen. Findings are then joined back to every row that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.sources.store import append_rows, create_if_absent, new_run_dir, read_input


@dataclass(frozen=True)
class Rule:
    """Finds matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    A text that holds none of ``needles``, ignoring case, can't match and is skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    needles: tuple[str, ...] = ()
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: str, lower: str) -> Iterator[tuple[int, int]]:
        if self.needles and not any(n in lower for n in self.needles):
            return
        for m in re.finditer(self.pattern, text):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.start(), m.end()


# From the first line of a private key to its last; without that, to where lines of base64 end. Line breaks may be
# written as escapes, as in JSON, or have become spaces.
PRIVATE_KEY = r"""(?x)
    -----BEGIN\x20([A-Z\x20]{0,20})PRIVATE\x20KEY-----
    (?: (?:(?!-----BEGIN\x20)[\s\S])*?-----END\x20\1PRIVATE\x20KEY-----
      | (?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info):\x20?[\w,-]++)*+
        (?: (?:\s|\\[nr])*+[A-Za-z0-9+/=]{24,}+
          | (?:\r?\n|(?:\\r)?\\n)[\x20\t]*+[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n"']|\\[nr]|\Z)) )*+
    )"""

BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=8, needles=("password", "passwd", "secret", "token", "api_key", "apikey"),
    ),
    # The minimum lengths are part of these patterns: a shorter run holds no longer match.
    Rule("access", r"AKIA[A-Z0-9]{12,}", needles=("akia",)),
    Rule("hex", r"[0-9a-f]{32,}"),
)
EXTRA_RULES = (
    Rule("private_key", PRIVATE_KEY, needles=("private key-----",), version=2),
    # Starts only where a run of token characters does, so that no run is read twice.
    Rule(
        "web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
        needles=("eyj",), version=2,
    ),
)
RULES = BASE_RULES + EXTRA_RULES

_FINDINGS = "array<struct<start:bigint,kind:string,end:bigint>>"
_LEDGER = f"blob binary, rules array<string>, findings {_FINDINGS}"
_FINDING_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))


def blob_id(text: Column) -> Column:
    """Address of a text by content; NULL is the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply to each blob the rules named in its ``missing`` column."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                piece = batch.slice(at, 1024)
                found = []
                for text, missing in zip(piece.column(1).to_pylist(), piece.column(2).to_pylist()):
                    text, wanted = text or "", set(missing)
                    lower = text.lower()
                    found.append([
                        {"start": a, "kind": r.kind, "end": b} for r in rules if r.key in wanted for a, b in r.spans(text, lower)
                    ])
                yield pa.RecordBatch.from_arrays(
                    [pc.cast(piece.column(0), pa.binary()), piece.column(2), pa.array(found, _FINDING_TYPE)],
                    ["blob", "rules", "findings"],
                )

    return blobs.select("blob", "text", "missing").mapInArrow(scan, _LEDGER)


def update_ledger(texts: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` has not seen, append it there, and return the ledger.

    ``texts`` has one ``text`` column value per version of a file or document.
    Only texts that some rule version has not been applied to reach the
    scanner, each once however many rows hold it.
    """
    spark = texts.sparkSession
    create_if_absent(spark.createDataFrame([], _LEDGER), ledger_path)
    seen = spark.read.schema(_LEDGER).parquet(ledger_path).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    blobs = texts.select(blob_id(F.col("text")).alias("blob"), "text").dropDuplicates(["blob"])
    every = F.array(*(F.lit(r.key) for r in rules))
    missing = F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))
    unseen = blobs.join(seen, "blob", "left").withColumn("missing", missing).where(F.size("missing") > 0)
    append_rows(_scan(unseen, rules), ledger_path)
    return spark.read.schema(_LEDGER).parquet(ledger_path)


def findings_by_blob(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``blob`` and its ``findings`` by the given rule versions, for blobs that have any, in order of start and rule."""
    # A kind is stored once per rule version, so runs of a superseded version are left out as a whole.
    current = F.array(*(F.lit(r.key) for r in rules))
    place = F.create_map(*(F.lit(v) for i, r in enumerate(rules) for v in (r.kind, i)))
    hits = ledger.where(F.size("findings") > 0).select("blob", "rules", F.explode("findings").alias("f"))
    versions = F.filter("rules", lambda k: F.substring_index(k, "@", 1) == F.col("f.kind"))
    hits = hits.where(F.array_contains(current, F.element_at(versions, 1)))
    found = F.struct(F.col("f.start").alias("start"), place[F.col("f.kind")].alias("place"), F.col("f.end").alias("end"), F.col("f.kind").alias("kind"))
    return hits.groupBy("blob").agg(F.array_sort(F.collect_set(found)).alias("findings"))


def scan_secrets(docs: DataFrame, ledger_path: str | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``findings``: start, rule place, end (exclusive, in code points) and kind of every secret.

    With the same ``ledger_path`` a later run scans only new texts and rule
    versions; by default the ledger starts empty in the shared folder. A NULL
    text is empty and has no findings; rows that repeat a text share its
    findings; a column named ``findings`` is replaced.
    """
    path = ledger_path or new_run_dir(docs.sparkSession, "secret-ledger")
    found = findings_by_blob(update_ledger(docs.select("text"), path, rules), rules)
    keyed = docs.drop("findings").withColumn("__blob", blob_id(F.col("text")))
    joined = keyed.join(found.withColumnRenamed("blob", "__blob"), "__blob", "left").drop("__blob")
    empty = F.array().cast(found.schema["findings"].dataType)
    return joined.withColumn("findings", F.coalesce("findings", empty))


def without_spans(text: str, spans: Iterable[tuple[int, int]], mark: str) -> str:
    """``text`` with ``mark`` in place of each span; spans go by start, and overlapping ones become one."""
    pieces, at = [], 0
    for start, end in spans:
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """Scanned ``docs`` with every found span replaced by ``mark``; overlapping spans become one."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_spans(t, zip(a, b), mark) for t, a, b in zip(texts, starts, ends)], dtype=object)

    found = F.size("findings") > 0
    # Only texts with findings go to Python.
    changed = clean(F.when(found, F.col("text")), F.col("findings.start"), F.col("findings.end"))
    return docs.withColumn("text", F.coalesce(changed, "text")).drop("findings")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts per base kind, a digest of the base spans, and all spans."""
    found = scan_secrets(read_input(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "findings")
    base = F.filter("findings", lambda f: f["place"] < len(BASE_RULES))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(r.kind) for r in BASE_RULES),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("findings")).alias("spans"),
    )
