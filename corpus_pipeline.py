"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the input tables. All but the last return documents
with the same columns. :func:`run` stores every stage's result as Parquet and
reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm import jaccard_join, mixing, packing, quality_crf, secret_scan
from flowmart.llm.storage import stored_once
from flowmart.sources.store import read_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, accepts.

    NULL and empty texts are scored as empty ones; repeated rows are judged alike.
    """
    model = quality_crf.train_quality_model(docs, read_input(spark, tables_dir, "labels"))
    return docs.where(quality_crf.quality_score(model, F.col("text")) >= quality_crf.KEEP_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near-duplicates.

    Rows that share an id but not the text are judged apart. Rows that repeat
    both stay once. Rows without an id all stay, as nothing tells them from each
    other.
    """
    row = ["doc_id", "text_id"]
    found = stored_once(jaccard_join.similar_documents(docs), "near-duplicates")
    surplus = found.where("NOT kept").select(*row)
    # Stored, so that its size is known: ids rarely repeat, and the second read of the documents then needs no shuffle.
    repeated = stored_once(
        found.where("kept AND doc_id IS NOT NULL").groupBy(*row).count().where("count > 1").select(*row), "repeated-rows"
    )
    # The whole row travels as one, so none of its columns can clash with those that tell rows apart.
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"), jaccard_join.text_id(F.col("text")).alias("text_id"))
    single = keyed.join(surplus.union(repeated), row, "left_anti")
    once = keyed.join(repeated, row, "left_semi").dropDuplicates(row)
    return single.unionByName(once).select("doc.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret and ``n_chars`` counted anew where there was one."""
    # The other columns travel as one, so none can clash with those that scanning adds.
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    scanned = secret_scan.scan_secrets(docs.select("text", "n_chars", F.struct(*others).alias("others")))
    clean = secret_scan.redact(scanned.withColumn("found", F.size("findings") > 0))
    chars = F.when(F.col("found"), F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", chars).select("text", "n_chars", "others.*").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn, and some repeated, so that sources meet their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences: where each piece comes from and belongs, and its token ids."""
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", remove_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir`` and return the packed pieces."""
    docs = read_input(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored_once(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
