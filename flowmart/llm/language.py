"""Language identification in two steps: the language family, then the language within it.

Texts become hashed counts of three-byte sequences. One set of linear support
vector machines tells families apart; within each family another set, one
machine per pair of languages, separates its close relatives.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.linear_svm import OneVersusOne
from flowmart.sources.store import read_input

# Family of common language codes; a language that is missing here is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
UNDETERMINED = "und"
DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 500

_SPACED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, set(text)))


def trigram_features(text: str) -> np.ndarray:
    """Square roots of hashed byte-trigram counts, scaled to length one. All of ``text`` counts."""
    b = _SPACED[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    x = np.sqrt(np.bincount(code, minlength=DIMENSIONS)[:DIMENSIONS].astype(np.float32))
    return x / max(float(np.linalg.norm(x)), 1e-9)


class LanguageModel:
    """The family machines and, per family, the machines between its languages."""

    def __init__(self, x: np.ndarray, langs: list[str], families: Mapping[str, str] = FAMILIES):
        of = [families.get(v, v) for v in langs]
        self.families = OneVersusOne(x, of)
        self.within = {}
        for family in set(of):
            rows = [i for i, f in enumerate(of) if f == family]
            self.within[family] = OneVersusOne(x[rows], [langs[i] for i in rows])

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence from 0 to 1; ``und`` with 0 for a text without letters."""
        if not text or not has_letter(text):
            return UNDETERMINED, 0.0
        x = trigram_features(text)
        family, sure = self.families.predict(x)
        lang, also = self.within[family].predict(x)
        return lang, sure * also


def train_language_model(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, families: Mapping[str, str] = FAMILIES
) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each ``lang``, the sample's only bound; None without any usable text.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows lacking text or
    language teach nothing. The sample is picked by a hash of ``doc_id``, so
    reruns agree, and the driver receives features of fixed size, not texts.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("language")), F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_features(t).tobytes() if has_letter(t) else None)

    sample = usable.where(place < share[F.col("lang")]).select("doc_id", "lang", features("text").alias("x"))
    rows = sorted((r for r in sample.collect() if r["x"]), key=lambda r: (r["lang"], str(r["doc_id"])))
    if not rows:
        return None
    return LanguageModel(np.array([np.frombuffer(r["x"], np.float32) for r in rows]), [r["lang"] for r in rows], families)


def predicted_language(model: LanguageModel | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` for a text column; without a model every text is ``und``."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(t) if model else (UNDETERMINED, 0.0) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score"])

    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from ``text`` alone; columns with those names are replaced."""
    found = docs.withColumn("__found", predicted_language(model, F.col("text")))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
