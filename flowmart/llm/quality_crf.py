"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its own features and those of the lines next to it
score the two labels, and a transition score ties neighbouring labels. The
forward-backward algorithm gives every line's probability of being good; their
mean, weighted by line length, is turned into the document's score.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.sources.store import read_input

SAMPLE_PER_CLASS = 1500
KEEP_SCORE = 0.7
# Lines of a document that fitting uses at most, from its middle. Scores always take all lines.
LINES_TO_FIT = 2000

_CLASSES = np.zeros((256, 6), np.float32)
_CLASSES[list(range(65, 91)), 0] = 1  # capital letters
_CLASSES[[*range(97, 123), *range(128, 256)], 1] = 1  # other letters
_CLASSES[48:58, 2] = 1  # digits
_CLASSES[[9, 32], 3] = 1  # blanks
_CLASSES[[ord(c) for c in ".,;:'\"()-"], 4] = 1  # ordinary punctuation
_CLASSES[[ord(c) for c in "!#$%&*+/<=>?@[\\]^_`{|}~"], 5] = 1  # marks and markup
WIDTH = 12


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line of ``text`` and the lines' lengths in bytes."""
    lines = text.split("\n")
    raw = np.frombuffer((text + "\n").encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(raw == 10) + 1
    starts = np.concatenate(([0], ends[:-1]))
    length = (ends - starts - 1).astype(np.float32)
    x = np.zeros((len(lines), WIDTH), np.float32)
    for k in range(_CLASSES.shape[1]):  # the line feed belongs to no class
        x[:, k] = np.add.reduceat(_CLASSES[raw, k], starts) / np.maximum(length, 1.0)
    words = [line.split() for line in lines]
    count = np.array([len(w) for w in words], np.float32)
    some = np.maximum(count, 1.0)
    x[:, 6] = count == 0
    x[:, 7] = (count - [len(set(w)) for w in words]) / some  # words that the line has had before
    x[:, 8] = np.array([sum(map(eq, w, islice(w, 1, None))) for w in words], np.float32) / some  # the same word twice running
    x[:, 9] = np.minimum(1.0, x[:, 5] * 5.0)
    x[:, 10] = np.minimum(length / some, 20.0) / 10.0
    x[:, 11] = np.log1p(count) / 5.0
    return x, np.maximum(length, 1.0)


def with_neighbours(x: np.ndarray) -> np.ndarray:
    """Each line's features followed by those of the line before and the line after, and a constant."""
    none = np.zeros((1, x.shape[1]), x.dtype)
    return np.hstack([x, np.vstack([none, x[:-1]]), np.vstack([x[1:], none]), np.ones((len(x), 1), x.dtype)])


def marginals(scores: Sequence[np.ndarray], tie: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Per document the lines' probabilities of being good, and its expected number of equal neighbours.

    ``scores`` holds each line's score of good over bad. Documents advance
    together, longest first, so a step works on all that have such a line.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    sizes = np.array([len(scores[i]) for i in order])
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    offsets = np.concatenate(([0], np.cumsum(active)))
    unary = np.empty(int(offsets[-1]))
    for row, i in enumerate(order):
        unary[offsets[: sizes[row]] + row] = scores[i]
    # log-odds recursions: f is the forward message of good over bad, b the backward one
    forward, backward = np.empty_like(unary), np.zeros_like(unary)
    previous = np.zeros(0)
    for t in range(longest):
        at = slice(offsets[t], offsets[t] + active[t])
        if t:
            good = previous[: active[t]]
            to_good = np.logaddexp(good + tie, 0.0)
            to_bad = np.logaddexp(good, tie)
            forward[at] = unary[at] + to_good - to_bad
        else:
            forward[at] = unary[at]
        previous = forward[at]
    equal = np.zeros(len(scores))
    for t in range(longest - 2, -1, -1):
        n = active[t + 1]
        here, after = slice(offsets[t], offsets[t] + n), slice(offsets[t + 1], offsets[t + 1] + n)
        later = unary[after] + backward[after]
        backward[here] = np.logaddexp(later + tie, 0.0) - np.logaddexp(later, tie)
        both = np.logaddexp(forward[here] + later + tie, tie)
        other = np.logaddexp(forward[here], later)
        equal[:n] += 1.0 / (1.0 + np.exp(np.clip(other - both, -50, 50)))
    good = 1.0 / (1.0 + np.exp(-np.clip(forward + backward, -50, 50)))
    out: list[np.ndarray] = [np.zeros(0)] * len(scores)
    for row, i in enumerate(order):
        out[i] = good[offsets[: sizes[row]] + row]
    per_document = np.zeros(len(scores))
    per_document[order] = equal
    return out, per_document


class QualityModel:
    """Weights of the field, and the curve from mean line quality to a document's probability of being good."""

    def __init__(self, docs: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], steps: int = 300):
        x = [with_neighbours(f) for f, _ in docs]
        sizes = np.array([len(f) for f in x])
        stacked = np.vstack(x).astype(np.float64)
        self.scale = np.append(np.maximum(stacked[:, :-1].std(axis=0), 0.05), 1.0)
        stacked /= self.scale
        cuts = np.cumsum(sizes)[:-1]
        # Lines carry their document's label; documents weigh the same whatever their length, and so do both labels.
        labels = np.array(labels, float)
        weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum()) / sizes
        y, line_weight = np.repeat(labels, sizes), np.repeat(weight, sizes)
        self.weights, self.tie = np.zeros(stacked.shape[1]), 0.0
        first, second = np.zeros(stacked.shape[1] + 1), np.zeros(stacked.shape[1] + 1)
        for step in range(1, steps + 1):  # Adam on the penalised likelihood
            good, equal = marginals(np.split(stacked @ self.weights, cuts), self.tie)
            gradient = np.append(stacked.T @ ((y - np.concatenate(good)) * line_weight), weight @ (sizes - 1 - equal))
            gradient -= 1e-4 * np.append(self.weights, self.tie)
            first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
            change = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.weights, self.tie = self.weights + change[:-1], float(np.clip(self.tie + change[-1], 0.0, 2.0))
        self.slope, self.shift = 1.0, 0.0
        self._fit_curve(self._means(docs), labels)

    def _means(self, docs: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        good, _ = marginals([(with_neighbours(f) / self.scale) @ self.weights for f, _ in docs], self.tie)
        return np.array([float((g * n).sum() / n.sum()) for g, (_, n) in zip(good, docs)])

    def _fit_curve(self, means: np.ndarray, labels: np.ndarray) -> None:
        x = np.column_stack([means, np.ones(len(means))])
        w = np.zeros(2)
        for _ in range(50):  # Newton steps of a logistic regression on one number
            p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-4 * np.eye(2)
            w = w + np.clip(np.linalg.solve(hessian, x.T @ (labels - p) / len(x) - 1e-4 * w), -5, 5)
        self.slope, self.shift = max(float(w[0]), 1e-3), float(w[1])

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is good; NULL counts as empty."""
        if not len(texts):
            return np.zeros(0)
        means = self._means([line_features(t or "") for t in texts])
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * means + self.shift, -50, 50)))


def _middle(features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start = max(0, len(lengths) - LINES_TO_FIT) // 2
    return features[start : start + LINES_TO_FIT], lengths[start : start + LINES_TO_FIT]


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel | None:
    """Fit on about ``per_class`` documents of each label, with :data:`LINES_TO_FIT` lines of each at most; None unless both labels occur.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; NULL teaches nothing).
    The sample is picked by a hash of ``doc_id``, so reruns agree.
    """
    usable = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("quality")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("quality") == 1, min(1.0, per_class / counts[1])).otherwise(min(1.0, per_class / counts[0]))

    @F.pandas_udf("features binary, lengths binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = [_middle(*line_features(t or "")) for t in texts]
        return pd.DataFrame({"features": [x.tobytes() for x, _ in rows], "lengths": [n.tobytes() for _, n in rows]})

    # The sampled labels are bounded by per_class, so they are sent to the documents, not the other way round.
    sample = docs.select("doc_id", "text").join(F.broadcast(usable.where(place < share)), "doc_id")
    rows = sample.select("doc_id", "quality", features("text").alias("f")).collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["quality"], r["f"]["features"]))
    if len({r["quality"] for r in rows}) < 2:
        return None
    parsed = [
        (np.frombuffer(r["f"]["features"], np.float32).reshape(-1, WIDTH), np.frombuffer(r["f"]["lengths"], np.float32)) for r in rows
    ]
    return QualityModel(parsed, [r["quality"] for r in rows])


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Quality of a text column from 0 to 1; 1 for every text without a model."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(1.0, index=texts.index)
        parts = [model.score(texts.iloc[at : at + 128].tolist()) for at in range(0, len(texts), 128)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score.asNondeterministic()(text)


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from 0.7 up) from ``text`` alone; such columns are replaced."""
    scored = docs.withColumn("score", quality_score(model, F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality_model(docs, read_input(spark, tables_dir, "labels").where(~held_out))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
