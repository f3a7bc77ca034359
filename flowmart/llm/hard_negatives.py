"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

Vectors are filed by length, so that an anchor skips all vectors too short to
reach the score it needs. Within such a bucket every coordinate has its own
sorted list of values. The score needed gives, for each of the anchor's largest
coordinates, the range that a vector's value must lie in; the vectors that lie
in all these ranges are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmart.llm.embedding_dedup import parsed_vectors
from flowmart.llm.grouping import cross_blocks, map_groups
from flowmart.llm.storage import stored_once

POSITIVES = 5
NEGATIVES = 10
# A negative scores from LEAST to MOST percent of the positive.
LEAST, MOST = 30, 90
BLOCK = 8192
# Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
# Lengths in a bucket differ by a quarter at most.
BUCKETS_PER_DOUBLING = 4
ZERO_BUCKET = -(1 << 20)
# Allows for rounding where a range is worked out; scores themselves are not rounded.
SLACK = 1e-9


def _filed(vectors: DataFrame) -> DataFrame:
    """Usable rows with their vector as bytes, its ``width``, ``norm`` and length ``bucket``."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                piece = batch.slice(at, 1024)
                rows = []
                for i, label, v in zip(*(piece.column(c) for c in range(3))):
                    if not (i.is_valid and label.is_valid and v.is_valid):
                        continue
                    x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if len(x) and np.isfinite(x).all():
                        top = np.abs(x).max()
                        norm = float(top * np.linalg.norm(x / top)) if top else 0.0
                        rows.append((i.as_py(), label.as_py(), x.tobytes(), len(x), norm))
                ids, labels, data, widths, norms = zip(*rows) if rows else [()] * 5
                norms = np.array(norms, np.float64)
                with np.errstate(divide="ignore"):
                    level = np.where(norms > 0, np.floor(np.log2(norms) * BUCKETS_PER_DOUBLING), ZERO_BUCKET)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(data, pa.binary()), pa.array(widths, pa.int32()),
                     pa.array(np.nan_to_num(level, posinf=1 << 20).astype(np.int32)), pa.array(norms)],
                    ["vec_id", "label", "vector", "width", "bucket", "norm"],
                )

    given = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding")
    return given.mapInArrow(file, "vec_id bigint, label bigint, vector binary, width int, bucket int, norm double")


class CoordinateLists:
    """The vectors of one block with, for each coordinate asked for, their directions' values in order."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self.norms = np.linalg.norm(x, axis=1)
        self.longest = float(self.norms.max())
        self.unit = x / np.where(self.norms > 0, self.norms, 1.0)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the vectors by their value along ``coordinate``, and these values."""
        if coordinate not in self.lists:
            order = np.argsort(self.unit[:, coordinate], kind="stable")
            self.lists[coordinate] = order, self.unit[order, coordinate]
        return self.lists[coordinate]

    def focus(self, anchor: np.ndarray) -> np.ndarray:
        """The coordinates in which ``anchor`` is largest, that one first."""
        return np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]

    def first(self, anchor: np.ndarray, count: int) -> np.ndarray:
        """``count`` vectors at the end of the list on which the anchor's largest coordinate lies."""
        coordinate = self.focus(anchor)[0]
        order, _ = self.list(coordinate)
        return order[-count:] if anchor[coordinate] > 0 else order[:count]

    def reaching(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """All vectors that may score ``least`` or more with ``anchor``, and few others, in their given order."""
        length = float(np.linalg.norm(anchor))
        if least <= 0 or not length or not np.isfinite(length * self.longest):
            return np.arange(len(self.x))
        cosine = least / (length * self.longest) - SLACK
        if cosine > 1:
            return np.arange(0)
        cosine = max(cosine, 0.0)
        ranges = []
        for c in self.focus(anchor).tolist():
            # Of all directions with this cosine or a larger one, the farthest along the coordinate each way.
            along = anchor[c] / length
            reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - along**2))) + SLACK
            low = -1.0 - SLACK if along <= -cosine else along * cosine - reach
            high = 1.0 + SLACK if along >= cosine else along * cosine + reach
            order, values = self.list(c)
            ranges.append((c, low, high, order[np.searchsorted(values, low, "left") : np.searchsorted(values, high, "right")]))
        ranges.sort(key=lambda r: len(r[3]))
        found = ranges[0][3]
        for c, low, high, _ in ranges[1:]:
            value = self.unit[found, c]
            found = found[(value >= low) & (value <= high)]
        return np.sort(found)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        # Summed in one fixed order, so that a pair scores the same in every block. Many rows are scored where they lie.
        if 4 * len(rows) > len(self.x):
            return np.einsum("ik,k->i", self.x, anchor, optimize=False)[rows]
        return np.einsum("ik,k->i", self.x[rows], anchor, optimize=False)


ScoreWindow = tuple[float, Callable[[np.ndarray], np.ndarray]]


def _best(lists: CoordinateLists, anchor: np.ndarray, usable: np.ndarray, k: int, windows: list[ScoreWindow]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores the ``k`` usable vectors with the highest ones in it, and these; of equal scores the first.

    A window is its least score and a test of scores. All windows share one search, for the least score that any
    needs once the vectors at the end of a coordinate's list have shown which scores are within reach.
    """

    def scored(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[usable[rows]]
        return rows, lists.scores(rows, anchor)

    _, seen = scored(lists.first(anchor, 32 * k))
    needed = []
    for least, fits in windows:
        inside = seen[fits(seen)]
        needed.append(max(least, float(np.partition(inside, -k)[-k])) if len(inside) >= k else least)
    rows, scores = scored(lists.reaching(anchor, min(needed, default=np.inf)))
    out = []
    for (_, fits), least in zip(windows, needed):
        fine = np.flatnonzero(fits(scores) & (scores >= least))
        order = fine[np.lexsort((rows[fine], -scores[fine]))[:k]]
        out.append((rows[order], scores[order]))
    return out


def _members(group: pa.Table) -> tuple[np.ndarray, np.ndarray, CoordinateLists] | None:
    """Ids, labels and vectors of the rows to search, by id; whole rows that are repeated count once."""
    rows = group.filter(pc.invert(group["right_side"]))
    rows = sorted(set(zip(rows["vec_id"].to_pylist(), rows["label"].to_pylist(), rows["vector"].to_pylist())))
    if not rows:
        return None
    ids, labels, data = zip(*rows)
    return np.array(ids, np.int64), np.array(labels, np.int64), CoordinateLists(np.frombuffer(b"".join(data)).reshape(len(rows), -1))


def _anchors(group: pa.Table) -> list[dict]:
    return group.filter(group["right_side"]).select(["vec_id", "label", "vector", "positives"]).to_pylist()


def _nearest_alike(k: int):
    """For each anchor of a block its ``k`` best rows there, all of them of its label."""

    def work(group: pa.Table) -> pa.RecordBatch | None:
        anchors, found = _anchors(group), _members(group)
        if not anchors or found is None:
            return None
        ids, _, lists = found
        out = []
        for a in anchors:
            [(rows, scores)] = _best(lists, np.frombuffer(a["vector"]), ids != a["vec_id"], k, [(-np.inf, np.isfinite)])
            out += [{"vec_id": a["vec_id"], "label": a["label"], "vector": a["vector"], "positive_id": i, "score": s}
                    for i, s in zip(ids[rows].tolist(), scores.tolist())]
        return pa.RecordBatch.from_pylist(out, _ALIKE) if out else None

    return work


def _hard(positive: float, least: int, most: int, scores: np.ndarray) -> np.ndarray:
    """Which scores lie from ``least`` to ``most`` percent of the positive's."""
    return (100 * scores >= least * positive) & (100 * scores <= most * positive)


def _nearest_unlike(k: int, least: int, most: int):
    """For each anchor of a block and each of its positives the ``k`` best rows there of other labels."""

    def work(group: pa.Table) -> pa.RecordBatch | None:
        anchors, found = _anchors(group), _members(group)
        if not anchors or found is None:
            return None
        ids, labels, lists = found
        out = []
        for a in anchors:
            anchor, usable = np.frombuffer(a["vector"]), (ids != a["vec_id"]) & (labels != a["label"])
            windows = [(least * p["score"] / 100, partial(_hard, p["score"], least, most)) for p in a["positives"]]
            for p, (rows, scores) in zip(a["positives"], _best(lists, anchor, usable, k, windows)):
                out += [{"anchor_id": a["vec_id"], "positive_id": p["positive_id"], "negative_id": i, "positive_score": p["score"], "negative_score": s}
                        for i, s in zip(ids[rows].tolist(), scores.tolist())]
        return pa.RecordBatch.from_pylist(out, _UNLIKE) if out else None

    return work


_ALIKE = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary()), ("positive_id", pa.int64()), ("score", pa.float64())])
_UNLIKE = pa.schema([
    ("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("negative_id", pa.int64()), ("positive_score", pa.float64()), ("negative_score", pa.float64())
])


def _schema(fields: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.float64(): "double", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in fields)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST
) -> DataFrame:
    """For each row of ``anchors`` and each of its positives, the best-scoring ``vectors`` that are hard negatives.

    Both have ``vec_id``, ``embedding`` and an integer ``label``. A score is the
    inner product with the anchor. An anchor's positives are the ``positives``
    best other rows of its label. Negatives have another label and score from
    ``least`` to ``most`` percent of the positive; the ``negatives`` best are
    returned, all where there are fewer. Equal scores go by smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. The result is exact; where all
    entries are whole numbers, so are the scores, up to 2^53 / 100.

    Rows with a NULL id, label or vector, an empty vector, or one that holds
    NULL, NaN or infinity take no part. Vectors of different widths aren't
    compared. Whole rows that are repeated count once. Other columns are left out.
    """
    rows = stored_once(_filed(vectors), "negatives-vectors")
    asks = _filed(anchors).distinct()
    positive = "array<struct<positive_id:bigint,score:double>>"

    own_shelf = ["width", "label", "bucket"]
    rows = rows.withColumn("positives", F.lit(None).cast(positive))
    shelves = rows.groupBy(*own_shelf).count().drop("count")
    alike = asks.drop("bucket").join(shelves, ["width", "label"]).withColumn("positives", F.lit(None).cast(positive)).select(*rows.columns)
    found = map_groups(
        cross_blocks(rows, alike, own_shelf, "vec_id", BLOCK), [*own_shelf, "lo", "hi"], _nearest_alike(positives), _schema(_ALIKE)
    )
    anchor = ["vec_id", "label", "vector"]
    order = Window.partitionBy(*anchor).orderBy(F.col("score").desc(), "positive_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    chosen = stored_once(best.groupBy(*anchor).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")), "negatives-anchors")

    # An anchor skips the buckets in which no vector is long enough for the least score that it needs.
    wide = chosen.withColumns({
        "width": (F.length("vector") / 8).cast("int"),
        "needs": F.array_min(F.transform(F.filter("positives", lambda p: p["score"] >= 0), lambda p: p["score"] * (least / 100))),
    })
    norms = asks.select(*anchor, "norm")
    shelves = rows.groupBy("width", "bucket").agg(F.max("norm").alias("longest"))
    near = F.col("norm") * F.col("longest") >= F.col("needs") * (1 - SLACK)
    unlike = wide.join(norms, anchor).join(shelves, "width").where(near).select(*rows.columns)
    shelf = ["width", "bucket"]
    found = map_groups(
        cross_blocks(rows, unlike, shelf, "vec_id", BLOCK), [*shelf, "lo", "hi"], _nearest_unlike(negatives, least, most), _schema(_UNLIKE)
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
