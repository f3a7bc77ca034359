"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, three rounds of sign flips and a fast Hadamard
transform, takes each vector near one of the signed axes, which is its bucket.
Several rotations give several tables. A query looks into the buckets of its
nearest axes in every table, and all vectors found there are ranked by their
exact inner product.

Vectors of unequal length are handled by levels: within a level, where lengths
differ by a factor of two at most, one more coordinate brings them all to the
same length without changing their products with a query. It is left out where
they have the same length already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.embedding_dedup import parsed_vectors, stored_type
from flowmart.llm.grouping import cross_blocks, map_groups
from flowmart.sources.store import read_input

NEIGHBOURS = 20
TABLES = 8
PROBES = 16
BLOCK = 4096
QUERY_EVERY = 20


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths; the width is a power of two."""
    step, width = 1, x.shape[1]
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def signed_axes(x: np.ndarray, table: int) -> np.ndarray:
    """Coordinates of each row along all signed axes after the rotation of ``table``."""
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, x.shape[1]))
    for flip in signs:
        x = hadamard(x * flip)
    return np.hstack([x, -x])


def length_of(x: np.ndarray) -> float:
    """Length of a vector that isn't zero, scaled by its largest entry first so that squares neither overflow nor vanish."""
    top = np.abs(x).max()
    with np.errstate(over="ignore"):
        return float(top * np.linalg.norm(x / top))


def _level(norms: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(norms) + 0.5).astype(np.int64)


def _padded(x: np.ndarray, extra: np.ndarray | None) -> np.ndarray:
    """Rows with the extra coordinate, if any, and zeros up to a power of two."""
    x = x if extra is None else np.column_stack([x, extra])
    out = np.zeros((len(x), 1 << (x.shape[1] - 1).bit_length()))
    out[:, : x.shape[1]] = x
    return out


def _hashed(vectors: DataFrame, width: int, longest: dict[int, float], even: bool, tables: int, probes: int, queries: bool) -> DataFrame:
    """Every usable vector with its buckets: one per table, or ``probes`` or more per table and level for a query."""
    stored = stored_type(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                piece = batch.slice(at, 1024)
                found = [(i, v) for i, v in zip(piece.column(0).to_pylist(), parsed_vectors(piece.column(1))) if i is not None and v is not None and len(v) == width]
                found = [(i, v) for i, v in found if np.isfinite(length_of(v))]
                if not found:
                    continue
                x = np.array([v for _, v in found])
                norms = np.array([length_of(v) for v in x])
                level = _level(norms)
                if queries:
                    x, extra = x / norms[:, None], np.zeros(len(x))
                else:
                    full = np.array([longest[v] for v in level.tolist()])
                    x, extra = x / full[:, None], np.sqrt(np.maximum(0.0, 1.0 - (norms / full) ** 2))
                x = _padded(x, None if even else extra)
                count = 2 * x.shape[1]
                # Where the extra coordinate doubles the buckets, a query looks into twice as many.
                looks = min(count, probes * x.shape[1] // (1 << (width - 1).bit_length()))
                buckets = []
                for table in range(tables):
                    along = signed_axes(x, table)
                    if queries:
                        best = np.argpartition(-along, looks - 1, axis=1)[:, :looks]
                        buckets += [best + count * (table + tables * v) for v in longest]
                    else:
                        buckets.append((along.argmax(axis=1) + count * (table + tables * level))[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in found], pa.int64()), pa.array([v.astype(stored).tobytes() for _, v in found], pa.binary()),
                     pa.array(np.hstack(buckets).tolist(), pa.list_(pa.int64()))],
                    ["vec_id", "vector", "buckets"],
                )

    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(run, "vec_id bigint, vector binary, buckets array<bigint>")
    return rows.select("vec_id", "vector", F.explode("buckets").alias("bucket"))


def _nearest(k: int, stored: str):
    """For each query of a block its ``k`` nearest rows there, by exact inner product; ties go to the smaller id."""

    def work(group: pa.Table) -> pa.RecordBatch | None:
        ids, asks = group["vec_id"].to_numpy(), group["right_side"].to_numpy()
        a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(a) or not len(b):
            return None
        b = b[np.argsort(ids[b], kind="stable")]
        x = np.frombuffer(b"".join(group["vector"].to_pylist()), stored).reshape(len(ids), -1).astype(np.float64)
        rows, columns, scores = [], [], []
        for at in range(0, len(a), 512):
            part = a[at : at + 512]
            # Summed in one fixed order, so that a pair scores the same in every block.
            score = np.einsum("ik,jk->ij", x[part], x[b], optimize=False)
            score[ids[part][:, None] == ids[b][None]] = -np.inf
            order = np.argsort(-score, axis=1, kind="stable")[:, :k]
            best = np.take_along_axis(score, order, axis=1)
            i, j = np.nonzero(best > -np.inf)
            rows.append(ids[part[i]])
            columns.append(ids[b[order[i, j]]])
            scores.append(best[i, j])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(rows)), pa.array(np.concatenate(columns)), pa.array(np.concatenate(scores))], ["query_id", "vec_id", "score"]
        )

    return work


def vector_lengths(vectors: DataFrame) -> tuple[int, dict[int, float], bool]:
    """The commonest vector width, for each level of length its longest vector, and whether all are as long in each level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [v for v in parsed_vectors(batch.column(0)) if v is not None]
            norms = np.array([length_of(v) for v in found])
            fine = np.isfinite(norms) & (norms > 0)
            level = _level(np.where(fine, norms, 1.0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array([len(v) for v in found], np.int64)[fine]), pa.array(level[fine]), pa.array(norms[fine])], ["width", "level", "norm"]
            )

    rows = vectors.select("embedding").mapInArrow(run, "width bigint, level bigint, norm double")
    # A double's exponent bounds the levels, so only a few rows arrive here.
    found = rows.groupBy("width", "level").agg(F.count("*").alias("n"), F.min("norm").alias("shortest"), F.max("norm").alias("longest")).collect()
    if not found:
        return 0, {}, True
    counts: dict[int, int] = {}
    for r in found:
        counts[r["width"]] = counts.get(r["width"], 0) + r["n"]
    width = max(counts, key=lambda w: (counts[w], w))
    found = [r for r in found if r["width"] == width]
    even = all(r["longest"] <= r["shortest"] * (1.0 + 1e-5) for r in found)
    return width, {r["level"]: r["longest"] for r in found}, even


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and rows
    with the query's own id are left out. Vectors that are NULL, zero, of an
    unusual width or length beyond a double's range, or that hold NULL or non-finite
    entries, take no part, nor do rows without an id; rows that
    repeat an id count once. More ``tables`` and ``probes`` find more of the
    true neighbours; a query with fewer than ``k`` rows in all its buckets gets
    those. Full buckets are searched in blocks.
    """
    width, longest, even = vector_lengths(vectors)
    rows = _hashed(vectors, width, longest, even, tables, probes, queries=False)
    asks = _hashed(queries, width, longest, even, tables, probes, queries=True)
    blocks = cross_blocks(rows, asks, ["bucket"], "vec_id", BLOCK)
    work = _nearest(k, stored_type(vectors))
    found = map_groups(blocks, ["bucket", "lo", "hi"], work, "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector of ``embeddings``."""
    vectors = read_input(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
