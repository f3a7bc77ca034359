"""Near-duplicate embeddings through product quantisation.

Unit vectors are filed under their nearest coarse centre, and what is left
after subtracting it is coded piece by piece with small codebooks. A vector is
compared with every cell whose border is near enough for a neighbour to lie
behind it. Inside a cell, tables of partial products give approximate cosines
of wide vectors; those that could reach the threshold given the code's known
error are computed exactly from the original vectors. Narrow vectors are
compared exactly at once, which takes less time than the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.components import component_roots
from flowmart.llm.grouping import cross_blocks, map_groups, roots
from flowmart.llm.storage import stored_once
from flowmart.sources.store import read_input

COSINE = 0.95
# Each vector goes to every cell that may hold a partner, so small tables have few cells.
LEAST_CELLS, MOST_CELLS = 32, 256
PIECES = 8
CODES = 32
SAMPLE = 4096
BLOCK = 8192
# Up to this width a matrix product is faster than table lookups.
NARROW = 1024


def parsed_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each list as doubles; None for NULL, zero or empty vectors and those holding NULL, NaN or infinity."""
    out = []
    for v in column:
        x = None
        if v.is_valid:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            x = x if len(x) and np.isfinite(x).all() and np.any(x) else None
        out.append(x)
    return out


def stored_type(vectors: DataFrame) -> str:
    """The numpy type that keeps the entries of ``embedding`` exactly."""
    return "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest entry so that squares neither overflow nor vanish."""
    x = x / np.abs(x).max(axis=-1, keepdims=True)
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2.0 * x @ centres.T, axis=1)


def _centres(x: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """Lloyd's algorithm from spread-out rows of ``x``; there may be fewer centres than ``count``."""
    centres = np.unique(x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)], axis=0)
    for _ in range(steps):
        own = _nearest(x, centres)
        filled = np.unique(own)
        centres = np.array([x[own == c].mean(axis=0) for c in filled])
    return centres


class Quantiser:
    """Coarse centres and the codebooks of the residuals' pieces."""

    def __init__(self, sample: np.ndarray, cells: int = MOST_CELLS, pieces: int = PIECES, codes: int = CODES):
        self.width = sample.shape[1]
        self.cells = _centres(sample, cells)
        left = sample - self.cells[_nearest(sample, self.cells)]
        self.cuts = np.linspace(0, self.width, min(pieces, self.width) + 1).astype(int)
        self.books = [_centres(left[:, a:b], codes) for a, b in zip(self.cuts, self.cuts[1:])]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell, piece codes and the length of the part that the codes miss."""
        cell = _nearest(x, self.cells)
        left = x - self.cells[cell]
        codes = np.column_stack([_nearest(left[:, a:b], k) for a, b, k in zip(self.cuts, self.cuts[1:], self.books)])
        coded = np.hstack([k[codes[:, i]] for i, k in enumerate(self.books)])
        return cell, codes.astype(np.uint8), np.linalg.norm(left - coded, axis=1)

    def probes(self, x: np.ndarray, cell: np.ndarray, radius: float) -> list[np.ndarray]:
        """All cells that can hold a vector within ``radius`` of each row, its own included.

        The difference of a point's squared distances to two centres changes by at most twice the centres' distance
        times the way that the point moves, and a vector in the other cell has it at zero or below.
        """
        far = (self.cells**2).sum(axis=1) - 2.0 * x @ self.cells.T
        apart = np.linalg.norm(self.cells[:, None] - self.cells[None], axis=2)[cell]
        near = far - far[np.arange(len(x)), cell][:, None] <= 2.0 * radius * apart + 1e-9
        return [np.flatnonzero(row) for row in near]

    def products(self, x: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Approximate inner products of rows of ``x`` with coded vectors of one cell, by table lookup."""
        out = np.repeat((x @ self.cells[cell])[:, None], len(codes), axis=1)
        for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            out += (x[:, a:b] @ self.books[i].T)[:, codes[:, i]]
        return out


def fit_quantiser(vectors: DataFrame, sample: int = SAMPLE) -> Quantiser | None:
    """Fit on about ``sample`` vectors, picked by a hash of ``vec_id``; the commonest length sets the width."""
    total = vectors.count()
    place = F.pmod(F.xxhash64(F.col("vec_id").cast("string"), F.lit("codes")), F.lit(1 << 30)) / float(1 << 30)
    rows = vectors.where(place < min(1.0, sample / max(1, total))).select("vec_id", "embedding").toArrow()
    found = [v for v in parsed_vectors(rows.column("embedding").combine_chunks()) if v is not None] if rows.num_rows else []
    if not found:
        return None
    widths = [len(v) for v in found]
    width = max(set(widths), key=lambda w: (widths.count(w), w))
    kept = unit(np.array([v for v in found if len(v) == width]))
    return Quantiser(kept[np.lexsort(kept.T)], min(MOST_CELLS, max(LEAST_CELLS, total // BLOCK)))


def _encoded(vectors: DataFrame, model: Quantiser, radius: float) -> DataFrame:
    stored = stored_type(vectors)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                piece = batch.slice(at, 1024)
                found = [(i, v) for i, v in zip(piece.column(0).to_pylist(), parsed_vectors(piece.column(1))) if i is not None and v is not None and len(v) == model.width]
                if not found:
                    continue
                x = unit(np.array([v for _, v in found]))
                cell, codes, missed = model.encode(x)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in found], pa.int64()), pa.array([v.astype(stored).tobytes() for _, v in found], pa.binary()),
                     pa.array(cell, pa.int32()), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(missed, pa.float64()),
                     pa.array([p.tolist() for p in model.probes(x, cell, radius)], pa.list_(pa.int32()))],
                    ["vec_id", "vector", "cell", "codes", "missed", "probes"],
                )

    schema = "vec_id bigint, vector binary, cell int, codes binary, missed double, probes array<int>"
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(encode, schema)


def _linked(model: Quantiser, cosine: float, stored: str):
    """Links between the two sides of one block: how many each right row has, and edges that connect the linked rows."""
    wide = model.width > NARROW

    def work(group: pa.Table) -> pa.RecordBatch | None:
        ids = group["vec_id"].to_numpy()
        right = group["right_side"].to_numpy()
        a, b = np.flatnonzero(right), np.flatnonzero(~right)
        if not len(a) or not len(b):
            return None
        x = unit(np.frombuffer(b"".join(group["vector"].to_pylist()), stored).reshape(len(ids), -1).astype(np.float64))
        codes = np.frombuffer(b"".join(c for c, r in zip(group["codes"].to_pylist(), right) if not r), np.uint8).reshape(len(b), -1)
        enough = cosine - group["missed"].to_numpy()[b] - 1e-9
        members, every = x[b], np.arange(len(b))
        links, label = np.zeros(len(a), np.int64), np.arange(len(ids))
        for at in range(0, len(a), 256):
            rows = a[at : at + 256]
            columns = every
            if wide:
                columns = np.flatnonzero((model.products(x[rows], group["cell"][int(b[0])].as_py(), codes) >= enough).any(axis=0))
            i, j = np.nonzero(x[rows] @ members[columns].T >= cosine)
            other = ids[rows[i]] != ids[b[columns[j]]]
            i, j = i[other], j[other]
            links[at : at + 256] = np.bincount(i, minlength=len(rows))
            if len(i):
                label = roots(len(ids), np.concatenate([np.arange(len(ids)), rows[i]]), np.concatenate([label, b[columns[j]]]))
        some = links > 0
        joined = np.flatnonzero(label != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[a[some]], ids[joined]])),
             pa.array(np.concatenate([ids[a[some]], ids[label[joined]]])),
             pa.array(np.concatenate([links[some], np.zeros(len(joined), np.int64)]))],
            ["vec_id", "other", "links"],
        )

    return work


def deduplicate_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine in double precision is at least
    ``cosine``; a component's smallest ``vec_id`` names it and is kept. Vectors
    that are NULL, zero, of an unusual length or hold NULL or non-finite
    entries link with nothing. Rows with the same ``vec_id`` don't link with
    each other; rows without an id link with nothing and are kept. Large cells are compared in blocks, so no task holds them whole.
    """
    nothing = F.lit(0).cast("bigint")
    model = fit_quantiser(vectors)
    ids = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"))
    if model is None:
        return ids.select("vec_id", nothing.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    coded = stored_once(_encoded(vectors, model, float(np.sqrt(2.0 - 2.0 * cosine))), "embedding-codes")
    members = coded.drop("probes")
    askers = coded.withColumn("cell", F.explode("probes")).drop("probes")
    blocks = cross_blocks(members, askers, ["cell"], "vec_id", BLOCK)
    found = stored_once(
        map_groups(
            blocks, ["cell", "lo", "hi"], _linked(model, cosine, stored_type(vectors)), "vec_id bigint, other bigint, links bigint"
        ),
        "embedding-links",
    )
    counts = found.where("links > 0").groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = component_roots(found.where("links = 0").select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    out = ids.join(counts, "vec_id", "left").join(components, "vec_id", "left")
    component = F.coalesce("root", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", nothing).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def embedding_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical vectors of ``embeddings``."""
    return deduplicate_embeddings(read_input(spark, tables_dir, "embeddings"))
