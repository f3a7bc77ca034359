"""Exact similarity join of documents on word shingles, by T-occurrence search over inverted lists.

Two sets of n shingles or fewer with a Jaccard similarity of 3/4 share at
least 3n/4 of them, so a document's partners occur on that many of its
inverted lists. The search runs in three steps:

1. Texts with equal sets become one class, and every class enters only the
   lists of its first n/4 + 1 shingles; a partner must be on one of these. Long
   lists, found with a fixed-size sketch of all counts, come last in that order,
   so a passage that many documents share fills no list.
2. Classes that meet on a list are compared through small bitmaps whose
   differences never exceed the sets' own. What is left falls into groups that
   no link leaves.
3. Within a group, or a block of it, short lists are merged and long ones only probed for the
   documents that the short ones leave (DivideSkip), which gives exact overlaps.

Lists and groups are compared in blocks of bounded size, and only edges that
connect what was found leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.components import component_roots
from flowmart.llm.grouping import cross_blocks, map_groups, roots, self_blocks
from flowmart.llm.shingles import mix, set_id, shingle_set
from flowmart.llm.storage import stored_once
from flowmart.sources.store import read_input

SIMILARITY = Fraction(3, 4)
SKETCH_BITS = 20
SKETCH_PARTS = 64
LONG_LIST = 64
BLOCK = 1024
PIVOTS = 8


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def text_id(text: Column) -> Column:
    """Tells the texts of rows with the same ``doc_id`` apart."""
    return F.xxhash64(text)


def _profiles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id``, set size and class of each document, and per task the shingle counts of its classes.

    The counts are rows with a ``slots`` number and no document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(1 << SKETCH_BITS, np.uint32), set()
        names = ["doc_id", "text_id", "n_shingles", "class_id", "slots", "lane", "counts"]
        for batch in batches:
            sizes, classes = [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                classes.append(set_id(shingles))
                if classes[-1] not in seen:
                    seen.add(classes[-1])
                    np.add.at(counts, _slots(shingles), 1)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names,
            )
        parts = counts.reshape(SKETCH_PARTS, -1)
        lane = TaskContext.get().partitionId() % 256
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(SKETCH_PARTS, pa.int64())] * 4,
             pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([lane] * SKETCH_PARTS, pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            names,
        )

    schema = "doc_id bigint, text_id bigint, n_shingles bigint, class_id bigint, slots int, lane int, counts binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text", text_id(F.col("text"))).mapInArrow(run, schema)


def _long_slots(profiles: DataFrame) -> np.ndarray:
    """Which slots of the summed sketch hold a shingle of a long list: far more counts than the average slot."""

    def add(group: pa.Table) -> pa.RecordBatch:
        total = np.zeros((1 << SKETCH_BITS) // SKETCH_PARTS, np.uint64)
        for part in group["counts"]:
            total += np.frombuffer(part.as_buffer(), np.uint64 if len(part.as_buffer()) == 8 * len(total) else np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array([group["slots"][0].as_py()], pa.int32()), pa.array([0], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slots", "lane", "counts"]
        )

    sketches = profiles.where("slots IS NOT NULL").select("slots", "lane", "counts")
    schema = "slots int, lane int, counts binary"
    rows = map_groups(map_groups(sketches, ["slots", "lane"], add, schema), ["slots"], add, schema).collect()  # one row per part
    total = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), np.uint64)
    for r in rows:
        total[r["slots"]] = np.frombuffer(r["counts"], np.uint64)
    mean = float(total.mean())
    return np.packbits((total > mean + max(LONG_LIST, 8.0 * mean**0.5)).ravel())


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One parity bit for each of 64, 128, 256, ... slots, as many as there are shingles or more."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.uint64)


def least_overlap(size: int, similarity: Fraction = SIMILARITY) -> int:
    """Shingles that a set of ``size`` must share with any partner."""
    return -(-similarity.numerator * size // similarity.denominator)


def _postings(docs: DataFrame, long_slots: np.ndarray, similarity: Fraction) -> DataFrame:
    """Per class its size, bitmap and the shingles whose lists it enters, those of long lists apart.

    A task emits a class once, however many copies it reads.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_long, seen = np.unpackbits(long_slots).astype(bool), set()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = []
                for text in batch.column(0).slice(at, 1024).to_pylist():
                    shingles = shingle_set(text)
                    own = set_id(shingles)
                    if not own or own in seen:
                        continue
                    seen.add(own)
                    late = is_long[_slots(shingles)]
                    first = len(shingles) - least_overlap(len(shingles), similarity) + 1
                    short = shingles[~late][:first]
                    rest = shingles[late][: first - len(short)]
                    rows.append((own, len(shingles), bitmap(shingles).tobytes(), short.view(np.int64), rest.view(np.int64)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                        ["class_id", "n", "bits", "short", "long"],
                    )

    return docs.select("text").mapInArrow(run, "class_id bigint, n bigint, bits binary, short array<bigint>, long array<bigint>")


def _lists(postings: DataFrame) -> DataFrame:
    """``list_id`` and ``class_id`` of all lists with two classes or more, equal lists once."""
    mark = F.xxhash64("class_id").cast("decimal(20,0)")
    short = postings.select(F.explode("short").alias("list_id"), "class_id")
    together = Window.partitionBy("list_id")
    short = short.withColumns({"low": F.min("class_id").over(together), "high": F.max("class_id").over(together)}).where("low < high")
    # Long lists are few but may hold any share of the classes, so they are counted before rows meet, then joined.
    long = postings.select(F.explode("long").alias("list_id"), "class_id")
    ends = long.groupBy("list_id").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    rows = stored_once(short.drop("low", "high").unionByName(long.join(ends.select("list_id"), "list_id")).distinct(), "shingle-lists")
    marks = rows.groupBy("list_id").agg(F.count("*").alias("n"), F.sum(mark).alias("mark"))
    return rows.join(marks.groupBy("n", "mark").agg(F.min("list_id").alias("list_id")).select("list_id"), "list_id")


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps shortened to ``words``: slots that fall together add their parities."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, words), axis=1)


def _forest(nodes: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    joined = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[label[joined]])], ["a", "b"])


def _may_link(similarity: Fraction):
    """Edges connecting the classes of a list block whose sizes and bitmaps allow a link."""
    # Linked sets differ in at most this share of their summed sizes.
    most = float((1 - similarity) / (1 + similarity)) + 1e-12

    def work(group: pa.Table) -> pa.RecordBatch | None:
        if group.num_rows < 2:
            return None
        ids, n, own = (group[c].to_numpy() for c in ("class_id", "n", "own"))
        bits = [np.frombuffer(b, np.uint64) for b in group["bits"].to_pylist()]
        words = np.array([len(b) for b in bits])
        cross, label = group["lo"][0].as_py() != group["hi"][0].as_py(), np.arange(len(ids))
        for size in np.unique(words):
            rows = np.flatnonzero(words == size)
            columns = np.flatnonzero((words == size) | (words == 2 * size))
            right = np.vstack([_folded(np.array([bits[c]]), size) for c in columns])
            step = max(1, (1 << 22) // (len(columns) * int(size)))
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                left = np.array([bits[r] for r in part])
                apart = np.bitwise_count(left[:, None] ^ right[None]).sum(axis=2, dtype=np.int64)
                a, b = n[part][:, None], n[columns][None]
                fits = (apart <= most * (a + b)) & (np.minimum(a, b) >= float(similarity) * np.maximum(a, b)) & (part[:, None] != columns[None])
                if cross:
                    fits &= own[part][:, None] != own[columns][None]
                i, j = np.nonzero(fits)
                if len(i):
                    label = roots(len(ids), np.concatenate([np.arange(len(ids)), part[i]]), np.concatenate([label, columns[j]]))
        return _forest(ids, label)

    return work


def divide_skip(sets: list[np.ndarray], similarity: Fraction = SIMILARITY) -> Iterator[tuple[int, np.ndarray]]:
    """For each set the others that are similar enough, by exact overlap.

    A partner is on at least T of a set's lists. The L longest lists are set
    aside; whoever is on fewer than T - L of the short ones is out, and the rest
    are looked up in the long lists by binary search.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")  # members of each list stay sorted
    members = np.repeat(np.arange(len(sets)), sizes)[order]
    values = shingles[order]
    cuts = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))
    keys = values[cuts[:-1]]
    lengths = np.diff(cuts)
    for own, shingle in enumerate(sets):
        lists = np.searchsorted(keys, shingle)
        needed = least_overlap(len(shingle), similarity)
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        # Half of the needed count at most, so that the short lists still tell partners from others.
        aside = min(needed // 2, int((lengths[lists] > 16).sum()))
        short, long = (lists[: len(lists) - aside], lists[len(lists) - aside :])
        short = short[lengths[short] > 1]
        if not len(short) and not aside:
            continue
        found = np.concatenate([members[cuts[k] : cuts[k + 1]] for k in short]) if len(short) else np.zeros(0, np.int64)
        count = np.bincount(found, minlength=len(sets))
        # Lists with the set itself alone were left out above; it is no candidate anyway.
        count[own] = 0
        candidates = np.flatnonzero(count >= max(1, needed - aside))
        overlap = count[candidates]
        for k in long:
            part = members[cuts[k] : cuts[k + 1]]
            at = np.minimum(np.searchsorted(part, candidates), len(part) - 1)
            overlap += part[at] == candidates
        union = sizes[own] + sizes[candidates] - overlap
        yield own, candidates[similarity.denominator * overlap >= similarity.numerator * union]


def _links(similarity: Fraction):
    """Edges connecting the truly similar classes of a group block."""

    def work(group: pa.Table) -> pa.RecordBatch | None:
        sets: dict[int, np.ndarray] = {}
        for own, text in zip(group["class_id"].to_pylist(), group["text"].to_pylist()):
            # A document whose id has several texts comes with all of them; its class has one.
            if own not in sets and set_id(shingles := shingle_set(text)) == own:
                sets[own] = shingles
        if len(sets) < 2:
            return None
        ids = np.array(sorted(sets))
        a, b = [np.arange(len(ids))], [np.arange(len(ids))]
        for own, partners in divide_skip([sets[i] for i in ids.tolist()], similarity):
            a.append(np.full(len(partners), own))
            b.append(partners)
        return _forest(ids, roots(len(ids), np.concatenate(a), np.concatenate(b)))

    return work


def _group_links(members: DataFrame, classes: DataFrame, similarity: Fraction) -> DataFrame:
    """Edges that connect all linked classes of each group (``root``); ``members`` has the texts of ``classes``.

    A group of one block is compared as a whole. Of larger groups each block is
    compared within itself and with a few pivots, which connects most near
    copies. Only what isn't in the group's largest component then is compared
    with all others, so a group of near copies costs in proportion to its size.
    """

    def compared(left: DataFrame, right: DataFrame) -> DataFrame:
        return map_groups(cross_blocks(left, right, ["root"], "class_id", BLOCK), ["root", "lo", "hi"], _links(similarity), "a bigint, b bigint")

    large = stored_once(classes.groupBy("root").agg(F.count("*").alias("classes")).where(F.col("classes") > BLOCK), "large-groups")
    pivot = F.pmod(F.xxhash64("class_id"), F.floor(F.col("classes") / PIVOTS)) == 0
    first = stored_once(compared(members, members.join(large, "root").where(pivot).select(*members.columns)), "group-links")
    if large.isEmpty():
        return first
    parts = component_roots(first).select(F.col("node").alias("class_id"), F.col("root").alias("part"))
    parted = classes.join(large.select("root"), "root").join(parts, "class_id", "left").withColumn("part", F.coalesce("part", "class_id"))
    parted = stored_once(parted, "group-parts")
    largest = parted.groupBy("root", "part").agg(F.count("*").alias("n")).groupBy("root").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    apart = parted.join(largest, "root").where("part <> largest").select("class_id")
    return first.union(compared(members.join(large.select("root"), "root", "left_semi"), members.join(apart, "class_id", "left_semi").select(*members.columns)))


def similar_documents(docs: DataFrame, similarity: Fraction = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``text_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when the Jaccard similarity of their sets of distinct
    five-word shingles is at least ``similarity``; a shorter text is one shingle.
    A component is named after its smallest ``doc_id``. NULL texts and texts
    without words have an empty set and link with nothing. Rows that repeat a
    text share a component, and rows that share an id but not the text are
    documents of their own, told apart by :func:`text_id`. ``kept`` marks the
    row that stands for its component, that with the smallest id, and every row
    without words or without an id. Of texts that only rows without an id hold,
    links may be missing.
    """
    profiles = stored_once(_profiles(docs), "shingle-profiles")
    classes = profiles.where("slots IS NULL").select("doc_id", "text_id", "n_shingles", "class_id")
    postings = stored_once(_postings(docs, _long_slots(profiles), similarity), "shingle-postings")
    # Copies read by different tasks repeat a class; the lists and these profiles hold it once.
    compact = postings.select("class_id", "n", "bits").dropDuplicates(["class_id"])
    rows = self_blocks(_lists(postings), ["list_id"], "class_id", BLOCK).join(compact, "class_id")
    candidates = map_groups(rows, ["list_id", "lo", "hi"], _may_link(similarity), "a bigint, b bigint")
    groups = component_roots(candidates)
    groups = groups.union(groups.select("root", "root").distinct())
    speakers = classes.join(groups, F.col("class_id") == F.col("node")).groupBy("class_id", "root").agg(F.min("doc_id").alias("doc_id"))
    members = docs.select(F.col("doc_id").cast("bigint"), "text").join(speakers, "doc_id")
    linked = component_roots(_group_links(members, speakers.select("class_id", "root"), similarity)).select(F.col("node").alias("class_id"), "root")
    found = classes.join(linked, "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    own = F.struct("doc_id", "text_id")
    first = F.min(F.when(F.col("doc_id").isNotNull(), own)).alias("first")
    names = found.where("n_shingles > 0").groupBy("root").agg(first)
    named = found.join(names, "root", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    kept = (F.col("n_shingles") == 0) | F.col("doc_id").isNull() | (own == F.col("first"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"), "text_id", kept.alias("kept"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate texts over all ``documents``."""
    return similar_documents(read_input(spark, tables_dir, "documents"))
