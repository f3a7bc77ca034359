"""Spelling variants of a corpus: words one edit apart, each led to the more frequent form it most likely stands for.

Comparing every word with every other is out of reach for a large vocabulary.
Instead, the edits of each word are generated and looked up in Bloom filters
that hold the vocabulary, one filter for each word length. Only the edits that
the filters let through are shuffled, to an exact join with the vocabulary that
removes the false ones. Each pair of near words is found once: a shorter word
from the longer one, and of two equally long words the later one from the
earlier one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.storage import stored_once
from flowmart.sources.store import read_input

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
# A filter has at least this many bits for each of its words, and as many as the words have letters: long words have
# more edits, and these take more room, so fewer of them may pass by mistake.
BITS_PER_WORD = 16
# 64-bit blocks that are broadcast at once (32 MB). Larger filters are looked up in several passes.
BLOCKS_AT_ONCE = 1 << 22
# Characters that a task reads before it hands on its word counts, and edits that it looks up at once.
CHARS_AT_ONCE = 1 << 24
EDITS_AT_ONCE = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def word_counts(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n``: how often each run of ``letters`` occurs in all texts, A-Z taken as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts, read = re.compile(letters), Counter(), 0

        def rows() -> pa.RecordBatch:
            words = [w.encode().lower().decode() for w in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                counts.update(runs.findall(text))
                read += len(text)
                if read >= CHARS_AT_ONCE:
                    yield rows()
                    counts, read = Counter(), 0
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _values(codes: np.ndarray) -> np.ndarray:
    return _mixed(codes.astype(np.uint64) + _STEP)


def _powers(length: int) -> np.ndarray:
    return np.full(length, _STEP).cumprod(dtype=np.uint64)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _texts(codes: np.ndarray) -> list[str]:
    return np.ascontiguousarray(codes, np.uint32).view(f"<U{codes.shape[1]}").ravel().tolist()


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Each length among ``words`` with the places of its words."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


class FilterLayout:
    """Where the filter of each word length lies in one long row of 64-bit blocks."""

    def __init__(self, counts: dict[int, int]):
        self.at, self.size, self.total = {}, {}, 0
        for length, words in sorted(counts.items()):
            self.at[length], self.size[length] = self.total, 1 + words * max(BITS_PER_WORD, length) // 64
            self.total += self.size[length]

    def places(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word of ``length``, given its sum of letters, and the four bits it sets there."""
        mixed = _mixed(sums)
        block = ((mixed >> np.uint64(32)) * np.uint64(self.size[length])) >> np.uint64(32)
        bits = np.zeros_like(mixed)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
        return block.astype(np.int64) + self.at[length], bits


def _filled_blocks(words: DataFrame, layout: FilterLayout) -> DataFrame:
    """``block`` and ``bits`` of the filters that hold all ``words``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_pylist()
            for length, rows in _by_length(found):
                codes = _letters([found[i] for i in rows])
                block, bits = layout.places((_values(codes) * _powers(length)).sum(axis=1, dtype=np.uint64), length)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    return words.select("word").mapInArrow(place, "block bigint, bits bigint").groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _passing_edits(codes: np.ndarray, alphabet: np.ndarray, layout: FilterLayout, blocks: np.ndarray, first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of equally long words that the filters may hold: rows of ``codes``, and the edited words' code points.

    Only blocks from ``first`` on are at hand. An edit either leaves out a letter (of equal letters in a row, the
    first) or puts a later letter of the ``alphabet`` in its place.
    """
    count, length = codes.shape

    def passes(sums: np.ndarray, size: int) -> np.ndarray:
        block, bits = layout.places(sums, size)
        block -= first
        at_hand = (block >= 0) & (block < len(blocks))
        return at_hand & (blocks[np.where(at_hand, block, 0)] & bits == bits)

    values, powers = _values(codes), _powers(length)
    placed = values * powers
    sums = placed.sum(axis=1, dtype=np.uint64)
    if length - 1 in layout.size:
        before = placed.cumsum(axis=1, dtype=np.uint64) - placed
        moved = np.zeros_like(placed)
        moved[:, 1:] = values[:, 1:] * powers[:-1]
        after = moved.sum(axis=1, dtype=np.uint64)[:, None] - moved.cumsum(axis=1, dtype=np.uint64)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, place = np.nonzero(new)
        fits = passes(before[row, place] + after[row, place], length - 1)
        row, place = row[fits], place[fits]
        step = max(1, EDITS_AT_ONCE // length)
        for at in range(0, len(row), step):
            some = slice(at, at + step)
            kept = np.arange(length)[None] != place[some, None]
            yield row[some], codes[row[some]][kept].reshape(-1, length - 1)

    letters = _values(alphabet)
    step = max(1, EDITS_AT_ONCE // max(1, len(alphabet)))
    for at in range(0, count * length, step):
        row, place = np.divmod(np.arange(at, min(at + step, count * length)), length)
        pair, letter = np.nonzero(alphabet[None] > codes[row, place][:, None])
        row, place = row[pair], place[pair]
        fits = passes(sums[row] - placed[row, place] + letters[letter] * powers[place], length)
        row, place, letter = row[fits], place[fits], letter[fits]
        few = max(1, EDITS_AT_ONCE // length)
        for some in (slice(i, i + few) for i in range(0, len(row), few)):
            edited = codes[row[some]]
            edited[np.arange(len(edited)), place[some]] = alphabet[letter[some]]
            yield row[some], edited


def _likely_pairs(words: DataFrame, layout: FilterLayout, alphabet: np.ndarray) -> DataFrame:
    """``word`` and ``n`` of each row with every edit of it, ``near``, that the filters let through."""
    spark = words.sparkSession
    blocks = stored_once(_filled_blocks(words, layout), "spelling-filters")

    def one_pass(first: int) -> DataFrame:
        held = blocks.where((F.col("block") >= first) & (F.col("block") < first + BLOCKS_AT_ONCE)).toArrow()
        filled = np.zeros(min(BLOCKS_AT_ONCE, layout.total - first), np.uint64)
        filled[held["block"].to_numpy() - first] = held["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(filled)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                for length, rows in _by_length(found):
                    step = max(1, EDITS_AT_ONCE // length)
                    for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                        codes = _letters([found[i] for i in part])
                        for own, edited in _passing_edits(codes, alphabet, layout, shared.value, first):
                            if len(own):
                                yield pa.RecordBatch.from_arrays(
                                    [pa.array([found[i] for i in part[own]]), pa.array(counts[part[own]]), pa.array(_texts(edited))],
                                    ["word", "n", "near"],
                                )

        return words.select("word", "n").mapInArrow(probe, "word string, n bigint, near string")

    return reduce(DataFrame.unionByName, [one_pass(at) for at in range(0, max(1, layout.total), BLOCKS_AT_ONCE)])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every two words of ``vocabulary`` (``word``, ``n``) that one inserted, deleted or replaced letter separates.

    Returns ``word``, ``n``, ``near`` and ``near_n``, each pair once. A vocabulary without words has no pairs.
    """
    # One row for each length that words have, and one for each letter in use.
    counts = dict(map(tuple, vocabulary.groupBy(F.length("word")).count().collect()))
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters if r.letter), np.uint32)
    likely = _likely_pairs(vocabulary, FilterLayout(counts), alphabet)
    return likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select(
        "word", "n", "near", "near_n"
    )


def _with_roots(words: DataFrame) -> DataFrame:
    """``word`` and ``root`` of each word that has a form: where following forms ends.

    Goes from the roots outwards, so a join meets only the few words that share a form, never all of a root. A form
    is at least twice as frequent as its word, so the rounds are few: at most the binary logarithm of the largest count.
    """
    formed = words.where("form IS NOT NULL").select("word", "form")
    reached = words.where("form IS NULL").select(F.col("word").alias("form"), F.col("word").alias("root"))
    rounds = []
    while True:
        reached = stored_once(formed.join(reached, "form").select(F.col("word").alias("form"), "root"), "spelling-roots")
        if reached.isEmpty():
            return reduce(DataFrame.unionByName, rounds, reached).withColumnRenamed("form", "word")
        rounds.append(reached)


def group_spellings(docs: DataFrame, letters: str = LETTERS, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Each word of the ``text`` column of ``docs`` with the form it is likely a variant of.

    Words are runs of ``letters`` with ``least_length`` letters or more that
    occur ``least_count`` times or more, A-Z taken as a-z. A word's ``form`` is
    the most frequent word one edit away, by code point where counts are equal,
    if it is at least twice as frequent; else NULL. ``root`` is where following
    forms ends, the word itself without a form. Also returns ``n``, the word's
    count; ``n_near``, how many words are one edit away; and ``form_n``.

    NULL and empty texts have no words, repeated rows count each time, other
    columns are left out, and documents without words give an empty table.
    """
    counted = word_counts(docs, letters).where((F.col("n") >= least_count) & (F.length("word") >= least_length))
    vocabulary = stored_once(counted, "spelling-words")
    pairs = near_words(vocabulary)
    both = pairs.select(
        F.inline(F.array(F.struct("word", F.col("near").alias("near"), F.col("near_n").alias("near_n")),
                         F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    )
    around = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    form = F.when(-F.col("top.less") >= 2 * F.col("n"), F.col("top.near"))
    words = stored_once(
        vocabulary.join(around, "word", "left").select(
            "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(form.isNotNull(), -F.col("top.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    return words.join(_with_roots(words), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def group_spellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``."""
    return group_spellings(read_input(spark, tables_dir, "documents"))
