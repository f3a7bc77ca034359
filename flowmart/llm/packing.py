"""Concatenate-and-cut packing: all documents' token ids as one stream, cut into fixed windows.

Two passes. The first tokenizes each document once and stores its ids with
their position in the partition's own stream; the partitions' totals, one row
each, are then summed into global offsets. The second pass shifts every
document by its partition's offset and cuts it where a window ends. A window
that spans two partitions simply gets pieces from both, so no row moves
between tasks after tokenization.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.storage import stored_once
from flowmart.sources.store import read_input

VOCABULARY = "byte_bpe_50k"
WINDOW_TOKENS = 1024
END_ID = 0
# The rank file's encoder fails on about a million white-space characters in a row; from here on the tokenizer file is used.
LONG_SPACE = 100_000
# Documents that a task encodes before it hands their ids on; keeps very long ones from piling up in memory.
ROWS_AT_ONCE = 128

# How byte-level BPE splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{vocabulary}.json")


class TextEncoder:
    """Token ids as little-endian 32-bit bytes, the same as the tokenizer file ``<name>.json`` gives.

    Plain text is encoded from the vocabulary's rank file ``<name>.tiktoken``,
    which is several times faster; a text that holds the string of a ``special``
    token, or a very long run of white space, goes to the tokenizer itself, which is
    loaded only then.
    """

    def __init__(self, vocabulary: str, special: tuple[str, ...]):
        import tiktoken

        with open(f"{vocabulary}.tiktoken", "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary, self.special = vocabulary, special

    @cached_property
    def tokenizer(self):
        return load_tokenizer(self.vocabulary)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special) or len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str, special: tuple[str, ...]) -> TextEncoder:
    return TextEncoder(vocabulary, special)


def tokenize(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Ids of every document with the place of its first id in the stream of its partition.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``part``,
    ``part_start``, ``doc_tokens`` and ``ids`` (little-endian 32-bit, ``end_id``
    last). A NULL text counts as empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")
    special = tuple(t.content for t in load_tokenizer(vocabulary).get_added_tokens_decoder().values())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary, special)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                piece = batch.slice(at, ROWS_AT_ONCE)
                ids = [encoder.encode(t or "") + end for t in piece.column(1).to_pylist()]
                counts = [len(b) // 4 for b in ids]
                starts = []
                for n in counts:
                    starts.append(start)
                    start += n
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "part_start", "doc_tokens", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, part int, part_start bigint, doc_tokens bigint, ids binary"
    )


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of ``window`` token ids; only the last one may be shorter.

    ``vocabulary`` is the path of the tokenizer's files without their endings.
    Returns one row per piece of a document: ``doc_id``; ``start``, its first id
    counted in the document; ``length``; ``ids``, little-endian 32-bit;
    ``doc_tokens``, the document's ids with ``end_id``; ``sequence_id`` and
    ``offset``, its place in that sequence. Every id lies in exactly one piece.
    Other columns of ``docs`` are left out, a NULL or empty text is ``end_id``
    alone, repeated rows are packed once each, and no rows give no pieces.
    """
    stored = stored_once(tokenize(docs, vocabulary, end_id), "packing-tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the first pass: the only rows that meet in one task, and all that is broadcast.
    offsets = stored.groupBy("part").agg(F.sum("doc_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset")
    )
    placed = stored.join(F.broadcast(offsets), "part").withColumn("first", F.col("part_offset") + F.col("part_start"))
    last = F.col("first") + F.col("doc_tokens") - 1
    size = F.lit(window)

    def piece(sequence):
        start = F.greatest(sequence * size - F.col("first"), F.lit(0))
        length = F.least((sequence + 1) * size - F.col("first"), F.col("doc_tokens")) - start
        return F.struct(
            start.alias("start"), length.alias("length"), sequence.alias("sequence_id"),
            (F.col("first") + start - sequence * size).alias("offset"),
            F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
        )

    sequences = F.sequence(F.floor(F.col("first") / size).cast("bigint"), F.floor(last / size).cast("bigint"))
    pieces = placed.select("doc_id", "doc_tokens", F.explode(F.transform(sequences, piece)).alias("p"))
    return pieces.select("doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 in place of their ids, to compare two packings without moving tokens."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 1024 byte-level BPE ids; one row per piece, ids as CRC-32.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_input(spark, tables_dir, "documents")
    return piece_digests(pack(docs, os.path.join(folder, VOCABULARY)))
