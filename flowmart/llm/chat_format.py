r"""Conversations with text, images, audio and documents as one training string each.

A visitor goes through the typed parts of every turn. Text is written out; any
other part becomes a placeholder, and its reference, place and the number of
tokens that a model will put there are recorded. The result reads

    <|im_start|>user\nWhat is this?<|image|><|im_end|>\n<|im_start|>assistant\nA mug.<|im_end|>\n

Control strings begin with ``<|``. Where a text holds ``<``, any number of
backslashes and ``|``, one backslash is added, so no text can imitate a control
string and every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.sources.store import read_input

TURN, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLES = ("assistant",)
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
_SPAN = "struct<start:bigint,end:bigint>"
_ATTACHMENT = "struct<turn:int,kind:string,ref:string,start:bigint,tokens:bigint>"
CHATS_AT_ONCE = 64


@dataclass(frozen=True)
class ExpandedSizes:
    """Tokens that a model puts in place of an attachment; NULL where its size isn't known."""

    image_patch: int = 28
    audio_per_second: float = 25.0
    document_per_page: int = 256

    def image(self, part: dict) -> int | None:
        sides = part.get("width"), part.get("height")
        return None if None in sides else math.prod(max(0, -(-s // self.image_patch)) for s in sides)

    def audio(self, part: dict) -> int | None:
        seconds = part.get("seconds")
        return None if seconds is None or not math.isfinite(seconds) else max(0, math.ceil(seconds * self.audio_per_second))

    def document(self, part: dict) -> int | None:
        pages = part.get("pages")
        return None if pages is None else max(0, pages) * self.document_per_page


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


class ChatWriter:
    """Visits the parts of one conversation in order and collects its string, loss spans and attachments."""

    def __init__(self, learned_roles: Sequence[str] = LEARNED_ROLES, sizes: ExpandedSizes = ExpandedSizes()):
        self.learned_roles, self.sizes = learned_roles, sizes
        self.pieces: list[str] = []
        self.length = self.turns = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def turn(self, role: str | None, parts: Sequence[dict | None]) -> None:
        self._write(f"{TURN}{_role_line(role or '')}\n")
        learned, waiting = role in self.learned_roles, []
        for part in parts:
            kind = (part or {}).get("kind")
            if part is None or kind == "text":
                waiting.append((part or {}).get("text") or "")
            else:
                self._text(waiting, learned)
                waiting = []
                getattr(self, f"visit_{kind}", self.visit_document)(part)
        self._text(waiting, learned)
        self._write(f"{END}\n")
        self.turns += 1

    def _text(self, texts: list[str], learned: bool) -> None:
        # Joined first: one text may end and the next begin with half of a control string.
        written = escape("".join(texts))
        if written and learned:
            self.loss.append({"start": self.length, "end": self.length + len(written)})
        self._write(written)

    def visit_image(self, part: dict) -> None:
        self._attach("image", part, self.sizes.image(part))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, self.sizes.audio(part))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, self.sizes.document(part))

    def _attach(self, kind: str, part: dict, tokens: int | None) -> None:
        self.attachments.append({"turn": self.turns, "kind": kind, "ref": part.get("ref"), "start": self.length, "tokens": tokens})
        self._write(f"<|{kind}|>")


def read_chat(formatted: str) -> list[tuple[str, list[str]]]:
    """Role and pieces of each turn of a formatted conversation: texts as they were, placeholders as they stand."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        line, body = turn.removesuffix(f"{END}\n").split("\n", 1)
        pieces = re.split(r"(<\|\w+\|>)", body)
        turns.append((_role(line), [p if i % 2 else unescape(p) for i, p in enumerate(pieces) if p]))
    return turns


def text_parts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``parts`` that hold the ``text`` column alone."""
    fields = [F.lit("text").alias("kind"), F.col("text").alias("text"), *(F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages"))]
    return rows.withColumn("parts", F.array(F.struct(*fields)).cast(f"array<{PART}>"))


def format_chats(rows: DataFrame, learned_roles: Sequence[str] = LEARNED_ROLES, sizes: ExpandedSizes = ExpandedSizes()) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role`` and ``parts``, typed as :data:`PART`).

    Returns ``conv_id``; ``formatted``, the training string; ``loss``, the
    spans of it to learn from: the texts of ``learned_roles``; ``attachments``
    with their turn (from 0), kind, reference, place in the string and token
    count; and ``expanded_tokens``, the sum of these counts. Places count code
    points, ends excluded.

    Turns go by ``turn``, NULL first, then by role and parts; repeated rows are
    turns of their own. A NULL role, text or part is empty; a NULL ``conv_id``
    is one conversation; parts of unknown kinds are documents. Other columns
    are left out, and no rows give no conversations. A conversation must fit
    in memory, as every string of a row must.
    """
    learned_roles = tuple(learned_roles)
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHATS_AT_ONCE):
                piece, chats = batch.slice(at, CHATS_AT_ONCE), []
                for turns in piece.column(1):
                    chat = ChatWriter(learned_roles, sizes)
                    for t in turns:
                        chat.turn(t["role"].as_py(), t["parts"].as_py() or [])
                    chats.append(chat)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(["".join(c.pieces) for c in chats], pa.string()),
                     pa.array([c.loss for c in chats], _LOSS_TYPE), pa.array([c.attachments for c in chats], _ATTACHMENTS_TYPE),
                     pa.array([sum(a["tokens"] or 0 for a in c.attachments) for c in chats], pa.int64())],
                    ["conv_id", "formatted", "loss", "attachments", "expanded_tokens"],
                )

    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns")
    chats = rows.groupBy("conv_id").agg(ordered)
    return chats.mapInArrow(
        write, f"conv_id {id_type}, formatted string, loss array<{_SPAN}>, attachments array<{_ATTACHMENT}>, expanded_tokens bigint"
    )


_LOSS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ATTACHMENTS_TYPE = pa.list_(
    pa.struct([("turn", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())])
)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def chat_digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as digests that compare two versions without their texts.

    ``conv_id``; ``n_turns``; ``turns_sha256`` over role, line feed, text and
    line feed of each turn; ``loss_chars`` and ``loss_sha256`` of the texts to
    learn from; and ``formatted_chars``.
    """
    id_type = chats.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, loss in zip(batch.column(1), batch.column(2)):
                text = formatted.as_py()
                turns = read_chat(text)
                said = "".join(f"{role}\n{''.join(pieces)}\n" for role, pieces in turns)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in loss.as_py())
                rows.append((len(turns), _digest(said), len(learned), _digest(learned), len(text)))
            columns = zip(*rows) if rows else [()] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return chats.select("conv_id", "formatted", "loss").mapInArrow(
        read, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def format_chats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``conversations`` as training strings."""
    return format_chats(text_parts(read_input(spark, tables_dir, "conversations")))
