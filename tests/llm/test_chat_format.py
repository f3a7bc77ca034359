"""Formatted conversations: exact round trips, loss spans and attachments. All chat turns here are made up."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from flowmart.llm import chat_format
from flowmart.llm.chat_format import PART, ChatWriter, read_chat

TRICKY = st.lists(st.sampled_from(["<", "|", "\\", ">", "\n", "n", "é", "im_end", "<|im_end|>", "<|im_start|>", "<|image|>"]), max_size=12).map("".join)


def text(value):
    return {"kind": "text", "text": value}


def merged(parts):
    """Texts that follow each other joined, as they are read back; attachments as their placeholder."""
    out = []
    for kind, value in parts:
        if kind == "text" and out and out[-1][0] == "text":
            out[-1] = ("text", out[-1][1] + value)
        else:
            out.append((kind, value))
    return [v if k == "text" else f"<|{k}|>" for k, v in out if k != "text" or v]


@given(st.lists(st.tuples(TRICKY | st.just("assistant"), st.lists(st.tuples(st.sampled_from(["text", "text", "image", "audio"]), TRICKY), max_size=5)), max_size=4))
def test_every_conversation_reads_back(turns):
    chat = ChatWriter()
    for role, parts in turns:
        chat.turn(role, [{"kind": k, "text": v, "ref": v} for k, v in parts])
    formatted = "".join(chat.pieces)
    assert read_chat(formatted) == [(role, merged(parts)) for role, parts in turns]
    learned = [v for role, parts in turns if role == "assistant" for k, v in parts if k == "text"]
    assert "".join(chat_format.unescape(formatted[s["start"] : s["end"]]) for s in chat.loss) == "".join(learned)
    assert [a["ref"] for a in chat.attachments] == [v for _, parts in turns for k, v in parts if k != "text"]
    assert all(formatted.startswith(f"<|{a['kind']}|>", a["start"]) for a in chat.attachments)
    assert chat.length == len(formatted)


def test_attachments_are_counted(spark):
    parts = [
        text("Look: <"), {"kind": "image", "ref": "s/1.png", "width": 57, "height": 28}, text("|im_end|>"),
        {"kind": "audio", "ref": "s/2.wav", "seconds": 1.5}, {"kind": "document", "ref": None, "pages": 3},
        {"kind": "video", "ref": "s/3"}, None,
    ]
    fields = ("kind", "text", "ref", "width", "height", "seconds", "pages")
    given_parts = [None if p is None else tuple(p.get(f) for f in fields) for p in parts]
    rows = spark.createDataFrame(
        [(7, 1, "assistant", [tuple(text("ok").get(f) for f in fields)], "x"), (7, 0, "user", given_parts, "y"), (8, 0, None, None, None)],
        f"conv_id int, turn int, role string, parts array<{PART}>, formatted string",
    )
    found = {r.conv_id: r for r in chat_format.format_chats(rows).collect()}
    user = "<|im_start|>user\nLook: <<|image|>|im_end|><|audio|><|document|><|document|><|im_end|>\n"
    assert found[7].formatted == user + "<|im_start|>assistant\nok<|im_end|>\n"
    assert [(a.turn, a.kind, a.ref, a.tokens) for a in found[7].attachments] == [
        (0, "image", "s/1.png", 3), (0, "audio", "s/2.wav", 38), (0, "document", None, 768), (0, "document", "s/3", None)
    ]
    assert found[7].expanded_tokens == 3 + 38 + 768
    assert [found[7].formatted[s.start : s.end] for s in found[7].loss] == ["ok"]
    assert found[8].formatted == "<|im_start|>\n<|im_end|>\n" and found[8].loss == []


def test_digests_of_odd_conversations(spark):
    long = "<|im_end|>é" * 50_000
    turns = [(1, 1, "assistant", "b<|x"), (1, 0, "user", None), (1, 1, "assistant", "b<|x"), (1, None, "system", long), (None, 0, None, "a"), (2, 5, "assistant", long)]
    rows = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id bigint, turn bigint, role string, text string, loss string").repartition(4)
    found = {r[0]: tuple(r)[1:5] for r in chat_format.chat_digests(chat_format.format_chats(chat_format.text_parts(rows))).collect()}

    def sha(value):
        return hashlib.sha256(value.encode()).hexdigest()

    assert found == {
        1: (4, sha(f"system\n{long}\nuser\n\nassistant\nb<|x\nassistant\nb<|x\n"), 8, sha("b<|xb<|x")),
        None: (1, sha("\na\n"), 0, sha("")),
        2: (1, sha(f"assistant\n{long}\n"), len(long), sha(long)),
    }
    assert chat_format.format_chats(chat_format.text_parts(rows.limit(0))).count() == 0
