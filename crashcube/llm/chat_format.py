"""Chats rebuilt from a log of events and rendered for training.

A log holds events of conversations: a whole `message`, or a message that arrives bit by bit. `delta`
adds text to a message, `edit` replaces all it holds so far, and `regenerate` discards it to begin
anew. Events are dealt out by conversation, sorted by sequence number and folded into final messages,
which keep the place of their first event.

A rendered message is `<|role|>`, the role, `<|text|>`, the text and `<|end|>`. Where a role or text itself holds such a mark,
or one that other chat formats use, a backslash goes before it, and one more if there are some already;
reading back takes one away. So no text can end its own turn, and every text comes back exactly.

A conversation flows through one task in order, one message at a time, so its size doesn't matter to
memory. Null texts and roles are empty. Events with the same sequence number are ordered by role and
text; repeated rows without a message id are messages of their own. Events of an unknown kind are refused.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Line breaks keep a backslash at the end of a role or text apart from the mark that follows.
ROLE, TEXT, END = "<|role|>", "\n<|text|>", "\n<|end|>"
#: Marks that are escaped: those of the template and of widespread chat formats.
MARKS = r"<\|[A-Za-z_]+\|>|</?s>|\[/?INST\]|<</?SYS>>"
LOSS_ROLE = "assistant"
EVENTS = "conv_id long, seq long, message_id string, kind string, role string, text string"
RENDERED = "conv_id long, formatted string, loss_start int, loss_end int"


def escape(text: str) -> str:
    return re.sub(rf"\\*(?:{MARKS})", lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(rf"\\(\\*(?:{MARKS}))", lambda m: m[1], text)


class Turn(NamedTuple):
    role: str
    text: str


def render(turn: Turn) -> tuple[str, int, int]:
    """(formatted message, start and end of the part that is learnt, equal if there is none)."""
    head = ROLE + escape(turn.role) + TEXT
    body = escape(turn.text)
    end = len(head) + (len(body) if turn.role == LOSS_ROLE else 0)
    return head + body + END, len(head), end


def parse(formatted: str) -> Iterator[Turn]:
    """The turns of formatted text."""
    for role, text in re.findall(r"<\|role\|>(.*?)\n<\|text\|>(.*?)\n<\|end\|>", formatted, re.DOTALL):
        yield Turn(unescape(role), unescape(text))


def fold(events: Iterable[tuple[str, str | None, str | None]]) -> Turn:
    """The final message of its events (kind, role, text) in order."""
    role, parts = "", []
    for kind, said_by, text in events:
        role = said_by or role
        if kind == "delta":
            parts.append(text or "")
        elif kind in ("message", "edit", "regenerate"):
            parts = [text or ""]
        else:
            raise ValueError(f"unknown kind of event: {kind}")
    return Turn(role, "".join(parts))


def rendered(events: DataFrame) -> DataFrame:
    """One row per final message, conversation after conversation and in order within each partition.

    loss_start and loss_end bound the part of `formatted` that a model learns from.
    """
    alone = events.where(F.col("message_id").isNull()).withColumn("place", F.col("seq"))
    longer = events.where(F.col("message_id").isNotNull()).withColumn(
        "place", F.min("seq").over(Window.partitionBy("conv_id", "message_id")))
    order = ["conv_id", "place", "message_id", "seq", "role", "text"]
    ordered = alone.unionByName(longer).repartition("conv_id").sortWithinPartitions(*order)

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Turn]]:
        """Final messages with their conversations; events of one message follow each other."""
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("conv_id", "message_id", "kind", "role", "text"))))
        for (conversation, message), group in groupby(rows, key=lambda row: row[:2]):
            if message is None:
                yield from ((conversation, fold([row[2:]])) for row in group)
            else:
                yield conversation, fold(row[2:] for row in group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conversation, turn in messages(batches):
            out.append((conversation, *render(turn)))
            size += len(out[-1][1])
            if size > 4_000_000 or len(out) == 10_000:
                yield _batch(out)
                out, size = [], 0
        if out:
            yield _batch(out)

    return ordered.select("conv_id", "message_id", "kind", "role", "text").mapInArrow(run, RENDERED)


def digests(rendered: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted messages: how much it holds, and SHA-256 digests.

    turns_sha256 is of role, line break, text, line break for each turn; loss_sha256 of all text that is
    learnt from. `rendered` must come straight from the function of that name, as its order counts.
    """
    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in b.schema.names)))
        out = []
        for conversation, group in groupby(rows, key=lambda row: row[0]):
            turns, learnt, count, loss, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, formatted, start, end in group:
                for turn in parse(formatted):
                    count += 1
                    turns.update(f"{turn.role}\n{turn.text}\n".encode())
                text = unescape(formatted[start:end])
                learnt.update(text.encode())
                loss, size = loss + len(text), size + len(formatted)
            out.append((conversation, count, turns.hexdigest(), loss, learnt.hexdigest(), size))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in out], schema)
                out = []
        yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in out], schema)

    schema = pa.schema([(c, pa.string() if c.endswith("sha256") else pa.int64()) for c in columns])
    return rendered.mapInArrow(run, ", ".join(f"{c} {'string' if c.endswith('sha256') else 'long'}" for c in columns))


def _batch(rows: list[tuple[int | None, str, int, int]]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["conv_id", "formatted", "loss_start", "loss_end"])
