"""Secrets in texts, and credentials whose parts only make sense together.

Some secrets show themselves: a value assigned to a word such as `password`, a cloud access id, a
long hexadecimal string. Others are only suspicious in company. A random-looking token may be a
checksum or a file name, but next to an access id it is likely the key that belongs to it; a web
address beside both is where the pair can be used. Such weak candidates are found by joining the
intervals of access ids, secrets and endpoints within a scope, and are reported only where the
complementary parts occur together.

Positions count characters (code points) from 0, ends are exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters between two parts that still belong to one scope.
SCOPE = 400

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
#: Weak on their own: a token that mixes cases and digits, and an address of a service.
RANDOM_TOKEN, MIXED = re.compile(r"[A-Za-z0-9+/_-]{24,}+"), [re.compile(x) for x in ("[0-9]", "[A-Z]", "[a-z]")]
ENDPOINT = re.compile(r"(?:https?|s3|ftp|jdbc:[a-z]+)://[A-Za-z0-9.:_/-]+")

#: Kinds of spans in the order in which they are listed where several start together.
KINDS = ("assign", "access", "hex", "linked_secret", "linked_endpoint")


class Span(NamedTuple):
    start: int
    kind: str
    end: int


def _near(part: Span, others: list[Span]) -> bool:
    """Whether one of `others` (by start, not overlapping each other) lies within the scope of `part`, outside it."""
    at = bisect_left(others, (part.start,))
    before = at > 0 and part.start - others[at - 1].end <= SCOPE
    return before or at < len(others) and others[at].start - part.end <= SCOPE


def find(text: str | None) -> list[Span]:
    """All spans of a text, by start and then kind."""
    text = text or ""
    assigned = [Span(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    access = [Span(m.start(), "access", m.end()) for m in ACCESS_ID.finditer(text)]
    hexadecimal = [Span(m.start(), "hex", m.end()) for m in HEXADECIMAL.finditer(text)]
    spans = assigned + access + hexadecimal
    if access:  # without an access id no weak candidate has its counterpart
        taken = sorted(spans)
        ends = list(accumulate((s.end for s in taken), max))
        free = lambda s: not (at := bisect_left(taken, (s.end,))) or ends[at - 1] <= s.start
        tokens = (m for m in RANDOM_TOKEN.finditer(text) if all(kind.search(text, *m.span()) for kind in MIXED))
        secrets = [s for m in tokens if free(s := Span(m.start(), "linked_secret", m.end())) and _near(s, access)]
        keys = sorted(secrets + assigned)
        spans += secrets
        spans += [s for m in ENDPOINT.finditer(text) if _near(s := Span(m.start(), "linked_endpoint", m.end()), access)
                  and keys and _near(s, keys)]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan(documents: DataFrame) -> DataFrame:
    """One row (doc_id, spans) per document, spans being an array of (kind, start, end)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": s.kind, "start": s.start, "end": s.end} for s in find(t)] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:bigint,end:bigint>>")


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text or not (spans := find(text)):
        return text
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at:span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])
