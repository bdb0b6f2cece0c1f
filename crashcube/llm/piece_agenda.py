"""Encode and decode texts with a merge-type (BPE) SentencePiece vocabulary.

A text starts as single characters. An agenda holds every adjacent pair that forms a piece, best
score first and leftmost first among equals; the best pair is merged and its new neighbours join the
agenda, until it is empty. Characters outside the vocabulary become the pieces of their UTF-8 bytes.
The agenda of a long part is a heap. Short parts take their steps together, each from its own agenda, in
numpy arrays.

Where no piece of the vocabulary continues across a place, no merge can either, so texts are cut there
(before a space that follows something else, around line breaks, between a letter and a full stop) and each distinct part is worked
out once. Each new part is also encoded by the sentencepiece library, batch by batch, and a difference
stops the job.

Null is an empty text; an empty text has no pieces besides the end id. Repeated rows are encoded alike.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.llm.text import Remembered, codes_of

SPACE = "▁"
LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
PARTS = re.compile(f"\n|{SPACE}*+{LETTER}++(?=[.,])|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
#: Parts of fewer characters take their steps together.
LONGEST = 64
#: Place in the agenda's order of a pair that forms no piece.
NEVER = 1 << 40


class PieceCodec:
    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        kinds = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        self.ids = {library.id_to_piece(i): i for i in range(size) if not any(kind(i) for kind in kinds)}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = library.eos_id()
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.|{LETTER}[.,]", piece) for piece in self.ids) or any(map(library.is_unused, range(size))) \
                or library.encode("a  b\n", out_type=str)[:2] != [SPACE + "a", SPACE] or not library.is_byte(self.bytes[0]):
            raise ValueError("this vocabulary joins pieces across spaces or normalises texts, which is not supported")
        #: Agenda key of a piece: better scores are smaller.
        self.cost = {piece: -library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self._tabulate()
        self.parts = Remembered(self._checked)

    def _tabulate(self) -> None:
        """Ids of characters, and of all pairs of pieces that form a piece, with their place in the agenda's order."""
        self.characters = np.full(0x110000, -1, np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        pairs = sorted((self.ids[a] * len(self.ids) * 2 + self.ids[b], cost, self.ids[piece])
                       for piece, cost in self.cost.items() for k in range(1, len(piece))
                       if (a := piece[:k]) in self.ids and (b := piece[k:]) in self.ids)
        keys, costs, made = zip(*pairs)
        self.pairs, self.made = np.array([*keys, 1 << 62]), np.array([*made, -1])
        self.order = np.append(np.unique(costs, return_inverse=True)[1], NEVER)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where in the table a pair stands; the last place if it forms no piece."""
        key = left * (len(self.ids) * 2) + right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), at, len(self.pairs) - 1)

    def merge_short(self, parts: list[str]) -> list[list[int]]:
        """The ids of many short parts; in each step, every part merges the best pair of its agenda."""
        if not parts:
            return []
        codes = codes_of("".join(parts)).astype(np.int64)
        part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        symbols = self.characters[codes]
        symbols = np.where(symbols < 0, -1 - codes, symbols)  # outside the vocabulary: the character itself
        done = []
        pair = np.append(self._pairs(symbols[:-1], symbols[1:]), len(self.pairs) - 1)
        pair[np.flatnonzero(np.diff(part))] = len(self.pairs) - 1
        while len(part):
            new = np.append(True, part[1:] != part[:-1])
            first = np.flatnonzero(new)
            key = self.order[pair] * LONGEST + (np.arange(len(part)) - first[np.cumsum(new) - 1])
            best = np.minimum.reduceat(key, first)
            on = best < NEVER * LONGEST
            sizes = np.diff(np.append(first, len(part)))
            going = np.repeat(on, sizes)
            done.append((part[~going], symbols[~going]))
            at = first[on] + best[on] % LONGEST
            symbols[at] = self.made[pair[at]]
            going[at + 1] = False
            pair[at] = pair[at + 1]  # whether a symbol follows in the same part; its pair is looked up below
            last = np.append(part[1:] != part[:-1], True)
            ends = last[at + 1]
            moved = np.cumsum(going) - 1
            part, symbols, pair, at = part[going], symbols[going], pair[going], moved[at]
            inner = at[~ends]
            pair[inner] = self._pairs(symbols[inner], symbols[inner + 1])
            pair[at[ends]] = len(self.pairs) - 1
            before = at[(at > 0)]
            before = before[part[before - 1] == part[before]] - 1
            pair[before] = self._pairs(symbols[before], symbols[before + 1])
        part, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(part, kind="stable")
        found = np.split(symbols[order], np.cumsum(np.bincount(part, minlength=len(parts)))[:-1])
        return [self._spelled(x.tolist()) for x in found]

    def _spelled(self, symbols: list[int]) -> list[int]:
        if min(symbols) >= 0:
            return symbols
        return [i for s in symbols for i in ([s] if s >= 0 else [self.bytes[b] for b in chr(-1 - s).encode()])]

    def merge(self, part: str) -> list[int]:
        """The ids of one part, by the agenda."""
        symbols: list[str | None] = list(part)
        cost, size = self.cost, len(symbols)
        before, after = list(range(-1, size - 1)), [*range(1, size), -1]
        agenda = [(c, i, i + 1, p) for i in range(size - 1) if (c := cost.get(p := part[i : i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, i, j, piece = heappop(agenda)
            left, right = symbols[i], symbols[j]
            if left is None or right is None or after[i] != j or len(left) + len(right) != len(piece):
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = piece, None
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (c := cost.get(p := piece + symbols[k])) is not None:
                    heappush(agenda, (c, i, k, p))
            if (h := before[i]) >= 0 and (c := cost.get(p := symbols[h] + piece)) is not None:
                heappush(agenda, (c, h, i, p))
        ids = []
        for symbol in symbols:
            if symbol is not None:
                found = self.ids.get(symbol)
                ids += [found] if found is not None else [self.bytes[b] for b in symbol.encode()]
        return ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, without an end id."""
        joined = self.parts.join([PARTS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts])
        return [np.frombuffer(x, np.int32) for x in joined]

    def _checked(self, parts: list[str]) -> Iterator[bytes]:
        """Ids of parts, compared with the library's; a line break in front keeps its leading space apart."""
        theirs = self.library.encode(["\n" + part for part in parts], num_threads=1)
        short = iter(self.merge_short([p for p in parts if len(p) < LONGEST]))
        for part, other in zip(parts, theirs):
            ids = next(short) if len(part) < LONGEST else self.merge(part)
            if ids != other[2:]:
                raise ValueError(f"the pieces of {part[:80]!r} differ from the sentencepiece library's")
            yield np.array(ids, np.int32).tobytes()

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1) if ids else []


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model; a Python worker keeps it, and the parts it remembers, from task to task."""
    return PieceCodec(model)


def _runs(texts: list[str | None], limit: int = 2_000_000) -> Iterator[slice]:
    """Slices of a batch that hold about `limit` characters at most, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or "") > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if texts:
        yield slice(start, len(texts))


def _mapped(documents: DataFrame, model: bytes, columns: dict[str, str], make) -> DataFrame:
    """doc_id with what `make` (codec, texts) returns for the texts of a run, as further columns."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), *((n, {"bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}[t]) for n, t in columns.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(sent.value)
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for part in _runs(texts):
                made = make(codec, texts[part])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([ids[part], *made], schema)], schema=schema)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, ", ".join(["doc_id long", *(f"{n} {t}" for n, t in columns.items())]))


def encoded(documents: DataFrame, model: bytes) -> DataFrame:
    """One row (doc_id, ids) per document; ids end with the end id."""
    return _mapped(documents, model, {"ids": "array<int>"}, lambda codec, texts: [[np.append(x, codec.end) for x in codec.encode(texts)]])


def decoded(rows: DataFrame, model: bytes) -> DataFrame:
    """One row (doc_id, text) per row of ids."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text(ids):
        import pandas as pd
        library = sentencepiece.SentencePieceProcessor(model_proto=sent.value)
        return pd.Series(library.decode([x.tolist() for x in ids], num_threads=1), dtype=object)

    return rows.select("doc_id", text("ids").alias("text"))


def digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of ids, and SHA-256 digests of the ids and of the text they decode to."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def make(codec: PieceCodec, texts: list[str | None]) -> list[list]:
        ids = [[*x.tolist(), codec.end] for x in codec.encode(texts)]
        return [[len(x) for x in ids], [sha(" ".join(map(str, x))) for x in ids], [sha(t) for t in codec.decode(ids)]]

    return _mapped(documents, model, {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, make)
