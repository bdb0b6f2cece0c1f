"""Token ids of documents in files of the smallest fixed width, with random access.

A vocabulary of 49,408 ids needs 16 bits for each, one of 32,000 needs 15. Ids are packed without gaps
in blocks; a file is

    magic "IDS1", then as little-endian unsigned 32-bit: bits per id, ids per block
    the blocks, each beginning at a whole byte
    block offsets, doc_ids, starts of the documents in ids and the number of ids, as 64-bit integers
    number of blocks and of documents, as 64-bit integers

so any range of ids is found by its block and unpacked with numpy alone. Files follow each other in
ascending order of doc_id. Each is written under a passing name and then renamed, so a task that is
run again after a lost executor leaves one whole file.

Null and empty texts hold the end id alone; a null doc_id sorts first and reads back as -1.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashcube.llm.text import Remembered, blocks

MAGIC = b"IDS1"
BLOCK_IDS = 65_536


def width(vocabulary: int) -> int:
    """The fewest bits that hold every id of a vocabulary of that size."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"the id {ids.max()} does not fit {bits} bits")
    if bits in (8, 16, 32):  # whole bytes have the same form
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=bits * count, bitorder="little").reshape(count, bits)
    whole = np.zeros((count, 4), np.uint8)
    packed = np.packbits(each, axis=1, bitorder="little")
    whole[:, : packed.shape[1]] = packed
    return whole.view("<u4").ravel()


class Writer:
    def __init__(self, out, bits: int, block_ids: int = BLOCK_IDS):
        self.out, self.bits, self.block_ids = out, bits, block_ids
        self.doc_ids: list[int] = []
        self.starts, self.offsets, self.waiting, self.held = [0], [12], [], 0
        out.write(MAGIC + np.array([bits, block_ids], "<u4").tobytes())

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(-1 if doc_id is None else doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.block_ids:
            self._flush(self.held // self.block_ids)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for k in range(count):
            data = pack(ids[k * self.block_ids : (k + 1) * self.block_ids], self.bits)
            self.out.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.waiting = [ids[count * self.block_ids :]]
        self.held = len(self.waiting[0])

    def close(self) -> None:
        if self.held:
            self._flush(1)
        for numbers in (self.offsets, self.doc_ids, self.starts, [len(self.offsets) - 1, len(self.doc_ids)]):
            self.out.write(np.array(numbers, "<i8").tobytes())


class Reader:
    """Random access to a file of ids by position or document."""

    def __init__(self, source):
        self.source = source
        source.seek(0)
        head = source.read(12)
        if head[:4] != MAGIC:
            raise ValueError("not a file of packed ids")
        self.bits, self.block_ids = np.frombuffer(head[4:], "<u4").tolist()
        source.seek(-16, io.SEEK_END)
        block_count, count = np.frombuffer(source.read(16), "<i8").tolist()
        size = 8 * (block_count + 1 + count + count + 1)
        source.seek(-16 - size, io.SEEK_END)
        self.offsets, self.doc_ids, self.starts = np.split(
            np.frombuffer(source.read(size), "<i8"), [block_count + 1, block_count + 1 + count])

    def ids(self, start: int, end: int) -> np.ndarray:
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        self.source.seek(int(self.offsets[first]))
        parts = []
        for k in range(first, last + 1):
            count = min(self.block_ids, int(self.starts[-1]) - k * self.block_ids)
            parts.append(unpack(self.source.read(int(self.offsets[k + 1] - self.offsets[k])), self.bits, count))
        return np.concatenate(parts)[start - first * self.block_ids : end - first * self.block_ids]

    def documents(self, ids_at_once: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, start, ids) of every document in order, reading many at a time."""
        at = 0
        while at < len(self.doc_ids):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + ids_at_once, side="right")) - 1)
            ids, base = self.ids(int(self.starts[at]), int(self.starts[to])), self.starts[at]
            for k in range(at, to):
                yield int(self.doc_ids[k]), int(self.starts[k]), ids[self.starts[k] - base : self.starts[k + 1] - base]
            at = to


#: Letters, and ASCII punctuation other than apostrophes after them.
ENDING = re.compile(r"([^\W\d_]++)([!-&(-/:-@\[-`{-~]++)")


def _latin(text: str) -> bool:
    """Whether all characters are among the first 256."""
    try:
        return bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class WordEncoder:
    """Whole texts through a tokenizer that splits at spaces and line breaks and ignores letter case.

    Each distinct word is encoded once, many in one text with an added token between them, whose id then tells
    them apart; punctuation at its end is encoded apart from the letters before it, as the tokenizer splits there.
    Only texts in Latin letters are lowered beforehand, as others may compose differently after it. A text that holds one of the tokenizer's added tokens, such as
    <|endoftext|>, is encoded whole and as it is: those have ids of their own, and letter case counts in them.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        #: Whether a text holds an added token, in any letter case.
        self.holds_added = re.compile("|".join(re.escape(token.content) for token in added.values()) or r"(?!)", re.IGNORECASE).search
        self.border = next(((i, token.content) for i, token in added.items() if token.special and not (token.lstrip or token.rstrip)), None)
        self.parts = Remembered(self._encode, memory=120_000_000)
        self.pieces = Remembered(self._encode_pieces, memory=60_000_000)
        for text in ("A b", "a  B\n", " a\n\nb "):
            if self.tokenizer.encode(text, add_special_tokens=False).ids != self.encode(["a", "b"], joined=True):
                raise ValueError("this tokenizer keeps spaces or letter case, which is not supported")

    def _encode(self, words: list[str]) -> list[bytes]:
        return self.pieces.join([[m[1], m[2]] if (m := ENDING.fullmatch(word)) and m[1].lower().isalpha() else [word] for word in words])

    def _encode_pieces(self, words: list[str]) -> list[bytes]:
        each = lambda texts: [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        found: list[bytes] = [b""] * len(words)
        alone = [k for k, word in enumerate(words) if not self.border or len(word) > 1_000 or self.holds_added(word)]
        for k, ids in zip(alone, each([words[k] for k in alone])):
            found[k] = ids.tobytes()
        joined = sorted({*range(len(words))} - {*alone})
        for at in range(0, len(joined), 50_000):
            runs = [joined[k : k + 500] for k in range(at, min(at + 50_000, len(joined)), 500)]
            for run, ids in zip(runs, each([self.border[1].join([words[k] for k in run]) for run in runs])):
                ends = np.append(np.flatnonzero(ids == self.border[0]), len(ids))
                if len(ends) != len(run):
                    raise ValueError("the added token between words does not keep them apart")
                start = 0
                for k, end in zip(run, ends.tolist()):
                    found[k] = ids[start:end].tobytes()
                    start = end + 1
        return found

    def encode(self, texts: list[str], joined: bool = False):
        found = [np.frombuffer(x, np.uint32) for x in self.parts.join([self._words(t) for t in texts])]
        return np.concatenate(found).tolist() if joined else found

    def _words(self, text: str) -> list[str]:
        if self.holds_added(text):
            return [text]
        return (text.lower() if text.isascii() or _latin(text) else text).replace("\n", " ").split(" ")


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The encoder of a tokenizer; a Python worker keeps it, and the words it remembers, from task to task."""
    return WordEncoder(definition)


def width_for(definition: str) -> int:
    """The fewest bits that hold every id of a tokenizer."""
    tokenizer = Tokenizer.from_str(definition)
    return width(1 + max(tokenizer.get_vocab(with_added_tokens=True).values(), default=0))


def encoded(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    """One row (doc_id, ids) per document: its ids with the end id, as unsigned integers of 16 or 32 bits."""
    sent, kind = documents.sparkSession.sparkContext.broadcast(definition), _plain(max(width_for(definition), width(end_id + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(sent.value)
        for batch in batches:
            for at, texts in blocks(batch["text"].to_pylist(), 1_000_000):
                ids = [np.append(x, np.uint32(end_id)).astype(kind).tobytes() for x in encoder.encode(texts)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def _plain(bits: int) -> str:
    """How ids of so many bits travel between tasks."""
    return "<u2" if bits <= 16 else "<u4"


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path there."""
    return fs.FileSystem.from_uri(pyarrow_uri(folder))


def pyarrow_uri(folder: str) -> str:
    """A folder's address as pyarrow writes it; Spark names the connector in some schemes."""
    scheme, found, rest = folder.partition("://")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}" if found else folder


def file_of(doc_id: Column, borders: list[float]) -> Column:
    """How many of the ascending `borders` lie below a doc_id, by binary search; 0 for null."""
    if not borders:
        return F.lit(0)
    sorted_borders, steps = F.array(*map(F.lit, borders)), [1 << k for k in reversed(range(len(borders).bit_length()))]

    def step(at: Column, size: Column) -> Column:
        there = F.least(at + size, F.lit(len(borders)))
        return F.when((at + size <= len(borders)) & (F.element_at(sorted_borders, there) < doc_id), at + size).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def write(rows: DataFrame, doc_ids: DataFrame, folder: str, bits: int, files: int | None = None) -> list[tuple[str, int, int]]:
    """Write rows of ids into a new folder, `bits` for each; (path, documents, ids) of each file, in order.

    `doc_ids` holds the doc_id of every row and decides which file takes which. `files` defaults to the
    session's number of shuffle partitions.
    """
    spark = rows.sparkSession
    files, kind = files or int(spark.conf.get("spark.sql.shuffle.partitions")), _plain(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        store, root = storage(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/ids-{TaskContext.get().partitionId():06d}.bin"
        passing = f"{path}.{uuid.uuid4().hex}"
        with store.open_output_stream(passing) as out:
            writer = Writer(out, bits)
            for batch in chain([first], batches):
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                    writer.add(doc_id, np.frombuffer(ids, kind))
            writer.close()
        store.move(passing, path)
        made = [[path], [len(writer.doc_ids)], [writer.starts[-1]]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in made], ["path", "documents", "ids"])

    # The cuts come from the ids alone: a range partitioning would encode all texts once more to sample them.
    share = [k / files for k in range(1, files)]
    exact = min(0.001, 0.1 / files)  # borders are off by a tenth of a file at most
    cuts = sorted(set(doc_ids.select(F.col("doc_id").cast("long")).approxQuantile("doc_id", share, exact))) if share else []
    ordered = rows.repartitionById(len(cuts) + 1, file_of(F.col("doc_id"), cuts)).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    made = ordered.mapInArrow(run, "path string, documents long, ids long").collect()  # one row per file
    return sorted((r["path"], r["documents"], r["ids"]) for r in made)


def read(spark: SparkSession, folder: str, files: list[tuple[str, int, int]]) -> DataFrame:
    """Per document of the written files: doc_id, start among all ids, n_tokens and the CRC-32 of its ids."""
    starts = np.concatenate(([0], np.cumsum([ids for _, _, ids in files]))).tolist()
    sent = spark.sparkContext.broadcast([(path, start) for (path, _, _), start in zip(files, starts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = storage(folder)
        for batch in batches:
            for k in batch["id"].to_pylist():
                path, base = sent.value[k]
                with store.open_input_file(path) as source:
                    rows = [(d, base + s, len(x), crc32(x.astype("<u4").tobytes())) for d, s, x in Reader(source).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
