"""What each document filter removes, given the filters that run before it.

A document is read once, as UTF-8 bytes, by a transducer with two states, inside and outside a word. A
table gives the class of every byte; on the way, capitals, symbols and code points are counted, and every
word's span goes into a hash table whose matches are verified byte by byte, which counts distinct words.
All bytes of a block of texts take their steps together, in numpy arrays.

Filters are then conditions on these counts, and every document is reduced to the set of filters that it
fails. Counts by such sets answer every order in which the filters could run, without looking at a document
again: how many each removes, how many it would have removed had it run earlier, and its average share
over all orders (the Shapley value, here the sum over all orders).

Null texts are empty ones. A null part counts as the empty string. Of rows with equal texts only those with
the least id are not copies; rows that repeat an id with one text are no copies of each other. A null id is
the least of all. Labels that contradict each other count as good and as toxic alike. An empty table has no
parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcube.llm.text import _powers, mix

#: Bytes read at a time; one longer text is read on its own.
BLOCK_BYTES = 1_000_000

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"
WORD, CAPITAL, SYMBOL, CONTINUES = 1, 2, 4, 8
#: The classes of every byte. Continuation bytes belong to the code point before them.
CLASSES = np.array([(b not in SPACES) * WORD | (65 <= b <= 90) * CAPITAL | (b in SYMBOLS) * SYMBOL | (128 <= b < 192) * CONTINUES
                    for b in range(256)], np.uint8)


def equal_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the spans of `size` bytes from `a` and from `b` hold the same bytes; `data` has 8 bytes to spare."""
    eights = np.lib.stride_tricks.as_strided(data.view(np.uint8), (len(data) - 7, 8), (1, 1))
    same, left, at = np.ones(len(a), bool), np.flatnonzero(size), 0
    while len(left):
        if len(left) < 64 and at >= 64:  # a few long ones
            for k in left.tolist():
                same[k] = np.array_equal(data[a[k] + at : a[k] + size[k]], data[b[k] + at : b[k] + size[k]])
            break
        differ = eights[a[left] + at] != eights[b[left] + at]
        inside = np.arange(8) < (size[left] - at)[:, None]
        same[left] = ~np.any(differ & inside, axis=1)
        at += 8
        left = left[same[left] & (size[left] > at)]
    return same


def distinct_words(data: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: int) -> np.ndarray:
    """How many different words each text has; words are spans of `data`, `text` says whose."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + mix(text.astype(np.uint64)))
    sizes, mask = ends - starts, (1 << (2 * len(starts) + 1).bit_length()) - 1
    table, waiting = np.full(mask + 1, -1, np.int64), np.arange(len(starts))
    slot = (hashes & np.uint64(mask)).astype(np.int64)
    while len(waiting):
        free = table[slot] < 0
        table[slot[free]] = waiting[free]  # of several words for one slot, one gets it
        there = table[slot]
        match = (there != waiting) & (hashes[there] == hashes[waiting]) & (text[there] == text[waiting]) & (sizes[there] == sizes[waiting])
        at = np.flatnonzero(match)
        match[at] = equal_spans(data, starts[there[at]], starts[waiting[at]], sizes[waiting[at]])
        on = ~match & (there != waiting)
        waiting, slot = waiting[on], (slot[on] + 1) & mask
    return np.bincount(text[table[table >= 0]], minlength=texts)


def counted(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, distinct words, capitals, code points and symbols of texts that follow each other in `data`.

    Text i has the bytes from borders[i] to borders[i + 1].
    """
    texts, size = len(borders) - 1, int(borders[-1])
    kinds = CLASSES[data]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = kinds & WORD
    before, after = inside[:-2].copy(), inside[2:].copy()
    begun = borders[(borders > 0) & (borders < size)]
    before[begun], after[begun - 1] = False, False  # a new text begins outside a word
    starts, ends = np.flatnonzero(inside[1:-1] & ~before), np.flatnonzero(inside[1:-1] & ~after) + 1
    each = lambda places: np.diff(np.searchsorted(places, borders))
    points = np.diff(borders) - each(np.flatnonzero(kinds & CONTINUES))
    words = each(starts)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    distinct = distinct_words(padded, np.repeat(np.arange(texts), words), starts, ends, texts)
    return words, distinct, each(np.flatnonzero(kinds & CAPITAL)), points, each(np.flatnonzero(kinds & SYMBOL))


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, borders of texts in them) of runs of texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


STATISTICS = ("words", "distinct_words", "capitals", "code_points", "symbols")


def statistics(documents: DataFrame, part: str) -> DataFrame:
    """One row (doc_id, part, the five counts, digest of the text) per document."""
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), *((name, pa.int64()) for name in STATISTICS), ("digest", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, borders in _blocks(batch["text"]):
                count, whole = len(borders) - 1, memoryview(data)
                digests = [hashlib.sha256(whole[a:b]).digest() for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
                columns = [batch["doc_id"].slice(at, count), batch["part"].slice(at, count), *map(pa.array, counted(data, borders)), pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)
                at += count

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text").mapInArrow(
        run, ", ".join(["doc_id long", "part string", *(f"{name} long" for name in STATISTICS), "digest binary"]))


def failures(documents: DataFrame, labels: DataFrame, filters: dict[str, str], part: str) -> DataFrame:
    """Documents by part, set of failed filters and labels: (part, failed, good, toxic, documents).

    `filters` are failure conditions in SQL over the five counts. One more filter fails every text that a smaller
    doc_id has too. `failed` has one bit for each filter, in that order.
    """
    bits = sum((F.when(F.expr(fails), 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("__doc")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = statistics(documents, part).select("doc_id", "part", "digest", bits.alias("failed"))
    rows = rows.join(marked, F.col("doc_id") == F.col("__doc"), "left").withColumns(
        {"good": F.coalesce("good", F.lit(False)), "toxic": F.coalesce("toxic", F.lit(False))})
    kind = ["digest", "part", "failed", "good", "toxic"]
    # However often a text occurs, it leaves one row for each part and label. Repeated ids are counted first, as none is smaller.
    by_id = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("rows"))
    texts = by_id.groupBy(*kind).agg(F.sum("rows").alias("rows"), F.min(F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), "rows")).alias("first"))
    texts = texts.withColumn("least", F.min("first.id").over(Window.partitionBy("digest")))
    first = F.when(F.col("first.id") == F.col("least"), F.col("first.rows")).otherwise(0)
    split = F.array(F.struct(F.col("failed"), first.alias("documents")),
                    F.struct((F.col("failed") + (1 << len(filters))).alias("failed"), (F.col("rows") - first).alias("documents")))
    return texts.select("part", "good", "toxic", F.explode(split).alias("split")).groupBy("part", "split.failed", "good", "toxic").agg(
        F.sum("split.documents").alias("documents")).where(F.col("documents") > 0)


def orders(failed: DataFrame, names: str) -> DataFrame:
    """What every filter does at every place in every order, by part.

    `names` has one letter for each bit of `failed`. Returns (part, filter_order, step from 1, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley), all but the first three being numbers of documents.
    """
    count, spark = len(names), failed.sparkSession
    before = [(sum(1 << k for k in earlier), own, factorial(size) * factorial(count - 1 - size))
              for own in range(count) for size in range(count) for earlier in combinations([k for k in range(count) if k != own], size)]
    steps = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(1 << own).alias("own"), F.lit(times).alias("times")) for b, own, times in before])).alias("step")
    # From here on there are a few rows for each part: sets of failed filters, times filters and sets of earlier ones.
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    number = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0)).cast("long")
    answers = failed.select("*", steps).select("*", "step.*").groupBy("part", "before", "own", "times").agg(
        number(~fails & ~earlier).alias("kept"), number(fails & ~earlier).alias("removed"), number(fails & earlier).alias("redundant"),
        number(F.col("failed") == F.col("own")).alias("unique_fails"), number(fails & ~earlier & F.col("good")).alias("good_lost"),
        number(fails & ~earlier & F.col("toxic")).alias("toxic_lost"))
    shares = answers.groupBy("part", "own").agg(F.sum(F.col("removed") * F.col("times")).cast("long").alias("shapley"))
    places = [("".join(names[k] for k in order), step + 1, sum(1 << k for k in order[:step]), 1 << own)
              for order in permutations(range(count)) for step, own in enumerate(order)]
    places = F.broadcast(spark.createDataFrame(places, "filter_order string, step int, before int, own int"))  # the same for every input
    return answers.join(shares, ["part", "own"]).join(places, ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
