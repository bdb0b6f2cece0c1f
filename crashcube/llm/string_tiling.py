"""Find benchmark items that leaked into documents, also with their passages reordered.

A document and an item are compared by greedy string tiling: the longest run of words that both
share is marked in both, then the longest among what is still unmarked, and so on down to the
shortest run that counts. The order of the tiles does not matter. An item counts as leaked if the
tiles cover enough of its words. Runs are found with Karp-Rabin hashes of `run_words` words: only
documents that share such a hash with an item are compared at all.

An item shorter than `run_words` words leaks if all of it occurs in one piece. Items without words,
and null or empty texts, never match. The items are held in memory in blocks of bounded size, with
one pass over the documents for each block.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.llm.text import blocks, rolling, words_of

RUN_WORDS = 5
COVERAGE = 0.8
#: Pairs of equal places, of a document and an item, that are held at once, about.
PAIRS = 500_000
#: Characters of items that are sent to every task at once.
BLOCK_CHARS = 20_000_000

SCHEMA = "doc_id long, item_id long, coverage double, tiles int, longest_tile int"


def tile(document: np.ndarray, item: np.ndarray, runs: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Mark the longest shared runs first; returns (place in document, place in item, words) of each tile.

    `runs` are the maximal shared runs in that form. Of a run that is partly marked, the longest parts
    that are still free in both texts compete again. Ties go to the run that comes first in the document.
    """
    in_document, in_item = np.zeros(len(document), bool), np.zeros(len(item), bool)
    queue = [(-size, d, i) for d, i, size in runs]
    heapq.heapify(queue)
    tiles = []
    while queue:
        size, d, i = heapq.heappop(queue)
        size = -size
        taken = np.flatnonzero(in_document[d : d + size] | in_item[i : i + size])
        if not len(taken):
            in_document[d : d + size] = in_item[i : i + size] = True
            tiles.append((d, i, size))
            if in_item.all():
                break
            continue
        edges = np.concatenate(([-1], taken, [size]))
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a - 1 >= least:
                heapq.heappush(queue, (-int(b - a - 1), int(d + a + 1), int(i + a + 1)))
    return tiles


def joined(places: np.ndarray, in_item: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of matching places (document, item, how many), each joined with the one that continues it."""
    order = np.lexsort((places, places - in_item))
    places, in_item, sizes = places[order], in_item[order], sizes[order]
    new = np.ones(len(places), bool)
    new[1:] = (places[1:] != places[:-1] + sizes[:-1]) | (np.diff(places - in_item) != 0)
    first = np.flatnonzero(new)
    return places[first], in_item[first], np.add.reduceat(sizes, first) if len(first) else sizes


def shared_runs(document: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Maximal runs of equal words, `least` or more, as (place in document, place in item, words).

    `document` and `item` are hashes of `least` words in a row. Pairs of equal places are held in bounded slices.
    """
    entries = np.argsort(item, kind="stable")
    first = np.searchsorted(item[entries], document)
    counts = np.searchsorted(item[entries], document, side="right") - first
    seeds = np.flatnonzero(counts)
    first, counts, found = first[seeds], counts[seeds], []
    for k in np.split(np.arange(len(seeds)), np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS)) + 1):
        pair = np.arange(counts[k].sum()) - np.repeat(np.cumsum(counts[k]) - counts[k], counts[k]) + np.repeat(first[k], counts[k])
        found.append(joined(np.repeat(seeds[k], counts[k]), entries[pair], np.ones(len(pair), np.int64)))
    places, in_item, sizes = joined(*(np.concatenate(x) for x in zip(*found)))
    return list(zip(places.tolist(), in_item.tolist(), (sizes + least - 1).tolist()))


class Items:
    """Benchmark items with an index of the hashes of their runs of words."""

    def __init__(self, ids: list[int], texts: list[str | None], run_words: int):
        words = words_of([t or "" for t in texts])
        self.ids, self.run_words = ids, run_words
        self.words = np.split(words.hashes, words.offsets[1:-1]) if texts else []
        by_size = defaultdict(list)
        for k, item in enumerate(self.words):
            if len(item):
                least = min(run_words, len(item))
                found = rolling(item, least)
                by_size[least].append((found, np.full(len(found), k), np.arange(len(found))))
        self.index = {}
        for least, parts in by_size.items():
            hashes, item, at = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.index[least] = hashes[order], item[order], at[order]

    def leaks(self, document: np.ndarray, coverage: float) -> Iterator[tuple[int, float, int, int]]:
        """(item id, share of its words covered, tiles, longest tile) of each item that leaked."""
        for least, (hashes, items, at) in self.index.items():
            found = rolling(document, least)
            low = np.searchsorted(hashes, found)
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == found)
            if not len(hit):
                continue
            # Where the document's different runs stand in the items; how often it repeats them doesn't matter yet.
            shared = np.unique(found[hit])
            low = np.searchsorted(hashes, shared)
            count = np.searchsorted(hashes, shared, side="right") - low
            entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            order = entry[np.argsort(items[entry], kind="stable")]
            for part in np.split(order, np.flatnonzero(np.diff(items[order])) + 1):
                words = self.words[items[part[0]]]
                touched = np.zeros(len(words) + 1, np.int64)
                np.add.at(touched, at[part], 1)
                np.add.at(touched, at[part] + least, -1)
                if np.count_nonzero(np.cumsum(touched)) < coverage * len(words):
                    continue  # even all shared runs together cover too little
                tiles = tile(document, words, shared_runs(found, rolling(words, least), least), least)
                share = sum(t[2] for t in tiles) / len(words)
                if share >= coverage:
                    yield self.ids[items[part[0]]], share, len(tiles), max(t[2] for t in tiles)


def _sent_items(documents: DataFrame, benchmark: DataFrame, run_words: int, block_chars: int) -> Iterator[Broadcast]:
    """The items in blocks of bounded size, each sent to all tasks."""
    context = documents.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = int(size // block_chars) + 1
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).distinct().collect()
        yield context.broadcast(Items([r["item_id"] for r in rows], [r["text"] for r in rows], run_words))


def leaked_items(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, run_words: int = RUN_WORDS,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per (doc_id, item_id) where a document holds at least `coverage` of an item's words."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return reduce(DataFrame.unionByName, [texts.mapInArrow(_search(sent, coverage), SCHEMA)
                                          for sent in _sent_items(documents, benchmark, run_words, block_chars)])


def without_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, run_words: int = RUN_WORDS,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, with all their columns, that hold no item; each is judged where it is read."""
    for sent in _sent_items(documents, benchmark, run_words, block_chars):
        documents = documents.where(~_leaking(sent, coverage)(F.col("text")))
    return documents


def _leaking(sent: Broadcast, coverage: float):
    @F.pandas_udf("boolean")
    def leaking(texts):
        found = []
        for _, some in blocks(texts.where(texts.notna(), None).tolist()):
            words = words_of(some)
            found += [next(sent.value.leaks(document, coverage), None) is not None for document in np.split(words.hashes, words.offsets[1:-1])]
        return texts.notna() & found

    return leaking


def _search(sent, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch["doc_id"].to_pylist(), []
            for at, texts in blocks(batch["text"].to_pylist()):
                words = words_of(texts)
                for k, document in enumerate(np.split(words.hashes, words.offsets[1:-1])):
                    out += [(ids[at + k], *leak) for leak in sent.value.leaks(document, coverage)]
            columns = list(zip(*out)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "item_id", "coverage", "tiles", "longest_tile"])
    return run
