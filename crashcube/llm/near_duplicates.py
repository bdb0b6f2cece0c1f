"""Classes of near-duplicate documents.

Texts are compared as sets of shingles of five words, weighted by how often each occurs. Exact copies
(the same words in the same order) are merged first, so a text with a million copies is compared once.
The rest get ProbMinHash sketches, cut into bands; texts that agree in a whole band share a bucket.

The text of a bucket that shares most with all buckets' members is its hub, and the others are compared
with it; the exact similarity of the whole texts decides, and linked texts form classes. Most texts have
their class by then. The stragglers outside their bucket's main class are held against all its other
members in blocks of bounded size: by their short sketches first, and as whole texts where those look
close enough, the likeliest first and only while their classes differ. A block returns the links that
join classes, never all pairs. So no link between two texts of a bucket is left out, but for the one in
2,000 or fewer at the very threshold whose sketches differ by chance.

Null and empty texts are alone in their class. A text without words equals only exact copies of it; one
of fewer than five words, only copies in its words. Repeated rows of one doc_id stay repeated. All other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.llm.probminhash import signatures, similarity, weighted
from crashcube.llm.text import blocks, mix, rolling, shingles_of, words_of
from crashcube.session import shared_dir, shuffles_freed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share a band with a probability of 99.99 %.
BANDS, ROWS = 24, 5
#: How far below the threshold a similarity estimated from sketches may lie: 3.3 standard errors at 0.8.
MARGIN = 0.12
#: Texts on either side of a block in which all are held against each other, and their characters, about.
BLOCK_TEXTS, BLOCK_CHARS = 1000, 10_000_000


def profiles(documents: DataFrame) -> DataFrame:
    """One row (doc_id, text_key, bands, sketch, chars) per document; equal text_keys mean the same words in the same order.

    The sketch holds 16 bits of each register.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch["text"].to_pylist()):
                ids = batch["doc_id"].slice(at, len(texts))
                words = words_of(texts)
                sets = weighted(*shingles_of(words, SHINGLE_WORDS))
                sketch = signatures(*sets, len(texts), BANDS * ROWS).reshape(len(texts), BANDS, ROWS)
                keys = np.zeros((len(texts), BANDS), np.uint64)
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(3) + sketch[:, :, k])
                bands = [row if size else [] for row, size in zip(keys.view(np.int64).tolist(), np.diff(words.offsets))]
                short = [row.tobytes() for row in sketch.reshape(len(texts), -1).astype(np.uint16)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(_text_keys(texts, words), pa.string()), pa.array(bands, pa.list_(pa.int64())),
                                                  pa.array(short, pa.binary()), pa.array(map(len, texts), pa.int64())],
                                                 ["doc_id", "text_key", "bands", "sketch", "chars"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, text_key string, bands array<bigint>, sketch binary, chars long")


def _text_keys(texts: list[str], words) -> list[str | None]:
    """128 bits of a text's words; of its characters if it has no words; null if it is empty."""
    keys: list[str | None] = []
    for k, text in enumerate(texts):
        own = words.hashes[words.offsets[k] : words.offsets[k + 1]]
        if not len(own):
            own = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        place = np.arange(len(own), dtype=np.uint64)
        sums = [int(np.sum(mix(own ^ mix(place + np.uint64(seed))), dtype=np.uint64)) for seed in (1, 1 << 40)]
        keys.append(f"{sums[0]:016x}{sums[1]:016x}{'' if words.offsets[k] < words.offsets[k + 1] else '-'}" if text else None)
    return keys


def _sets(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of each text in order, and how often each occurs."""
    owner, elements, weights = weighted(*shingles_of(words_of(texts), SHINGLE_WORDS))
    cuts = np.searchsorted(owner, np.arange(1, len(texts)))
    return list(zip(np.split(elements, cuts), np.split(weights, cuts)))


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those pairs (a, b) whose whole texts are similar enough."""
    sides = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple = (None, None)
        for batch in batches:
            a, b, left, right = (batch[c].to_pylist() for c in ("a", "b", "text_a", "text_b"))
            found = []
            for at, run_of in blocks(right):
                for k, other in enumerate(_sets(run_of), at):
                    if a[k] != known[0]:
                        known = a[k], _sets([left[k]])[0]
                    found.append(similarity(known[1], other) >= threshold)
            keep = pa.array(found, pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()).filter(keep), pa.array(b, pa.int64()).filter(keep)], ["a", "b"])

    return sides.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _links_in_block(band: int, straggles: np.ndarray, classes: np.ndarray, sketches: np.ndarray, text_at: Callable[[int], str],
                    threshold: float) -> Iterator[tuple[int, int]]:
    """Positions of linked texts in one block of a bucket of `band`, enough to join all classes that have links."""
    others, least, pairs = np.flatnonzero(~straggles), (threshold - MARGIN) * BANDS * ROWS, []
    for k in np.flatnonzero(straggles):
        agreed = np.count_nonzero(sketches[others] == sketches[k], axis=1)
        near = np.flatnonzero((agreed >= least) & (classes[others] != classes[k]))
        if len(near):  # two texts that share an earlier band meet there
            same = (sketches[others[near]] == sketches[k]).reshape(-1, BANDS, ROWS)[:, :band].all(axis=2).any(axis=1)
            near = near[~same]
            pairs.append(np.stack((agreed[near], np.full(len(near), k), others[near])))
    if not pairs:
        return
    ranked = np.concatenate(pairs, axis=1)
    joined: dict[int, int] = {}
    sets: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def top(of: int) -> int:
        while of in joined:
            of = joined[of]
        return of

    for a, b in ranked[1:, np.argsort(-ranked[0], kind="stable")].T.tolist():
        left, right = top(int(classes[a])), top(int(classes[b]))
        if left == right:
            continue
        for k in (a, b):
            if k not in sets:
                sets[k] = _sets([text_at(k)])[0]
        if similarity(sets[a], sets[b]) >= threshold:
            joined[left] = right
            yield a, b


def _straggler_links(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between texts of one bucket but different classes.

    `members` holds (band, key, id, chars, class, main), main being the bucket's main class. Every bucket is a
    grid of blocks, stragglers by members, so that no task holds more than a block, whatever the bucket's size.
    """
    straggles = F.col("class") != F.col("main")
    chars = lambda rows: F.sum(F.when(rows, F.col("chars")).otherwise(0))
    parts = lambda rows: F.ceil(F.greatest(F.count_if(rows) / BLOCK_TEXTS, chars(rows) / BLOCK_CHARS)).cast("int")
    grid = members.groupBy("band", "key").agg(parts(straggles).alias("rows"), parts(F.lit(True)).alias("columns"),
                                              F.count("*").alias("size")).where("rows > 0 AND size > 2").drop("size")
    placed = members.join(grid, ["band", "key"])
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    down = placed.where(straggles).withColumn("row", own("rows")).withColumn("column", every("columns")).withColumn("straggler", F.lit(True))
    across = placed.withColumn("column", own("columns")).withColumn("row", every("rows")).withColumn("straggler", F.lit(False))
    cells = down.unionByName(across).select(F.xxhash64("band", "key", "row", "column").alias("cell"), "band", "straggler", "id", "class")

    def linked(rows: pa.Table) -> pa.RecordBatch:
        cell, band, straggler, ids, of = (rows[c].to_numpy() for c in ("cell", "band", "straggler", "id", "class"))
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
        edges, found = np.concatenate(([0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)])), []
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            text_at = lambda k: rows["text"][start + k].as_py()
            found += [(ids[start + a], ids[start + b]) for a, b in _links_in_block(
                int(band[start]), straggler[start:end], of[start:end], sketch[start:end], text_at, threshold)]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            cell = held["cell"].to_numpy()
            whole = int(np.searchsorted(cell, cell[-1]))  # the last block may go on in the next batch
            if whole:
                yield linked(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None:
            yield linked(held)

    return cells.join(texts, "id").repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, class) for every id in `links` (a, b), the class being the least id that links lead to.

    Each round ties the larger neighbours of an id to the least one, then each id's smaller neighbours
    likewise, until every id hangs on its class directly. Rounds are checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = small.union(least).distinct().checkpoint()
        marks = [x.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first() for x in (links, after)]
        links = after
        if marks[0] == marks[1]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("class")).union(
                links.select("b", "b").distinct().toDF("id", "class"))


def classes(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row (doc_id, class_id, copies) per document; class_id is the least doc_id of its class.

    copies: documents that share exactly its words.
    """
    shared_dir(documents.sparkSession)
    profiled = profiles(documents).checkpoint()
    alone = profiled.where("text_key IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("copies"))
    profiled = profiled.where("text_key IS NOT NULL")
    distinct = profiled.groupBy("text_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"),
                                                F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
                                                F.first("chars").alias("chars"))
    of_text = distinct.select("text_key", "id", "copies")
    with shuffles_freed(documents.sparkSession):
        found = _linked(documents, distinct, threshold)
    if found is not None:
        of_text = of_text.join(found, "id", "left").withColumn("id", F.coalesce("class", "id"))
    return profiled.select("doc_id", "text_key").join(of_text, "text_key").select("doc_id", F.col("id").alias("class_id"), "copies").union(alone)


def _linked(documents: DataFrame, distinct: DataFrame, threshold: float) -> DataFrame | None:
    """(id, class) of the distinct texts (id, bands, sketch, chars) that are similar to another; None if there are none."""
    buckets = distinct.select("id", "chars", F.posexplode("bands").alias("band", "key"))
    sizes = buckets.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = buckets.join(sizes, ["band", "key"]).checkpoint()
    # A text that meets many others in its buckets has been changed least, and is the best to compare with.
    rank = members.groupBy("id").agg(F.sum("size").alias("met"))
    members = members.join(rank, "id").select("band", "key", "id", "chars", F.struct("met", (-F.col("id")).alias("id")).alias("rank")).checkpoint()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        rank.select(F.col("id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"]).checkpoint()

    hubs = members.groupBy("band", "key").agg(F.max_by("id", "rank").alias("a"))
    pairs = members.join(hubs, ["band", "key"]).where("id != a").select("a", F.col("id").alias("b")).distinct()
    links = _verified(pairs, texts, threshold).checkpoint()
    if links.isEmpty():
        now = members.withColumn("class", F.col("id"))
    else:
        now = members.join(components(links), "id", "left").withColumn("class", F.coalesce("class", "id"))
    now = now.checkpoint()
    main = now.groupBy("band", "key").agg(F.max_by("class", "rank").alias("main"), F.min("class").alias("low"), F.max("class").alias("high"))
    mixed = now.join(main.where("low != high").drop("low", "high"), ["band", "key"]).drop("rank")
    sketched = texts.join(distinct.select(F.col("id").alias("doc_id"), "sketch"), "doc_id").withColumnRenamed("doc_id", "id")
    links = links.union(_straggler_links(mixed, sketched, threshold)).checkpoint()
    return None if links.isEmpty() else components(links)
