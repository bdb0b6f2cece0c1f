"""Approximate nearest neighbours by largest inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample by splitting it into clusters, those into smaller ones and so on.
Every vector is then filed under one leaf. A query opens the tree best bin first: a priority queue holds
the branches seen so far, and the one whose centre is nearest is opened next, until enough leaves have
been reached and these hold enough vectors for a whole result. How many leaves are enough is measured: some sampled vectors are kept out of the tree, compared with
every vector there is, and the number is widened until it reaches nearly all of their true neighbours. So it
also holds where the sample is a small part of the input. Scores are inner products of the original vectors in
double precision.

A further component makes all vectors equally long, so that the largest inner product is the smallest
distance. Equal vectors are searched once, and only as many of their ids are carried along as a result can
hold.

Neighbouring leaves stand on one of a fixed number of shelves. A query goes to each shelf once, with the
list of leaves to open there, and brings back one short list of neighbours, however fine the leaves are.
A shelf with many vectors, or visited by many queries, is split over several tasks. Queries filed under close
leaves form a crowd, and vectors are only sent where a crowd visits their shelf.

Vectors that are null, zero, or hold null or non-finite components take no part; neither do those whose
number of components is not the most common one. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcube.session import shared_dir

#: Numbers in the sample that the tree is fitted on; with 64 components that is 62,500 vectors.
SAMPLE_NUMBERS = 4_000_000
#: A leaf is split while it holds more sampled vectors than this, so that each keeps dozens, however large the input.
BRANCHES, LEAF_VECTORS = 8, 256
#: Share of the true neighbours that calibration asks for, and the queries it uses at most.
RECALL, TRIALS = 0.97, 200
SHELVES = 32
#: Vectors of one shelf, and queries to it, that one task holds, about.
PART_VECTORS = 20_000


@dataclass
class Tree:
    """Nodes by number; node 0 is the root and a node without children is a leaf."""

    longest: float
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    shelf: np.ndarray | None = None  # by node; set for leaves
    held: np.ndarray | None = None  # vectors filed under each leaf, by node

    def extended(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest**2 - np.sum(vectors**2, axis=1)))
        return np.column_stack([vectors, rest])

    def grow(self, points: np.ndarray, leaf: int, random: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(points.mean(axis=0))
        self.children.append([])
        if len(points) > leaf and len(parts := _clusters(points, BRANCHES, random)) > 1:
            self.children[node] = [self.grow(part, leaf, random) for part in parts]
        return node

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point is filed under: the nearest branch at every fork."""
        found, open_nodes = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while open_nodes:
            node, own = open_nodes.pop()
            found[own] = node
            if (kids := self.children[node]) and len(own):
                nearest = _distances(points[own], np.stack([self.centres[k] for k in kids])).argmin(axis=1)
                open_nodes += [(kid, own[nearest == k]) for k, kid in enumerate(kids)]
        return found

    def best_leaves(self, point: np.ndarray, count: int, vectors: int = 0) -> list[int]:
        """The first leaves reached when the nearest branch seen so far is always opened next.

        There are `count` of them or more, until they hold so many vectors.
        """
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < count or held < vectors):
            _, node = heapq.heappop(queue)
            if kids := self.children[node]:
                far = _distances(point[None], np.stack([self.centres[k] for k in kids]))[0]
                for distance, kid in zip(far.tolist(), kids):
                    heapq.heappush(queue, (distance, kid))
            else:
                found.append(node)
                held += self.held[node] if vectors else 0
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, less a part that is the same for a whole row."""
    return np.sum(b**2, axis=1) - 2 * a @ b.T


def _clusters(points: np.ndarray, count: int, random: np.random.Generator, rounds: int = 8) -> list[np.ndarray]:
    centres = points[random.choice(len(points), count, replace=False)]
    for _ in range(rounds):
        own = _distances(points, centres).argmin(axis=1)
        centres = np.stack([points[own == k].mean(axis=0) if np.any(own == k) else centres[k] for k in range(count)])
    own = _distances(points, centres).argmin(axis=1)
    return [part for k in range(count) if len(part := points[own == k])]


def fit(sample: np.ndarray, longest: float, leaf: int = LEAF_VECTORS) -> Tree:
    tree = Tree(longest)
    points = tree.extended(sample)
    tree.grow(points, leaf, np.random.default_rng(11))
    sizes = np.bincount(tree.leaves(points), minlength=len(tree.children))
    tree.shelf = (np.cumsum(sizes) - sizes) * SHELVES // (len(sample) + 1)  # close leaves have close numbers
    return tree


def true_neighbours(filed: DataFrame, ids: np.ndarray, trials: np.ndarray, sample: np.ndarray, count: int) -> pa.Table:
    """(trial, leaf) of the `count` nearest of all filed vectors to each trial, other than itself."""
    floor = np.full(len(trials), -np.inf)
    if len(sample) >= count:  # the nearest of all are no farther than the nearest in the sample
        floor = np.partition(trials @ sample.T, -count, axis=1)[:, -count]
        floor -= 1e-9 * np.abs(floor)  # sums may be rounded differently there

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                scores = trials @ _matrix(b["embedding"]).T
                trial, at = np.nonzero((scores >= floor[:, None]) & (ids[:, None] != b["id"].to_numpy()))
                yield pa.RecordBatch.from_arrays([pa.array(trial), b["leaf"].take(pa.array(at)), pa.array(scores[trial, at])],
                                                 ["trial", "leaf", "score"])

    near = filed.select("id", "embedding", "leaf").mapInArrow(compare, "trial long, leaf long, score double")
    place = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score")))
    return near.withColumn("place", place).where(F.col("place") <= count).select("trial", "leaf").toArrow()


def visits_for(tree: Tree, trials: np.ndarray, near: pa.Table, recall: float) -> int:
    """How many leaves a query has to open to reach that share of the trials' neighbours."""
    if not near.num_rows:
        return 1
    place = np.zeros((len(trials), len(tree.children)), np.int64)
    for k, point in enumerate(tree.extended(trials, query=True)):
        order = tree.best_leaves(point, len(tree.children))
        place[k, order] = np.arange(len(order))
    needed = np.sort(place[near["trial"].to_numpy(), near["leaf"].to_numpy()])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part, as doubles."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (size["size"] if size else 0))


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def best_in_leaves(leaf: np.ndarray, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, opened: list[np.ndarray],
                   count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of points, id, score) of the `count` best vectors that each point finds in the leaves it opens.

    `leaf` holds each vector's leaf in ascending order.
    """
    row, wanted = np.repeat(np.arange(len(points)), [len(x) for x in opened]), np.concatenate(opened)
    order = np.argsort(wanted, kind="stable")
    row, wanted = row[order], wanted[order]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for one in np.unique(leaf):
        own = slice(*np.searchsorted(leaf, [one, one + 1]))
        by = row[slice(*np.searchsorted(wanted, [one, one + 1]))]
        scores = points[by] @ vectors[own].T
        if scores.shape[1] > count:
            at, near = np.nonzero(scores >= np.partition(scores, -count, axis=1)[:, -count, None])  # ties stay in
        else:
            at, near = (x.ravel() for x in np.indices(scores.shape))
        found.append((by[at], ids[own][near], scores[at, near]))
    row, near, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((near, -score, row))
    row, near, score = row[order], near[order], score[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[keep], near[keep], score[keep]


def nearest(vectors: DataFrame, every: int, count: int = 20, recall: float = RECALL) -> DataFrame:
    """The `count` nearest other vectors of each whose vec_id is divisible by `every`.

    Returns (query_id, rank from 1, vec_id, score).
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = usable(vectors).checkpoint()
    queries = rows.where(F.col("vec_id") % every == 0)
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = rows.withColumn("place", first).where(F.col("place") <= count + 1).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    facts = distinct.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("size"),
                         F.sqrt(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).alias("longest")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not facts["rows"]:
        return spark.createDataFrame([], schema)
    share = min(1.0, SAMPLE_NUMBERS / facts["size"] / facts["rows"])
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003).select("id", "embedding").toArrow()
    ids, points = sample["id"].to_numpy(), _matrix(sample["embedding"])
    kept_out, fitted = np.split(np.random.default_rng(7).permutation(len(ids)), [min(TRIALS, len(ids) // 5)])
    tree = fit(points[fitted], facts["longest"])
    sent = spark.sparkContext.broadcast(tree)  # its size is bounded by the sample's

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                leaves = sent.value.leaves(sent.value.extended(_matrix(b["embedding"])))
                yield pa.RecordBatch.from_arrays([b["id"], b["embedding"], b["size"], pa.array(leaves), pa.array(sent.value.shelf[leaves])],
                                                 ["id", "embedding", "size", "leaf", "shelf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, visits, crowds, split = opening.value
        for b in batches:
            row, shelves, opened = [], [], []
            for k, point in enumerate(tree.extended(_matrix(b["embedding"]), query=True) if b.num_rows else []):
                leaves = np.sort(tree.best_leaves(point, visits, count + 1))
                own, first = np.unique(tree.shelf[leaves], return_index=True)
                row += [k] * len(own)
                shelves += own.tolist()
                opened += np.split(leaves, first[1:])
            leaf, row = b["leaf"].to_numpy(), pa.array(row, pa.int64())
            crowd = pa.array(crowds[leaf] + b["id"].to_numpy() % split[leaf], pa.int64())
            yield pa.RecordBatch.from_arrays([b["id"].take(row), b["embedding"].take(row), pa.array(opened, pa.list_(pa.int64())),
                                              pa.array(shelves, pa.int64()), crowd.take(row)], ["id", "embedding", "leaves", "shelf", "crowd"])

    place_of = lambda rows: rows.select("id", "embedding", F.size("ids").cast("long").alias("size")).mapInArrow(
        file, "id long, embedding array<double>, size long, leaf long, shelf long")
    filed = place_of(distinct)
    visits = visits_for(tree, points[kept_out], true_neighbours(filed, ids[kept_out], points[kept_out], points[fitted], count), recall)
    asked = place_of(distinct.join(queries.select("embedding"), "embedding", "left_semi"))
    # Vectors on each shelf; what each leaf holds (of equal vectors, as many as a result can); and the queries filed there.
    on_shelf, queued = np.zeros(SHELVES, np.int64), np.zeros(len(tree.children), np.int64)
    tree.held = np.zeros(len(tree.children), np.int64)
    for row in filed.groupBy("leaf").agg(F.count("*").alias("rows"), F.sum("size").alias("size")).collect():  # one row per leaf
        tree.held[row["leaf"]] = row["size"]
        on_shelf[tree.shelf[row["leaf"]]] += row["rows"]
    for row in asked.groupBy("leaf").count().collect():
        queued[row["leaf"]] = row["count"]
    parts = F.lit(1)
    for shelf, size in enumerate(on_shelf.tolist()):
        parts = F.when(F.col("shelf") == shelf, max(1, -(-size // PART_VECTORS))).otherwise(parts)
    split = np.maximum(1, -(-queued // PART_VECTORS))  # a leaf with very many queries has several crowds
    opening = spark.sparkContext.broadcast((tree, visits, (np.cumsum(queued) - queued) // PART_VECTORS, split))
    asked = asked.mapInArrow(visit, "id long, embedding array<double>, leaves array<bigint>, shelf long, crowd long").checkpoint()
    # Every part of a shelf's vectors meets every crowd that visits it in a task of its own.
    visitors = F.broadcast(asked.groupBy("shelf").agg(F.collect_set("crowd").alias("crowds")))  # one row per shelf
    filed = filed.join(visitors, "shelf").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("crowd", F.explode("crowds")).drop("crowds")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            left = left.sort_by("leaf")
            leaf, ids, held = left["leaf"].to_numpy(), left["id"].to_numpy(), _matrix(left["embedding"])
            for at in range(0, right.num_rows, 1_000):
                some = right.slice(at, 1_000).combine_chunks()
                opened = [np.array(x) for x in some["leaves"].to_pylist()]
                row, near, score = best_in_leaves(leaf, ids, held, _matrix(some["embedding"]), opened, count + 1)
                found.append((some["id"].to_numpy()[row], near, score))
        return pa.table(dict(zip(("asked", "id", "score"), map(np.concatenate, zip(*found)))))

    place = ["shelf", "part", "crowd"]
    found = filed.groupBy(place).cogroup(asked.groupBy(place)).applyInArrow(compare, "asked long, id long, score double")
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "id"))).where(
        F.col("place") <= count + 1)
    answers = best.join(distinct.select("id", "ids"), "id").groupBy("asked").agg(
        F.collect_list(F.struct((-F.col("score")).alias("far"), "ids")).alias("near"))
    # Of equal vectors a result can hold count ids at most, besides the query's own.
    answers = answers.select("asked", F.slice(F.array_sort(F.flatten(F.transform("near", lambda n: F.transform(
        n["ids"], lambda i: F.struct(n["far"].alias("far"), i.alias("vec_id")))))), 1, count + 1).alias("near"))
    own = queries.join(distinct.select("embedding", F.col("id").alias("asked")), "embedding").select(F.col("vec_id").alias("query_id"), "asked")
    ranked = own.join(answers, "asked").select("query_id", F.posexplode(F.slice(
        F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, count)).alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("near.vec_id").alias("vec_id"),
                         (-F.col("near.far")).alias("score"))
