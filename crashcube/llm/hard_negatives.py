"""Hard negatives by exact integer similarity: rows of another label that lie nearly as close as a positive.

Vectors are rounded down to integers, so every score is an exact inner product and ties are true ties.
Scores are computed in a residue number system: the matrices are multiplied modulo several small primes,
whose products add up without rounding in 32-bit floats, and the Chinese remainder theorem turns the
remainders into the signed score. There are as many primes as the greatest possible score needs.

First every anchor finds its positives, the closest other rows of its own label. Each positive's score then
sets a window, and the closest rows of other labels whose score lies in it are the negatives. Anchors and
candidates meet in cells of bounded size, each a task of its own, that keep only short lists.

Rows without an id, a label or a vector, or with null or non-finite components, take no part; neither do
those whose number of components is not the most common one. Of rows with the same id, the one with the
least label and vector counts. Scores that may not fit 61 bits stop the job. An anchor without positives or
without a row in the window returns nothing for it; so does an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashcube.session import shared_dir

#: Candidates and anchors in one cell, and scores held at once there.
CELL_ROWS, CELL_ANCHORS, SCORES = 10_000, 50_000, 2_000_000
#: Components multiplied before remainders are taken.
COMPONENTS = 4_096


@lru_cache(maxsize=8)
def primes_for(components: int, bound: int) -> tuple[int, ...]:
    """The largest primes whose products of remainders add up exactly in 32-bit floats, enough for scores up to `bound`."""
    largest = 2 * isqrt((1 << 24) // max(1, min(components, COMPONENTS))) + 1
    found, product = [], 1
    for p in range(largest, 2, -1):
        if product > 2 * bound:
            break
        if all(p % k for k in range(2, isqrt(p) + 1)):
            found.append(p)
            product *= p
    return tuple(found or [3])


def remainders(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime / 2 and prime / 2 as 32-bit floats."""
    half = prime // 2
    return ((vectors + half) % prime - half).astype(np.float32)


def scores(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...], bound: int) -> np.ndarray:
    """Exact inner products of all rows of two matrices, given as remainders by prime."""
    total, product = None, 1
    for a, b, prime in zip(left, right, primes):
        found = np.full((len(a), len(b)), bound % prime, np.int64)  # scores are moved up to be positive
        for k in range(0, a.shape[1], COMPONENTS):
            found += (a[:, k : k + COMPONENTS] @ b[:, k : k + COMPONENTS].T).astype(np.int64)
        if total is None:
            total = found % prime
        else:  # the next digit in mixed radix
            total += product * ((found - total) % prime * pow(product, -1, prime) % prime)
        product *= prime
    return total - bound


@dataclass(frozen=True)
class Arithmetic:
    components: int
    bound: int

    def of(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [remainders(vectors, p) for p in primes_for(self.components, self.bound)]

    def scores(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        return scores(left, right, primes_for(self.components, self.bound), self.bound)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["parts"].combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _held(table: pa.Table) -> pa.Table:
    """Rows in order of their id, one for each."""
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if np.any(ids[order[1:]] == ids[order[:-1]]):
        order = np.lexsort((*_matrix(table).T[::-1], table["label"].to_numpy(), ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return table.take(pa.array(order))


def first_of(row: np.ndarray, ids: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` best entries of each row: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, row))
    return order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < count]


def usable(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, label, parts) of the rows that take part, with whole numbers as components."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale)).alias("parts"),
                          F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))).alias("finite"),
                          F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda s, x: s + (F.abs(x * scale) + 1) ** 2).alias("square"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("finite")).drop("finite")


def mined(vectors: DataFrame, anchor: Column, scale: float = 256.0, positives: int = 5, negatives: int = 3,
          least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The hard negatives of every row of `vectors` (vec_id, label, embedding) that `anchor` (over vec_id) chooses.

    For each of an anchor's first `positives` rows of its label, the first `negatives` rows of other labels
    whose score is `least_percent` to `most_percent` of the positive's. Returns (anchor_id, positive_id,
    rank from 1, negative_id, positive_score, negative_score).
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = usable(vectors, scale).checkpoint()
    sizes = rows.groupBy(F.size("parts").alias("size")).agg(F.count("*").alias("rows"), F.count(F.when(anchor, 1)).alias("anchors"),
                                                            F.max("square").alias("square")).orderBy(F.desc("rows"), "size").first()
    if not sizes or not sizes["anchors"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not sizes["square"] < 2.0**61:
        raise ValueError("these vectors are too long for exact scores in 64 bits; choose a smaller scale")
    exact = Arithmetic(max(1, sizes["size"]), int(sizes["square"]) + 1)
    rows = rows.where(F.size("parts") == sizes["size"]).drop("square")
    shelves, crowds = -(-sizes["rows"] // CELL_ROWS), -(-sizes["anchors"] // CELL_ANCHORS)
    dealt = lambda over: F.pmod(F.xxhash64("vec_id"), F.lit(over)).cast("int")
    every = lambda over: F.explode(F.sequence(F.lit(0), F.lit(over - 1)))
    # Each crowd of anchors meets each shelf of candidates in a task of its own.
    candidates = rows.withColumn("shelf", dealt(shelves)).withColumn("crowd", every(crowds)).groupBy("shelf", "crowd")
    # Columns of their own, as both sides of a cell come from the same rows.
    anchors = rows.where(anchor).select(*[F.col(c).alias(c) for c in rows.columns])
    meet = lambda asked: asked.withColumn("crowd", dealt(crowds)).withColumn("shelf", every(shelves)).groupBy("shelf", "crowd")

    def chunks(held: pa.Table, asked: pa.Table):
        right, step = exact.of(_matrix(held)), max(1, SCORES // max(1, held.num_rows))
        for at in range(0, asked.num_rows, step):
            some = asked.slice(at, step)
            yield some, exact.scores(exact.of(_matrix(some)), right)

    def close(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if left.num_rows and right.num_rows:
            held = _held(left)
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            for some, score in chunks(held, _held(right)):
                own = some["vec_id"].to_numpy()
                other = (labels != some["label"].to_numpy()[:, None]) | (ids == own[:, None])
                score[other] = np.iinfo(np.int64).min
                least = np.partition(score, -positives, axis=1)[:, -positives, None] if len(ids) > positives else score.min(axis=1)[:, None]
                row, at = np.nonzero((score >= least) & ~other)
                best = first_of(row, ids[at], score[row, at], positives)
                found.append(np.stack([own[row[best]], ids[at[best]], score[row[best], at[best]]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "score"), np.concatenate(found, axis=1))))

    place = lambda order: F.row_number().over(Window.partitionBy(*order).orderBy(F.desc("score"), "found_id"))
    near = candidates.cogroup(meet(anchors)).applyInArrow(close, "anchor_id long, positive_id long, score long")
    near = near.withColumnRenamed("positive_id", "found_id").withColumn("place", place(["anchor_id"])).where(F.col("place") <= positives)
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "found_id", "score"))).alias("near"))  # `positives` at most
    asked = anchors.join(windows.select(F.col("anchor_id").alias("vec_id"), F.col("near.found_id").alias("positive_ids"),
                                        F.col("near.score").alias("positive_scores")), "vec_id").checkpoint()

    def hard(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if left.num_rows and right.num_rows:
            held = _held(left)
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            for some, score in chunks(held, _held(right)):
                near_ids, near_scores = some["positive_ids"].to_pylist(), some["positive_scores"].to_pylist()
                # The windows of an anchor in whole scores, from the smallest to the greatest.
                low = [[-(-least_percent * s // 100) for s in own] for own in near_scores]
                high = [[most_percent * s // 100 for s in own] for own in near_scores]
                within = (score >= np.array([min(x) for x in low])[:, None]) & (score <= np.array([max(x) for x in high])[:, None])
                row, at = np.nonzero(within & (labels != some["label"].to_numpy()[:, None]))
                order = np.lexsort((at, -score[row, at], row))  # candidates are in order of their id
                row, at = row[order], at[order]
                value = score[row, at]
                ends = np.searchsorted(row, np.arange(some.num_rows + 1))
                for k in np.flatnonzero(np.diff(ends)):
                    fall = -value[ends[k] : ends[k + 1]]
                    begin = np.searchsorted(fall, -np.array(high[k]))
                    end = np.minimum(begin + negatives, np.searchsorted(fall, -np.array(low[k]), side="right"))
                    for p, (a, b) in enumerate(zip(begin.tolist(), end.tolist())):
                        if a < b:
                            own = np.array([[some["vec_id"][int(k)].as_py()], [near_ids[k][p]], [near_scores[k][p]]]).repeat(b - a, axis=1)
                            found.append(np.concatenate([own, [ids[at[ends[k] + a : ends[k] + b]], -fall[a:b]]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "found_id", "score"), np.concatenate(found, axis=1))))

    far = candidates.cogroup(meet(asked)).applyInArrow(hard, "anchor_id long, positive_id long, positive_score long, found_id long, score long")
    ranked = far.withColumn("rank", place(["anchor_id", "positive_id"])).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
