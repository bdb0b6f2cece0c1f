"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Every text becomes the set of its hashed character n-grams. In a bounded sample of labelled texts,
each n-gram gets the log of how much more often it occurs in toxic texts than in others. These
ratios scale the features of a logistic classifier, so that n-grams that tell nothing start near
zero. The finished model is one table of weights, and a text's score is read from all of its text.

Null and empty texts have no n-grams and get the score of the intercept. Repeated rows are scored
alike. Other columns of the input are left as they are. Without labelled texts of both classes nothing tells
texts apart: each gets the score 1 if all labelled ones are toxic, and 0 otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.llm.text import _folding, blocks, codes_of
from crashcube.session import shared_dir

SIZES = (3, 4, 5)
SLOTS_LOG2 = 20
#: Labelled texts of each class that the model is fitted on, about; more are sampled down.
ROWS_PER_CLASS = 6_000
#: An n-gram counts if this many sampled texts hold it and its log ratio is at least this far from 0.
MIN_TEXTS, MIN_RATIO = 3, 1.5


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(position of its first character, slot) of every n-gram; ends of texts count as non-letters."""
    letters = _folding()[codes_of("\n\n" + "\n\n\n\n".join(texts) + "\n\n\n\n")]
    hashed, places, slots = np.zeros(len(letters), np.uint32), [], []
    for k in range(max(SIZES)):
        hashed = hashed[: len(letters) - k] * np.uint32(0x01000193) + letters[k:] + np.uint32(k + 1)
        if k + 1 in SIZES:
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            slots.append(mixed >> np.uint32(32 - SLOTS_LOG2))
            places.append(len(mixed))
    return np.concatenate([np.arange(n, dtype=np.int32) for n in places]), np.concatenate(slots)


def distinct_grams(texts: list[str], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, slot) in order, of the slots marked in `wanted`."""
    at, slot = grams(texts)
    keep = np.flatnonzero(wanted[slot])
    at, slot = at[keep], slot[keep]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 4)
    text = np.minimum(np.searchsorted(ends, at, side="right"), len(texts) - 1)
    both = np.unique((text.astype(np.int64) << SLOTS_LOG2) | slot.astype(np.int64))
    return both >> SLOTS_LOG2, both & ((1 << SLOTS_LOG2) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # by slot; 0 where an n-gram says nothing
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out, used = [], self.weights != 0
        for _, run in blocks(texts):
            text, slot = distinct_grams(run, used)
            margin = np.bincount(text, self.weights[slot], len(run)) + self.intercept
            out.append(1 / (1 + np.exp(-np.clip(margin, -500, 500))))
        return np.concatenate(out) if out else np.zeros(0)


def _sample(labelled: DataFrame, per_class: int) -> DataFrame:
    """About `per_class` rows of each label, chosen by a hash of the id, with the weight each stands for."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = F.lit(1.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, min(1.0, per_class / count)).otherwise(share)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003
    return labelled.where(chosen).withColumn("stands_for", 1 / share)


def slots_by_text(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct slots of each text, in order."""
    seen = np.zeros(1 << SLOTS_LOG2, bool)
    for text in texts:
        seen[grams([text or ""])[1]] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found.astype(np.int32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([x.tobytes() for x in slots_by_text(batch["text"].to_pylist())], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["label"], batch["stands_for"], found], ["label", "stands_for", "slots"])


def fit(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit on `documents` (doc_id, text) that `labels` (doc_id, label 0 or 1) marks.

    `rows_per_class` bounds the sample whatever the input's size.
    """
    labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = F.broadcast(_sample(labels, rows_per_class))  # at most about 2 * rows_per_class rows
    shared_dir(documents.sparkSession)
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("label", "stands_for", "text").mapInArrow(
        _features, "label int, stands_for double, slots binary").checkpoint()
    # The driver reads the sample part by part: first to count n-grams, then to keep those that tell something.
    texts, found = np.zeros(2), np.zeros((2, 1 << SLOTS_LOG2))
    for row in rows.toLocalIterator():
        texts[row["label"]] += 1
        found[row["label"], np.frombuffer(row["slots"], np.int32)] += 1
    if not texts.all():
        return ToxicityModel(np.zeros(1 << SLOTS_LOG2, np.float32), 500.0 if texts[1] else -500.0)
    clean, toxic = (found + 1) / (texts[:, None] + 2)
    ratio = np.log(toxic / clean)
    ratio[(found.sum(axis=0) < MIN_TEXTS) | (np.abs(ratio) < MIN_RATIO)] = 0
    label, stands_for, kept = [], [], []
    for row in rows.toLocalIterator():
        slots = np.frombuffer(row["slots"], np.int32)
        label.append(row["label"])
        stands_for.append(row["stands_for"])
        kept.append(slots[ratio[slots] != 0])
    return _train(np.array(label, float), np.array(stands_for), kept, ratio)


def _train(label: np.ndarray, stands_for: np.ndarray, kept: list[np.ndarray], ratio: np.ndarray, steps: int = 150,
           penalty: float = 0.1) -> ToxicityModel:
    row = np.repeat(np.arange(len(kept)), [len(s) for s in kept])
    column, at = np.unique(np.concatenate(kept), return_inverse=True)
    value, share = ratio[column][at], stands_for / stands_for.sum()
    # Adam on the logistic loss of the whole sample, in the space of the scaled features.
    theta = np.zeros(len(column) + 1)
    theta[-1] = np.log(np.sum(share * label) / np.sum(share * (1 - label)))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = np.bincount(row, theta[at] * value, len(label)) + theta[-1]
        error = share * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label)
        slope = np.append(np.bincount(at, error[row] * value, len(column)) + penalty * theta[:-1] / len(column), error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(len(ratio), np.float32)
    weights[column] = theta[:-1] * ratio[column]
    return ToxicityModel(weights, float(theta[-1]))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row (doc_id, score) per document; its doc_id may be null or repeated."""
    sent = documents.sparkSession.sparkContext.broadcast(model)  # 4 MB, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.scores(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def with_scores(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """The documents with all their columns and the score under a new name."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts):
        import pandas as pd
        return pd.Series(sent.value.scores(texts.where(texts.notna(), None).tolist()))

    return documents.withColumn(column, toxicity(F.col("text")))
