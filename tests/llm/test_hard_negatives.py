"""Exact scores from remainders, and hard negatives against comparing all pairs."""

from __future__ import annotations

from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashcube.llm import hard_negatives as H


@pytest.mark.parametrize("components, size", [(1, 3), (3, 10**9), (64, 200), (64, 10**8), (5_000, 10**5), (40_000, 20)])
def test_scores_from_remainders_are_exact(components, size):
    random = np.random.default_rng(components)
    a, b = random.integers(-size, size + 1, (7, components)), random.integers(-size, size + 1, (9, components))
    a[0] = b[0] = size
    b[1] = -size
    exact = H.Arithmetic(components, components * size * size)
    expected = a.astype(object) @ b.T.astype(object)
    assert (exact.scores(exact.of(a), exact.of(b)) == expected).all()


def _by_all_pairs(rows, chosen, positives=5, negatives=3):
    rows = [(i, label, [floor(256 * float(x)) for x in v]) for i, label, v in rows]
    found = set()
    for a, label, v in rows:
        if a % chosen:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            found |= {(a, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(inside)}
    return found


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(H, "CELL_ROWS", 150)
    monkeypatch.setattr(H, "CELL_ANCHORS", 20)
    monkeypatch.setattr(H, "SCORES", 1_000)
    random = np.random.default_rng(4)
    vectors = (random.integers(-3, 4, (500, 6)) / 8 + random.choice([0, 0.5], (500, 1))).astype(np.float32)  # many ties
    vectors[40:70] = vectors[10]
    vectors[90] = 0
    rows = [(k - 60, int(label), v.tolist()) for k, (label, v) in enumerate(zip(random.integers(0, 4, 500), vectors))]
    rows.append((1000, 77, [1.0] * 6))  # no other row has its label
    odd = [(2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [float("nan")] * 6), (2030, 1, [None] * 6), (2040, 1, [float("inf")] * 6), (2050, 1, [9.0]), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd + rows[60:80], "vec_id long, label int, embedding array<float>")  # some rows repeat
    found = [tuple(r) for r in H.mined(table.withColumn("score", F.lit("x")), F.col("vec_id") % 10 == 0).collect()]
    expected = _by_all_pairs(rows, 10)
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 300


def test_tables_without_answers(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 0.5]), (1, 2, [1.0, 0.5])], "vec_id long, label int, embedding array<double>")
    assert H.mined(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert H.mined(table, F.col("vec_id") % 10 == 0).count() == 0
    assert H.mined(table, F.col("vec_id") == 7).count() == 0
    with pytest.raises(ValueError, match="too long"):
        H.mined(spark.createDataFrame([(0, 1, [1e300])], table.schema), F.col("vec_id") == 0)
