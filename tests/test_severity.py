"""Predicted severities: proper probabilities, no worse than the usual shares, and far better where a feature decides."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crashcube.plans import severity as S
from crashcube.plans.model import Warehouse


def _losses(rows, learned):
    """(mean loss of the predictions, mean loss of always giving the learned rows' shares)."""
    total = sum(learned.values())
    known = [r for r in rows if r["severity"] in S.SEVERITIES]
    model = [-math.log(r[f"p{r['severity']}"]) for r in known]
    return sum(model) / len(known), sum(-math.log(learned[r["severity"]] / total) for r in known) / len(known)


@pytest.mark.parametrize("size, decided", [("sf0.01", False), ("odd", False), ("sf0.01", True), ("sf0.001", True), ("sf0.001", False)])
def test_losses(spark, data_dir, scratch_dir, size, decided):
    wh = Warehouse.from_tables(spark, f"{data_dir}/{size}")
    reports = wh.accident_reports
    if decided:  # made up: crossings alone decide how severe an accident is
        reports = reports.withColumn("severity", F.when(F.col("crossing"), 4).otherwise(2))
    rows = S.predictions(reports, wh.observations, f"{scratch_dir}/model").collect()
    border = F.to_timestamp(F.lit(S.LEARN_BEFORE))
    assert len(rows) == reports.where(F.col("start_time") >= border).count()
    for r in rows:
        shares = [r[f"p{s}"] for s in S.SEVERITIES]
        assert abs(sum(shares) - 1) < 1e-6 and min(shares) > 0 and r["predicted"] == 1 + shares.index(max(shares))
    learned = {r["severity"]: r["count"] for r in reports.where((F.col("start_time") < border) & F.col("severity").isin(*S.SEVERITIES)).groupBy("severity").count().collect()}
    model, usual = _losses(rows, learned)
    print(size, decided, model, usual)
    assert model < 0.5 * usual if decided else model <= 1.05 * usual


def test_missing_and_unseen_values_are_scored(spark, scratch_dir):
    columns = "id string, start_time timestamp, severity int, airport_code string, start_lat double, start_lng double, " + ", ".join(f"{f} boolean" for f in S.FLAGS)
    early, late = "2020-05-01 10:00:00", "2020-07-01 11:00:00"
    rows = [(f"A-{k}", early, 2 + k % 2, "KAAA", 40.0, -80.0, *[k % 2 == 0] * 13) for k in range(40)]
    rows += [("B-1", late, None, None, None, None, *[None] * 13), ("B-2", late, 9, "KXXX", float("nan"), 1e300, *[True] * 13), ("B-3", None, 1, None, None, None, *[None] * 13)]
    reports = spark.createDataFrame([(r[0], None, *r[2:]) for r in rows], columns).drop("start_time").join(
        spark.createDataFrame([(r[0], r[1]) for r in rows], "id string, at string"), "id").withColumn("start_time", F.to_timestamp("at"))
    none = spark.createDataFrame([], "observed_at timestamp, airport_code string, temperature double, visibility double, condition string")
    found = S.predictions(reports, none, f"{scratch_dir}/model").collect()
    assert sorted(r["id"] for r in found) == ["B-1", "B-2"] and all(r["predicted"] in (2, 3) for r in found)
    one = S.predictions(reports.withColumn("severity", F.lit(3)), none, f"{scratch_dir}/one").collect()
    assert all(r["predicted"] == 3 and r["p3"] > 0.99 for r in one)
    with pytest.raises(ValueError, match="no accidents"):
        S.predictions(reports.limit(0), none, f"{scratch_dir}/none")
