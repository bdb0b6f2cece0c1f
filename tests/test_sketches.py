"""Sketch-based distinct counts stay within 5% of the exact counts, and merge without double counting."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crashcube.catalog import JOBS
from crashcube.operators.sketches import merged_estimate
from crashcube.plans.measures import exact_measure
from crashcube.plans.model import Warehouse
from crashcube.plans.reports import GROUPINGS


@pytest.fixture(scope="module")
def warehouse(spark, sf001):
    return Warehouse.from_tables(spark, sf001)


def _keyed(rows, width):
    return {tuple(r[:width]): (r[width], r[width + 1]) for r in rows}


@pytest.mark.parametrize("name", sorted(GROUPINGS))
def test_sketch_counts_within_five_percent(spark, sf001, warehouse, name):
    by = GROUPINGS[name]
    got = _keyed(JOBS[name](spark, sf001).collect(), len(by))
    exact = _keyed(exact_measure(warehouse.contributions, warehouse.dims, by).collect(), len(by))
    assert got.keys() == exact.keys()
    for key, (accidents, distance) in got.items():
        want_accidents, want_distance = exact[key]
        assert abs(accidents - want_accidents) <= 0.05 * want_accidents, (key, accidents, want_accidents)
        assert distance == pytest.approx(want_distance, abs=1e-6) if want_distance is not None else distance is None


def test_total_with_no_cells_is_zero(spark):
    empty = spark.createDataFrame([], "NumberOfAccidents binary, Distance double")
    row = empty.agg(merged_estimate("NumberOfAccidents").alias("accidents"), F.sum("Distance").alias("d")).first()
    assert row["accidents"] == 0 and row["d"] is None
