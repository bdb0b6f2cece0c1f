"""A street with many Locations: the fact spreads over them last, and reports never do. All rows are made up for the test."""

from __future__ import annotations

import pytest

from crashcube.plans import reports
from crashcube.plans.measures import measure
from crashcube.plans.model import Warehouse
from test_golden import ACCIDENT_SCHEMA, d, golden


REPORTS = [
    "accidents_by_airport",
    "accidents_by_city",
    "accidents_by_condition_and_severity",
    "accidents_by_day",
    "accidents_by_month",
    "accidents_by_severity",
    "accidents_by_state",
    "accidents_by_state_and_month",
    "accidents_by_surrounding",
    "accidents_by_temperature_and_visibility",
    "accidents_by_temperature_band",
    "accidents_by_visibility_band",
    "accidents_by_weather_condition",
    "accidents_by_weekday",
    "total_accidents",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def busy(spark):
    base = golden(spark)
    rows = [(f"B-{k}", "Eastern", 1 + k % 3, d(2, 27 + k % 2, k % 24), d(2, 28 + k % 2, 23), 0.5 * k if k % 5 else None, "Main St" if k % 4 else "main st",
             "01001", f"K{k:03d}", k % 2 == 0, False, False) for k in range(40)]
    accidents = base.accident_reports.unionByName(spark.createDataFrame(rows, ACCIDENT_SCHEMA))
    return Warehouse(spark, accidents, base.geography, base.log)


def test_cells_spread_over_locations_after_the_last_shuffle_of_them(busy):
    plan = physical_plan(busy.fact)
    assert "hll_sketch" not in plan[: plan.index("Join")]  # nothing is aggregated once they are spread


@pytest.mark.parametrize("name", REPORTS)
def test_reports_equal_those_of_the_whole_fact(busy, monkeypatch, name):
    monkeypatch.setattr(Warehouse, "from_tables", lambda *_: busy)
    got = getattr(reports, name)(busy.spark, "")
    assert "LocationId" not in physical_plan(got)
    assert sorted(map(str, got.collect())) == sorted(map(str, measure(busy.fact, busy.dims, reports.GROUPINGS[name]).collect()))


@pytest.mark.parametrize("name", ["accident_day_sketches", "top_streets_by_accidents"])
def test_rows_are_not_spread_over_locations(busy, monkeypatch, name):
    monkeypatch.setattr(Warehouse, "from_tables", lambda *_: busy)
    assert "LocationId" not in physical_plan(getattr(reports, name)(busy.spark, ""))
