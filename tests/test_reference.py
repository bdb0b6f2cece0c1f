"""Every query with an exact reference: the Spark result equals DuckDB's, as a multiset of rows."""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, duckdb_over, spark_rows
from crashcube.catalog import JOBS
from crashcube.plans.reference_sql import REFERENCE_SQL


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, sf001, duck_sf001, name):
    got = spark_rows(JOBS[name](spark, sf001))
    want = duck_rows(duck_sf001, REFERENCE_SQL[name])
    assert not diff(got, want), diff(got, want)


# The dirty copy: nulls, repeated rows and repeated keys everywhere.
@pytest.mark.parametrize("name", ["nearest_weather_per_accident", "fact_exclusions", "accidents_exact_by_day",
                                  "total_accidents_exact", "weather_previous_next", "ordered_weather_series",
                                  "rebuild_warehouse", "repeated_report_ids", "location_fanout",
                                  "accident_rate_by_condition", "stale_observation_matches", "condition_by_hour",
                                  "accidents_by_region_and_severity"])
def test_matches_reference_on_dirty_tables(spark, odd, duck_odd, name):
    got = spark_rows(JOBS[name](spark, odd))
    want = duck_rows(duck_odd, REFERENCE_SQL[name])
    assert not diff(got, want), diff(got, want)


def test_every_reference_names_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)
