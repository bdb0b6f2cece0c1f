"""Physical plans: no Python evaluation, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from crashcube.catalog import JOBS

PLAN_JOBS = ["accidents_by_temperature_band", "accidents_exact_by_day", "nearest_weather_per_accident",
             "weather_previous_next", "ordered_weather_series", "top_streets_by_accidents", "fact_exclusions"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_stays_in_the_jvm(spark, sf001, name):
    plan = physical_plan(JOBS[name](spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert forbidden not in plan, forbidden


def test_accident_scan_reads_only_needed_columns(spark, sf001):
    plan = physical_plan(JOBS["accidents_by_temperature_band"](spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "accident_reports" in line]
    assert scans
    for scan in scans:
        assert "description" not in scan and "start_lat" not in scan and "tmc" not in scan


def test_fact_filters_reach_the_scan(spark, sf001):
    plan = physical_plan(JOBS["accidents_by_temperature_band"](spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "accident_reports" in line]
    assert any("IsNotNull(zipcode)" in s and "IsNotNull(street)" in s for s in scans)


def test_match_windows_partition_by_airport_and_bucket(spark, sf001):
    plan = physical_plan(JOBS["nearest_weather_per_accident"](spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line and "__obs" in line]
    assert windows
    for line in windows:
        spec = line[line.index("windowspecdefinition(") :]
        assert "__b" in spec.split(",")[1], line
