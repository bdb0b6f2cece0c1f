"""A complete small warehouse built from rows written here, checked cell by cell.

All rows are made up for the test: two geography rows, six weather lines and
ten accident reports, each exercising one rule (tie, midnight end, rejected
line, missing readings, no weather, reversed dates, null street, unknown
zipcode, null flag).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashcube.operators.sketches import estimate
from crashcube.plans.model import Warehouse

LINE = ("On 2020-02-28 {time}.0 at the weather station at the airport {airport} the following weather conditions "
        "were noted: Temperature (F): {temp}, Wind Chill (F): ~, Humidity (%): 80.0, Pressure (in): 29.92, "
        "Visibility (miles): {vis}, Wind Direction: Calm, Wind Speed (mph): ~, Precipitation (in): ~, "
        "Weather Condition: {cond}")
WEATHER = [
    ("KAAA", "10:00:00", "14.0", "2.0", "Snow"),
    ("KAAA", "11:00:00", "40.0", "5.0", "T-Storm"),
    ("KAAA", "12:00:00", "59.0", "10.0", "Clear"),
    ("KAAA", "14:00:00", "~", "~", "~"),
    ("KBBB", "09:00:00", "127.0", "0.0", "Fog"),
    ("KBBB", "15:00:00", "50.0", "0.25", "Mist"),
]


def d(month, day, h=0, m=0, s=0):
    return dt.datetime(2020, month, day, h, m, s)


ACCIDENTS = [
    ("A-1", "Eastern", 2, d(2, 28, 11), d(2, 28, 11, 30), 1.5, "Main St", "01001", "KAAA", False, False, False),
    ("A-2", "Eastern", 2, d(2, 28, 9), d(3, 1), 2.0, "Main St", "01001", "KAAA", False, False, False),
    ("A-3", "Eastern", 3, d(2, 28, 11, 0, 1), d(2, 28, 12), 0.5, "Main St", "01001", "KAAA", True, False, True),
    ("A-4", "Eastern", 1, d(2, 29, 20), d(2, 29, 21), None, "Oak St", "01001", "KAAA", True, True, True),
    ("A-5", "Pacific", 4, d(2, 28, 15), d(2, 28, 16), 3.0, "Bay Rd", "90001", "KBBB", False, False, True),
    ("A-6", "Pacific", 2, d(2, 28, 8), d(2, 28, 9), 1.0, "Hill Rd", "90001", "KZZZ", False, False, False),
    ("A-7", "Eastern", 2, d(2, 29, 10), d(2, 28, 10), 9.0, "Main St", "01001", "KAAA", False, False, False),
    ("A-8", "Eastern", 2, d(2, 28, 10), d(2, 28, 11), 9.0, None, "01001", "KAAA", False, False, False),
    ("A-9", "Eastern", 2, d(2, 28, 10), d(2, 28, 11), 9.0, "Main St", "99999", "KAAA", False, False, False),
    ("A-10", "Eastern", 2, d(2, 28, 10), d(2, 28, 11), 9.0, "Main St", "01001", "KAAA", None, False, False),
]
ACCIDENT_SCHEMA = ("id string, region string, severity int, start_time timestamp, end_time timestamp, "
                   "distance double, street string, zipcode string, airport_code string, crossing boolean, "
                   "railway boolean, stop boolean")

EXPECTED_CELLS = {
    ("2020-02-28", "Main St", 2, 7, 1, 1, "Snow"): (3.5, 2),
    ("2020-02-29", "Main St", 2, 7, 1, 1, "Snow"): (2.0, 1),
    ("2020-03-01", "Main St", 2, 7, 1, 1, "Snow"): (2.0, 1),
    ("2020-02-28", "Main St", 3, 2, 3, 4, "Clear"): (0.5, 1),
    ("2020-02-29", "Oak St", 1, 0, 5, 5, "~"): (None, 1),
    ("2020-02-28", "Bay Rd", 4, 6, 5, 0, "Fog"): (3.0, 1),
    ("2020-02-28", "Hill Rd", 2, 7, 5, 5, "Unknown"): (1.0, 1),
}


def golden(spark, unknown_member=True) -> Warehouse:
    geo = spark.createDataFrame(
        [("01001", "Alpha", "North", "MA", "US", "US/Eastern", "Eastern"),
         ("90001", "Beta", "South", "CA", "US", "US/Pacific", "Pacific")],
        "zipcode string, city string, county string, state string, country string, timezone string, region string")
    lines = [LINE.format(airport=a, time=t, temp=x, vis=v, cond=c) for a, t, x, v, c in WEATHER]
    log = spark.createDataFrame([("weather.txt", i + 1, line) for i, line in enumerate(lines)],
                                "file_name string, line_no long, line string")
    acc = spark.createDataFrame(ACCIDENTS, ACCIDENT_SCHEMA)
    return Warehouse(spark, acc, geo, log, unknown_member)


def resolved_cells(wh: Warehouse):
    cells = (wh.fact.join(wh.location, "LocationId").join(wh.weather_condition, "WeatherConditionId")
             .select(F.col("TimeId").cast("string"), "Street", "Severity", "SurroundingId", "TemperatureId",
                     "VisibilityId", "Description", "Distance", estimate("NumberOfAccidents").alias("n")))
    return {tuple(r[:7]): (r["Distance"], r["n"]) for r in cells.collect()}


def test_golden_dimensions(spark):
    wh = golden(spark)
    assert [(r["TimeId"].isoformat(), r["DayOfWeek"]) for r in wh.time.orderBy("TimeId").collect()] == [
        ("2020-02-28", "Fri"), ("2020-02-29", "Sat"), ("2020-03-01", "Sun")]
    assert sorted((r["Zipcode"], r["Street"] or "") for r in wh.location.collect()) == [
        ("01001", ""), ("01001", "Main St"), ("01001", "Oak St"), ("90001", "Bay Rd"), ("90001", "Hill Rd")]
    assert sorted(r["Description"] for r in wh.weather_condition.collect()) == sorted(
        ["Snow", "Clear", "~", "Fog", "Mist", "Unknown"])


def test_golden_fact(spark):
    wh = golden(spark)
    assert resolved_cells(wh) == EXPECTED_CELLS
    total = wh.fact.agg(estimate(F.hll_union_agg("NumberOfAccidents")).alias("n"), F.sum("Distance")).first()
    assert total[0] == 6
    assert total[1] == pytest.approx(12.0)


def test_golden_fact_without_unknown_member(spark):
    wh = golden(spark, unknown_member=False)
    expected = {k: v for k, v in EXPECTED_CELLS.items() if k[6] != "Unknown"}
    assert resolved_cells(wh) == expected
    total = wh.fact.agg(estimate(F.hll_union_agg("NumberOfAccidents")), F.sum("Distance")).first()
    assert total[0] == 5 and total[1] == pytest.approx(11.0)
