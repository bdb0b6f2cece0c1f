"""Single steps of the warehouse build, each runnable on its own over the inputs.

These expose the intermediate results of the loads -- staged accidents, parsed
observations, matches, bands, keys, day expansion -- so each step can be
inspected and checked against its definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.operators.days import date_bounds, expand_days
from crashcube.operators.members import flags_to_id
from crashcube.plans import dimensions as D
from crashcube.plans import staging
from crashcube.plans import weather as W
from crashcube.plans.fact import weather_bands
from crashcube.plans.loads import Store
from crashcube.plans.model import Warehouse
from crashcube.schemas import REGIONS, SURROUNDING_FLAGS
from crashcube.sources import tables
from crashcube.sources import warehouse as io


def stage_accident_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven accident columns the warehouse needs, plus region; every row, values unchanged."""
    return staging.stage_accidents(tables.accident_reports(spark, base_dir))


def read_geography(spark: SparkSession, base_dir: str, regions=REGIONS) -> DataFrame:
    """Geography rows of the named regions, all seven columns, repeats kept."""
    geo = tables.select_regions(tables.zip_places(spark, base_dir), regions)
    return geo.select("zipcode", "city", "county", "state", "country", "timezone", "region")


def parse_weather_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observations of the lines that fit the observation grammar."""
    return staging.parse_weather(tables.weather_log(spark, base_dir))


def weather_condition_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines accepted by the looser condition rule, with their condition."""
    return staging.condition_lines(tables.weather_log(spark, base_dir))


def weather_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that yield no usable observation, with the reason, as stored in the run's quarantine table."""
    store = Store.for_run(spark, "quarantine").create()
    io.save_new(staging.quarantine(tables.weather_log(spark, base_dir)), store.db, "WeatherLineQuarantine")
    return store.read("WeatherLineQuarantine")


def observation_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.observation_bands(staging.parse_weather(tables.weather_log(spark, base_dir)))


def weather_previous_next(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = tables.weather_log(spark, base_dir)
    return W.previous_next(staging.parse_weather(lines, keep=("file_name", "line_no")))


def ordered_weather_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.ordered_series(staging.parse_weather(tables.weather_log(spark, base_dir)))


def observation_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.observation_gaps(staging.parse_weather(tables.weather_log(spark, base_dir)))


def duplicate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.duplicate_observations(staging.parse_weather(tables.weather_log(spark, base_dir)))


def nearest_weather_per_accident(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accident row with the observation at its airport nearest its start."""
    wh = Warehouse.from_tables(spark, base_dir)
    acc = wh.accidents.select("id", "airport_code", "start_time")
    return W.nearest_weather(acc, wh.observations)


def accident_weather_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accident row with its nearest weather, band ids and condition (Unknown without a match)."""
    wh = Warehouse.from_tables(spark, base_dir)
    acc = wh.accidents.select("id", "airport_code", "start_time")
    banded = weather_bands(W.nearest_weather(acc, wh.observations), wh.temperature, wh.visibility)
    return banded.select("id", "temperature", "visibility", "condition", F.col("TemperatureId").alias(
        "temperature_id"), F.col("VisibilityId").alias("visibility_id"))


def accident_surrounding_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accident row with all three flags present, and its Surrounding id."""
    acc = tables.accident_reports(spark, base_dir)
    key = flags_to_id(SURROUNDING_FLAGS)
    return acc.where(key.isNotNull()).select("id", *SURROUNDING_FLAGS, key.cast("bigint").alias("surrounding_id"))


def regional_zip_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accident rows paired with geography rows of the same region and zipcode."""
    return D.regional_matches(tables.accident_reports(spark, base_dir), tables.zip_places(spark, base_dir))


def accident_location_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accident row with every Location member of its zipcode and street (fan-out included)."""
    wh = Warehouse.from_tables(spark, base_dir)
    acc = wh.accidents.select("id", "zipcode", "street")
    loc = wh.location
    joined = acc.join(loc, (acc["zipcode"] == loc["Zipcode"]) & (acc["street"] == loc["Street"]))
    return joined.select(acc["id"], acc["zipcode"], acc["street"], F.col("AirportCode").alias("airport_code"),
                         F.col("City").alias("city"), F.col("County").alias("county"),
                         F.col("State").alias("state"), F.col("Country").alias("country"))


def accident_date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the earliest accident start date and the latest end date."""
    return date_bounds(tables.accident_reports(spark, base_dir), "start_time", "end_time")


def accident_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per accident row and UTC date it touches, both end dates included."""
    acc = tables.accident_reports(spark, base_dir).select("id", "start_time", "end_time")
    return expand_days(acc, "start_time", "end_time", out="day").select("id", "day")
