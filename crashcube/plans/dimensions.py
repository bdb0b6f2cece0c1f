"""The six dimension loads.

* Time -- every date from the first accident start date to the last end date.
* Location -- distinct places of accidents whose zipcode the same region's
  geography lists; keyed by a hash of the seven attributes, so keys are stable.
* Surrounding -- the eight crossing/railway/stop combinations.
* Temperature, Visibility -- six fixed bands each, the sixth being Unknown.
* WeatherCondition -- every distinct condition text in the log (looser rule),
  plus the Unknown member; keyed by a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.functions.calendar import calendar_columns
from crashcube.functions.keys import natural_key
from crashcube.operators.bands import band_expr, band_table
from crashcube.operators.days import date_bounds, date_spine
from crashcube.operators.members import flag_combinations, flags_to_id
from crashcube.plans.staging import condition_lines
from crashcube.schemas import (
    SURROUNDING_FLAGS, TEMPERATURE_BANDS, UNKNOWN_BAND_ID, UNKNOWN_CONDITION, UNKNOWN_DESCRIPTION,
    VISIBILITY_BANDS,
)

LOCATION_ATTRIBUTES = ("Zipcode", "AirportCode", "City", "County", "State", "Country", "Street")


def dim_time(accidents: DataFrame) -> DataFrame:
    """Calendar days spanning all accidents, empty days included; empty when there are none."""
    days = date_spine(date_bounds(accidents, "start_time", "end_time"), out="TimeId")
    return days.select("TimeId", *calendar_columns(F.col("TimeId")))


def regional_matches(accidents: DataFrame, geography: DataFrame) -> DataFrame:
    """Pairs of an accident row and a geography row of the same region and zipcode.

    Equal strings only: no trimming, and null matches nothing.  The geography is
    a fixed reference list, so the join is left to adaptive execution, which
    broadcasts it at run time when it is small and otherwise shuffles both sides.
    """
    acc = accidents.select("id", "region", "zipcode", "street", "airport_code")
    geo = geography.select("region", "zipcode", "city", "county", "state", "country")
    return acc.join(geo, ["region", "zipcode"], "inner").select(
        "id", "region", "zipcode", "street", "airport_code", "city", "county", "state", "country")


def region_places(accidents: DataFrame, geography: DataFrame) -> DataFrame:
    """Distinct place tuples (nulls equal) with each region that yields them.

    Accident places are made distinct before the join, so the join sees one row
    per (region, zipcode, street, airport) instead of one per accident.
    """
    places = accidents.where(F.col("zipcode").isNotNull()).select(
        "region", "zipcode", "street", "airport_code").distinct()
    geo = geography.where(F.col("zipcode").isNotNull()).select(
        "region", "zipcode", "city", "county", "state", "country").distinct()
    paired = places.join(geo, ["region", "zipcode"], "inner")
    return paired.select(
        "region", F.col("zipcode").alias("Zipcode"), F.col("airport_code").alias("AirportCode"),
        F.col("city").alias("City"), F.col("county").alias("County"), F.col("state").alias("State"),
        F.col("country").alias("Country"), F.col("street").alias("Street"),
    ).distinct()


def location_members(accidents: DataFrame, geography: DataFrame) -> DataFrame:
    """Distinct place tuples (nulls equal) without keys."""
    return region_places(accidents, geography).select(*LOCATION_ATTRIBUTES).distinct()


def with_location_key(members: DataFrame) -> DataFrame:
    return members.select(natural_key(*LOCATION_ATTRIBUTES).alias("LocationId"), *LOCATION_ATTRIBUTES)


def dim_location(accidents: DataFrame, geography: DataFrame) -> DataFrame:
    return with_location_key(location_members(accidents, geography))


def surrounding_counts(accidents: DataFrame) -> DataFrame:
    """Accident rows per surrounding id; rows with a null flag count nowhere."""
    return (accidents.select(flags_to_id(SURROUNDING_FLAGS).alias("SurroundingId"))
            .where(F.col("SurroundingId").isNotNull())
            .groupBy("SurroundingId").agg(F.count("*").alias("accident_rows")))


def dim_surrounding(spark: SparkSession) -> DataFrame:
    """Eight rows: SurroundingId = 4*(not Crossing) + 2*(not Railway) + (not Stop)."""
    combos = flag_combinations(spark, ["Crossing", "Railway", "Stop"], id_col="SurroundingId")
    return combos.select(F.col("SurroundingId").cast("bigint"), "Crossing", "Railway", "Stop")


def dim_temperature(spark: SparkSession) -> DataFrame:
    return band_table(spark, TEMPERATURE_BANDS, "TemperatureId", "MinimumTemperature", "MaximumTemperature",
                      unknown=(UNKNOWN_BAND_ID, None, None, UNKNOWN_DESCRIPTION))


def dim_visibility(spark: SparkSession) -> DataFrame:
    return band_table(spark, VISIBILITY_BANDS, "VisibilityId", "MinimumDistance", "MaximumDistance",
                      unknown=(UNKNOWN_BAND_ID, None, None, UNKNOWN_DESCRIPTION))


def band_counts(observations: DataFrame, value: str, bands, id_col: str) -> DataFrame:
    """Observations per band id of ``value``."""
    return (observations.select(band_expr(value, bands, UNKNOWN_BAND_ID).alias(id_col))
            .groupBy(id_col).agg(F.count("*").alias("observation_rows")))


def with_counts(dim: DataFrame, counts: DataFrame, id_col: str, count_col: str) -> DataFrame:
    """A small fixed dimension with a per-member count (0 when none)."""
    joined = dim.join(counts, id_col, "left")
    return joined.select(*dim.columns, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col))


def condition_members(lines: DataFrame, unknown_member: bool = True) -> DataFrame:
    """Distinct condition descriptions of the log, plus Unknown when asked."""
    found = condition_lines(lines, keep=()).select(F.col("condition").alias("Description")).distinct()
    if not unknown_member:
        return found
    unknown = found.sparkSession.createDataFrame([(UNKNOWN_CONDITION,)], "Description string")
    return found.unionByName(unknown).distinct()


def with_condition_key(members: DataFrame) -> DataFrame:
    return members.select(natural_key("Description").alias("WeatherConditionId"), "Description")


def dim_weather_condition(lines: DataFrame, unknown_member: bool = True) -> DataFrame:
    return with_condition_key(condition_members(lines, unknown_member))
