"""The Accident fact load.

Each accident row (repeats count again) gets the weather observed nearest its
start, band ids for temperature and visibility (5 when unknown), its condition
(``Unknown`` when nothing matched), its Surrounding id and every Location with
the same zipcode and street (fan-out included).  It then spreads over every UTC
date it touches and is aggregated by the seven dimension keys: Distance is the
sum of the rows' distance -- the full distance on each day and location, so
distance-days -- and NumberOfAccidents a mergeable sketch of the accident ids.

Plan shape: rows that the inner joins would drop (a null flag, zipcode or
street, no usable dates) are filtered before any shuffle; the fixed dimensions
are broadcast.  All Locations of one zipcode and street hold the same cells, and
busy streets have many, so cells are aggregated once for each street
(``street_cells``) and spread over its Locations last (``fact_cells``).  Rows are
shuffled once by street, before days multiply them; everything after that stays
where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.functions.calendar import span_days
from crashcube.operators.bands import band_join
from crashcube.operators.days import expand_days
from crashcube.operators.members import lookup
from crashcube.operators.sketches import sketch
from crashcube.plans.weather import nearest_weather
from crashcube.schemas import SURROUNDING_FLAGS, UNKNOWN_BAND_ID, UNKNOWN_CONDITION

FACT_KEYS = ("TimeId", "LocationId", "SurroundingId", "Severity", "TemperatureId", "VisibilityId",
             "WeatherConditionId")
# The keys of a cell before it is spread over the Locations of its street.
STREET = ("zipcode", "street")
STREET_KEYS = (*STREET, *[k for k in FACT_KEYS if k != "LocationId"])

# The accident columns the fact reads.
FACT_INPUT_COLUMNS = ("id", "start_time", "end_time", "distance", "severity", "street", "zipcode",
                      *SURROUNDING_FLAGS, "airport_code")

# Distances are summed as decimals, so the total never depends on the order of addition.
DISTANCE_SUM_TYPE = "decimal(38,10)"
# Larger values, infinities and NaN don't fit that type and are summed as doubles.
DISTANCE_SUM_LIMIT = 1.0e18


def exact_sum(col: str):
    value = F.col(col).cast("double")
    fits = F.abs(value) < DISTANCE_SUM_LIMIT
    exact = F.sum(F.when(fits, value.cast(DISTANCE_SUM_TYPE))).cast("double")
    rest = F.sum(F.when(~fits, value))
    return F.coalesce(exact + rest, exact, rest)


def exact_weighted_sum(col: str, times):
    """The sum of a column, each row counted `times` times (a column of whole numbers)."""
    value = F.col(col).cast("double")
    fits = F.abs(value) < DISTANCE_SUM_LIMIT
    exact = F.sum(F.when(fits, value.cast("decimal(28,10)") * times.cast("decimal(9,0)"))).cast("double")
    rest = F.sum(F.when(~fits & (times > 0), value * times))
    return F.coalesce(exact + rest, exact, rest)


def weather_bands(weather: DataFrame, temperature: DataFrame, visibility: DataFrame) -> DataFrame:
    """Accident rows with matched weather plus TemperatureId and VisibilityId; condition filled."""
    banded = band_join(weather, temperature, "temperature", "TemperatureId", "MinimumTemperature",
                       "MaximumTemperature", UNKNOWN_BAND_ID)
    banded = band_join(banded, visibility, "visibility", "VisibilityId", "MinimumDistance",
                       "MaximumDistance", UNKNOWN_BAND_ID)
    return banded.withColumn("condition", F.coalesce(F.col("condition"), F.lit(UNKNOWN_CONDITION)))


def reaches_fact(accidents: DataFrame) -> DataFrame:
    """Rows that can reach the fact: flags, zipcode, street and ordered dates present."""
    cond = F.lit(True)
    for c in (*SURROUNDING_FLAGS, "zipcode", "street", "start_time", "end_time"):
        cond = cond & F.col(c).isNotNull()
    cond = cond & (F.to_date("start_time") <= F.to_date("end_time"))
    return accidents.where(cond)


def keyed_rows(accidents: DataFrame, observations: DataFrame, dims: dict[str, DataFrame],
               stored_dims: bool = False) -> DataFrame:
    """Accident rows that can reach the fact, with weather, band, surrounding and condition keys.

    ``dims`` holds the Surrounding, Temperature, Visibility and WeatherCondition
    tables.  Built in the same plan, the fixed dimensions have a known size and
    are broadcast directly; for one read back from storage (``stored_dims``) the
    choice is left to adaptive execution.
    """
    rows = reaches_fact(accidents).select(*FACT_INPUT_COLUMNS)
    return keyed_from_weather(nearest_weather(rows, observations), dims, stored_dims)


def keyed_from_weather(weather: DataFrame, dims: dict[str, DataFrame], stored_dims: bool = False) -> DataFrame:
    """Rows that already carry their matched weather, with band, surrounding and condition keys."""
    banded = weather_bands(weather, dims["Temperature"], dims["Visibility"])
    keyed = lookup(banded, dims["Surrounding"], SURROUNDING_FLAGS, ["Crossing", "Railway", "Stop"],
                   ["SurroundingId"], broadcast=not stored_dims)
    return lookup(keyed, dims["WeatherCondition"], ["condition"], ["Description"], ["WeatherConditionId"])


def counted_rows(accidents: DataFrame, observations: DataFrame, dims: dict[str, DataFrame],
                 stored_dims: bool = False) -> DataFrame:
    """Accident rows (repeats included) that reach at least one fact cell, with how many `places` and `days` each has."""
    keyed = keyed_rows(accidents, observations, dims, stored_dims)
    places = dims["Location"].groupBy("Zipcode", "Street").agg(F.count("*").alias("places"))
    return lookup(keyed, places, ["zipcode", "street"], ["Zipcode", "Street"], ["places"]).withColumn(
        "days", span_days(F.to_date("start_time"), F.to_date("end_time")))


def fact_contributions(accidents: DataFrame, observations: DataFrame, dims: dict[str, DataFrame],
                       stored_dims: bool = False) -> DataFrame:
    """One row per (accident row, Location, day): id, distance and the seven keys.

    It grows with reports times places, so only what needs single reports under each Location should read it.
    """
    daily = daily_rows(keyed_rows(accidents, observations, dims, stored_dims))
    return placed(daily, dims["Location"]).select("id", "distance", *FACT_KEYS)


def daily_rows(keyed: DataFrame) -> DataFrame:
    """Keyed rows gathered by street, one row per day: id, distance and the keys of a street's cells."""
    gathered = keyed.select("id", "distance", "start_time", "end_time", *STREET, F.col("severity").alias("Severity"),
                            F.col("SurroundingId").cast("bigint").alias("SurroundingId"),
                            "TemperatureId", "VisibilityId", "WeatherConditionId").repartition(*STREET)
    return expand_days(gathered, "start_time", "end_time", out="TimeId").select("id", "distance", *STREET_KEYS)


def street_cells(daily: DataFrame) -> DataFrame:
    """One cell per street and distinct combination of the other keys: Distance and NumberOfAccidents."""
    return daily.groupBy(*STREET_KEYS).agg(exact_sum("distance").alias("Distance"),
                                           sketch("id").alias("NumberOfAccidents"))


def placed(rows: DataFrame, location: DataFrame) -> DataFrame:
    """Rows of streets, each under every Location of its zipcode and street; dropped where there is none."""
    return lookup(rows, location, STREET, ["Zipcode", "Street"], ["LocationId"])


def fact_cells(cells: DataFrame, location: DataFrame) -> DataFrame:
    """The fact's rows from the cells of streets, with a unique AccidentId."""
    return placed(cells, location).select(
        F.monotonically_increasing_id().alias("AccidentId"), "Distance", "NumberOfAccidents",
        "Severity", "TimeId", "LocationId", "SurroundingId", "TemperatureId", "VisibilityId",
        "WeatherConditionId")


def fact_accident(accidents: DataFrame, observations: DataFrame, dims: dict[str, DataFrame],
                  stored_dims: bool = False) -> DataFrame:
    keyed = keyed_rows(accidents, observations, dims, stored_dims)
    return fact_cells(street_cells(daily_rows(keyed)), dims["Location"])
