"""Questions over the warehouse: distinct accidents and distance-days by any attributes.

Each report builds the warehouse from the raw inputs in ``base_dir`` and reads
the fact's cells through its dimensions.  Sketch-based counts (``accidents``) merge the
cells' sketches per group and estimate once (within a few percent of exact);
the ``exact`` reports count distinct ids over the report rows, each weighted by its
places and days.  No report spreads rows over the Locations of a street.
Distance is distance-days: the full distance repeats on each day and location
an accident touches, and repeated report rows add it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashcube.operators.days import expand_days
from crashcube.operators.members import lookup
from crashcube.operators.sketches import estimate, merge_sketches
from crashcube.plans.dimensions import region_places
from crashcube.plans.fact import STREET, counted_rows, exact_weighted_sum
from crashcube.plans.measures import measure, street_measure
from crashcube.plans.model import Warehouse


def _measure(spark: SparkSession, base_dir: str, by) -> DataFrame:
    wh = Warehouse.from_tables(spark, base_dir)
    return street_measure(wh.cells, wh.dims, by)


def _counted(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse.from_tables(spark, base_dir)
    return counted_rows(wh.accidents, wh.observations, wh.dims)


def _totals(rows: DataFrame, *by) -> DataFrame:
    """Exact distinct accidents and distance-days of counted rows."""
    return rows.groupBy(*by).agg(F.count_distinct("id").cast("bigint").alias("accidents"),
                                 exact_weighted_sum("distance", F.col("places") * F.col("days")).alias("distance"))


TEMPERATURE_BAND = [("temperature_id", "Accident.TemperatureId"), ("description", "Temperature.Description")]
VISIBILITY_BAND = [("visibility_id", "Accident.VisibilityId"), ("description", "Visibility.Description")]
DAY = [("time_id", "Accident.TimeId")]
CONDITION = [("condition", "WeatherCondition.Description")]
STATE = [("state", "Location.State")]
MONTH = [("year", "Time.Year"), ("month", "Time.Month")]
WEEKDAY = [("day_of_week", "Time.DayOfWeek")]
SURROUNDING = [("crossing", "Surrounding.Crossing"), ("railway", "Surrounding.Railway"), ("stop", "Surrounding.Stop")]
SEVERITY = [("severity", "Accident.Severity")]
AIRPORT = [("airport_code", "Location.AirportCode")]
CONDITION_AND_SEVERITY = CONDITION + SEVERITY
TEMPERATURE_AND_VISIBILITY = [("temperature_id", "Accident.TemperatureId"), ("visibility_id", "Accident.VisibilityId")]
STATE_AND_MONTH = STATE + MONTH
CITY = [("city", "Location.City"), ("county", "Location.County"), ("state", "Location.State")]

# The attributes each sketch-based report groups by.
GROUPINGS = {
    "accidents_by_temperature_band": TEMPERATURE_BAND,
    "accidents_by_visibility_band": VISIBILITY_BAND,
    "accidents_by_weather_condition": CONDITION,
    "accidents_by_state": STATE,
    "accidents_by_day": DAY,
    "accidents_by_month": MONTH,
    "accidents_by_weekday": WEEKDAY,
    "accidents_by_surrounding": SURROUNDING,
    "accidents_by_severity": SEVERITY,
    "accidents_by_airport": AIRPORT,
    "accidents_by_condition_and_severity": CONDITION_AND_SEVERITY,
    "accidents_by_temperature_and_visibility": TEMPERATURE_AND_VISIBILITY,
    "accidents_by_state_and_month": STATE_AND_MONTH,
    "accidents_by_city": CITY,
    "total_accidents": [],
}


def stored_report(fact: DataFrame, dims: dict[str, DataFrame], name: str) -> DataFrame:
    """A report by its name from the tables of a stored warehouse."""
    return measure(fact, dims, GROUPINGS[name])


def accidents_by_temperature_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accidents and distance-days per temperature band: the flagship question."""
    return _measure(spark, base_dir, TEMPERATURE_BAND)


def accidents_exact_by_temperature_band(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse.from_tables(spark, base_dir)
    totals = _totals(counted_rows(wh.accidents, wh.observations, wh.dims), F.col("TemperatureId").alias("temperature_id"))
    return lookup(totals, wh.temperature.withColumnRenamed("Description", "description"), ["temperature_id"], ["TemperatureId"],
                  ["description"], broadcast=True).select("temperature_id", "description", "accidents", "distance")


def accidents_by_visibility_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, VISIBILITY_BAND)


def accidents_by_weather_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, CONDITION)


def accidents_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, STATE)


def accidents_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, DAY)


def accidents_exact_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = expand_days(_counted(spark, base_dir).select("id", "distance", "places", "start_time", "end_time"), "start_time", "end_time", out="time_id")
    return daily.groupBy("time_id").agg(F.count_distinct("id").cast("bigint").alias("accidents"),
                                        exact_weighted_sum("distance", F.col("places")).alias("distance"))


def accidents_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, MONTH)


def accidents_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, WEEKDAY)


def accidents_by_surrounding(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, SURROUNDING)


def accidents_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, SEVERITY)


def accidents_by_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, AIRPORT)


def accidents_by_condition_and_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, CONDITION_AND_SEVERITY)


def accidents_by_temperature_and_visibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, TEMPERATURE_AND_VISIBILITY)


def accidents_by_state_and_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, STATE_AND_MONTH)


def accidents_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, CITY)


def total_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: distinct accidents over all cells (0 with none) and total distance-days."""
    return _measure(spark, base_dir, [])


def total_accidents_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: exact distinct accidents, total distance-days, and report rows reaching the fact."""
    rows = _counted(spark, base_dir)
    return rows.agg(F.count_distinct("id").cast("bigint").alias("accidents"),
                    exact_weighted_sum("distance", F.col("places") * F.col("days")).alias("distance"),
                    F.count("*").cast("bigint").alias("reports"))


def accidents_by_region_and_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct accidents and distance-days per geography region and severity.

    A place belongs to every region whose geography and accidents both yield it, usually one. An accident counts
    in the regions of its places, whatever file its report came in.
    """
    wh = Warehouse.from_tables(spark, base_dir)
    regions = region_places(wh.accidents, wh.geography).groupBy("region", "Zipcode", "Street").agg(F.count("*").alias("region_places"))
    rows = counted_rows(wh.accidents, wh.observations, wh.dims)
    placed = lookup(rows, regions.withColumnRenamed("region", "place_region"), ["zipcode", "street"], ["Zipcode", "Street"], ["place_region", "region_places"])
    return placed.groupBy(F.col("place_region").alias("region"), "severity").agg(
        F.count_distinct("id").cast("bigint").alias("accidents"),
        exact_weighted_sum("distance", F.col("region_places") * F.col("days")).alias("distance"))


def top_streets_by_accidents(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The zipcode and street pairs ranked ``top`` or better by exact distinct accidents; ties kept.

    rank = 1 + the number of pairs with strictly more accidents.  It is read
    from a histogram of the per-pair counts (one row per distinct count value,
    a small table), so no single task ranks all pairs.
    """
    pairs = _totals(_counted(spark, base_dir), *STREET)
    histogram = pairs.groupBy("accidents").agg(F.count("*").alias("__pairs"))
    higher = Window.orderBy(F.col("accidents").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select("accidents", (F.coalesce(F.sum("__pairs").over(higher), F.lit(0)) + 1)
                             .cast("int").alias("rank"))
    ranked = pairs.join(ranks.where(F.col("rank") <= top), "accidents")
    return ranked.select("rank", "zipcode", "street", "accidents", "distance")


def accident_day_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mergeable sketch of accident ids per day, with its estimate."""
    wh = Warehouse.from_tables(spark, base_dir)
    streets = wh.location.select(F.col("Zipcode").alias("zipcode"), F.col("Street").alias("street"))
    days = wh.cells.join(streets, [*STREET], "left_semi").groupBy(F.col("TimeId").alias("time_id")).agg(merge_sketches("NumberOfAccidents").alias("sketch"))
    return days.select("time_id", "sketch", estimate("sketch").alias("estimate"))


def condition_member_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per WeatherCondition member: observations carrying it and exact distinct accidents; zeros kept."""
    wh = Warehouse.from_tables(spark, base_dir)
    obs = wh.observations.groupBy(F.col("condition").alias("Description")).agg(
        F.count("*").alias("observations"))
    acc = counted_rows(wh.accidents, wh.observations, wh.dims).groupBy("WeatherConditionId").agg(
        F.count_distinct("id").alias("accidents"))
    members = wh.weather_condition
    joined = members.join(obs, "Description", "left").join(acc, "WeatherConditionId", "left")
    return joined.select(F.col("Description").alias("description"),
                         F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"),
                         F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents"))
