"""Data-quality audits of the raw inputs and of how rows flow into the warehouse.

Every audit is a grouping or join over whole tables; lists gathered per group
(regions of a zipcode, spellings of a condition) are bounded by the number of
regions or spellings, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.plans.model import Warehouse
from crashcube.plans.weather import nearest_weather
from crashcube.sources import tables
from crashcube.schemas import SURROUNDING_FLAGS


def accidents_without_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (id, airport_code, start_time) of accident rows that matched no observation, and why."""
    wh = Warehouse.from_tables(spark, base_dir)
    matched = nearest_weather(wh.accidents.select("id", "airport_code", "start_time"), wh.observations)
    missing = matched.where(F.col("observed_at").isNull()).select("id", "airport_code", "start_time").distinct()
    reason = (F.when(F.col("airport_code").isNull(), "no_airport")
              .when(F.col("start_time").isNull(), "no_start").otherwise("no_observations"))
    return missing.select("id", "airport_code", "start_time", reason.alias("reason"))


def fact_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accident row that adds nothing to the fact, with the first reason that applies.

    Reasons in order: null_flag, no_location (zipcode or street null, or no
    Location member with that zipcode and street), null_time, reversed (UTC end
    date before start date).
    """
    wh = Warehouse.from_tables(spark, base_dir)
    places = wh.location.select(F.col("Zipcode").alias("__zip"), F.col("Street").alias("__street"),
                                F.lit(True).alias("__placed")).distinct()
    acc = wh.accidents
    joined = acc.join(places, (acc["zipcode"] == places["__zip"]) & (acc["street"] == places["__street"]), "left")
    null_flag = F.lit(False)
    for flag in SURROUNDING_FLAGS:
        null_flag = null_flag | F.col(flag).isNull()
    reason = (F.when(null_flag, "null_flag")
              .when(F.col("__placed").isNull(), "no_location")
              .when(F.col("start_time").isNull() | F.col("end_time").isNull(), "null_time")
              .when(F.to_date("end_time") < F.to_date("start_time"), "reversed"))
    return joined.select("id", "start_time", "end_time", reason.alias("reason")).where(F.col("reason").isNotNull())


def location_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zipcode and street pairs with two or more Location members, and their distinct accidents."""
    wh = Warehouse.from_tables(spark, base_dir)
    multi = (wh.location.where(F.col("Zipcode").isNotNull() & F.col("Street").isNotNull())
             .groupBy(F.col("Zipcode").alias("zipcode"), F.col("Street").alias("street"))
             .agg(F.count("*").alias("locations")).where(F.col("locations") >= 2))
    ids = (wh.accidents.where(F.col("zipcode").isNotNull() & F.col("street").isNotNull())
           .groupBy("zipcode", "street").agg(F.count_distinct("id").alias("accidents")))
    joined = multi.join(ids, ["zipcode", "street"], "left")
    return joined.select("zipcode", "street", F.col("locations").cast("bigint"),
                         F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents"))


def zipcode_region_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zipcodes listed under two or more regions, with the regions and the distinct cities."""
    geo = tables.zip_places(spark, base_dir).where(F.col("zipcode").isNotNull())
    grouped = geo.groupBy("zipcode").agg(
        F.array_sort(F.collect_set("region")).alias("region_list"),
        F.count_distinct("city").alias("cities"),
    )
    return grouped.select("zipcode", F.size("region_list").cast("bigint").alias("regions"), "region_list",
                          F.col("cities").cast("bigint")).where(F.col("regions") >= 2)


def unknown_zipcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accident zipcodes that no geography row lists, with distinct accidents and rows."""
    acc = tables.accident_reports(spark, base_dir).where(F.col("zipcode").isNotNull())
    known = tables.zip_places(spark, base_dir).select("zipcode").where(F.col("zipcode").isNotNull())
    unknown = acc.join(known, "zipcode", "left_anti")
    return unknown.groupBy("zipcode").agg(F.count_distinct("id").cast("bigint").alias("accidents"),
                                          F.count("*").cast("bigint").alias("rows"))


def region_mismatched_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accidents whose zipcode the geography lists, but never under the accident's region."""
    acc = (tables.accident_reports(spark, base_dir).where(F.col("zipcode").isNotNull())
           .select("id", "region", "zipcode").distinct())
    regions = (tables.zip_places(spark, base_dir).where(F.col("zipcode").isNotNull())
               .groupBy("zipcode").agg(F.array_sort(F.collect_set("region")).alias("known_regions")))
    joined = acc.join(regions, "zipcode")
    return (joined.where(~F.array_contains("known_regions", F.col("region")))
            .select("id", "region", "zipcode", "known_regions"))


def geography_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """(region, zipcode) pairs listed more than once, and how many distinct versions they have."""
    geo = tables.zip_places(spark, base_dir).where(F.col("zipcode").isNotNull())
    grouped = geo.groupBy("region", "zipcode").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct("city", "county", "state", "country", "timezone")).alias("versions"),
    )
    return grouped.where(F.col("rows") >= 2).select("region", "zipcode", F.col("rows").cast("bigint"),
                                                     F.col("versions").cast("bigint"))


def repeated_report_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accident ids in two or more rows, and how many distinct full rows they have."""
    acc = tables.accident_reports(spark, base_dir)
    grouped = acc.groupBy("id").agg(F.count("*").alias("copies"),
                                    F.count_distinct(F.struct(*acc.columns)).alias("versions"))
    return grouped.where(F.col("copies") >= 2).select("id", F.col("copies").cast("bigint"),
                                                       F.col("versions").cast("bigint"))


def multi_day_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (id, start, end) whose UTC end date is after the start date, with the days touched."""
    acc = (tables.accident_reports(spark, base_dir)
           .where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
           .select("id", "start_time", "end_time").distinct())
    days = F.datediff(F.to_date("end_time"), F.to_date("start_time")) + 1
    return acc.where(F.to_date("end_time") > F.to_date("start_time")).select(
        "id", "start_time", "end_time", days.cast("int").alias("days"))


def station_coverage_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport and UTC day with observations: observations, instants and accidents started there."""
    wh = Warehouse.from_tables(spark, base_dir)
    obs = (wh.observations.where(F.col("observed_at").isNotNull())
           .groupBy("airport_code", F.to_date("observed_at").alias("day"))
           .agg(F.count("*").alias("observations"), F.count_distinct("observed_at").alias("instants")))
    acc = (wh.accidents.where(F.col("airport_code").isNotNull() & F.col("start_time").isNotNull())
           .groupBy("airport_code", F.to_date("start_time").alias("day"))
           .agg(F.count_distinct("id").alias("accidents")))
    joined = obs.join(acc, ["airport_code", "day"], "left")
    return joined.select("airport_code", "day", F.col("observations").cast("bigint"),
                         F.col("instants").cast("bigint"),
                         F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents"))


def weather_match_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport with a match: matched and unmatched rows, the largest gap, matches within an hour."""
    wh = Warehouse.from_tables(spark, base_dir)
    matched = nearest_weather(wh.accidents.select("id", "airport_code", "start_time"), wh.observations)
    gap = F.abs(F.unix_seconds(F.col("start_time")) - F.unix_seconds(F.col("observed_at")))
    hit = F.col("observed_at").isNotNull()
    grouped = matched.groupBy("airport_code").agg(
        F.count(F.when(hit, 1)).alias("matched"),
        F.count(F.when(~hit, 1)).alias("unmatched"),
        F.max(F.when(hit, gap)).alias("max_gap_seconds"),
        F.count(F.when(hit & (gap <= 3600), 1)).alias("within_hour"),
    )
    return grouped.where(F.col("matched") > 0).select(
        "airport_code", *[F.col(c).cast("bigint") for c in ("matched", "unmatched", "max_gap_seconds",
                                                          "within_hour")])


def weather_condition_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition texts equal after trimming spaces and lower-casing, kept as separate members."""
    wh = Warehouse.from_tables(spark, base_dir)
    normal = F.lower(F.trim(F.col("Description")))
    grouped = wh.weather_condition.groupBy(normal.alias("normal")).agg(
        F.count("*").alias("variants"), F.array_sort(F.collect_list("Description")).alias("texts"))
    return grouped.where(F.col("variants") >= 2).select("normal", F.col("variants").cast("bigint"), "texts")
