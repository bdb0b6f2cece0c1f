"""Accidents that burden roads at the same time: followers of earlier ones, and the most at once in a county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.operators.followers import latest_followed
from crashcube.operators.overlap import most_at_once
from crashcube.sources import tables

NEAR_KM = 3.0


def secondary_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accidents that began near an earlier one which still affected traffic, with the latest such one."""
    return latest_followed(tables.accident_reports(spark, base_dir), "id", "start_time", "end_time", "start_lat", "start_lng", NEAR_KM)


def county_peaks(reports: DataFrame, geography: DataFrame) -> DataFrame:
    """Per (state, county) the most accidents active at one instant, the first such instant, and all accidents."""
    counties = geography.select("region", "zipcode", "state", "county").distinct()
    active = reports.select("region", "zipcode", "id", "start_time", "end_time").distinct().join(counties, ["region", "zipcode"])
    return most_at_once(active, ["state", "county"], "id", "start_time", "end_time").withColumnRenamed("ids", "accidents")


def peak_simultaneous_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_peaks(tables.accident_reports(spark, base_dir), tables.zip_places(spark, base_dir))
