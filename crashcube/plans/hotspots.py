"""Accident black spots: connected areas where accidents lie densely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.operators.density import dense_areas
from crashcube.sources import tables

REACH_KM, LEAST_ACCIDENTS = 1.0, 10


def hotspots(reports: DataFrame, reach_km: float = REACH_KM, least: int = LEAST_ACCIDENTS) -> DataFrame:
    """One row per hotspot: its least accident id, number of accidents and mean place."""
    dense = dense_areas(reports, "id", "start_lat", "start_lng", reach_km, least)
    return dense.groupBy("area").agg(F.min("id").alias("first_id"), F.count_distinct("id").alias("accidents"),
                                     F.avg("lat").alias("latitude"), F.avg("lng").alias("longitude")).drop("area")


def accident_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspots(tables.accident_reports(spark, base_dir))
