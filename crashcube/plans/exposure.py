"""Accidents against the weather that prevailed: rates, hours of the day, and how far a match reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.functions.calendar import whole_seconds
from crashcube.operators.sequence import instant_neighbors
from crashcube.plans.model import Warehouse
from crashcube.plans.weather import distinct_instants, nearest_weather
from crashcube.schemas import UNKNOWN_CONDITION

DAY_SECONDS = 86_400


def _matched(wh: Warehouse) -> DataFrame:
    # Repeated reports add nothing to distinct counts, so they are dropped before the match.
    return nearest_weather(wh.accidents.select("id", "airport_code", "start_time").distinct(), wh.observations)


def condition_hours(observations: DataFrame) -> DataFrame:
    """Per condition the hours that its observations stand for, over all airports.

    An observation stands for the time nearer to it than to any other at its airport: from half-way to the one
    before until half-way to the next, and nothing beyond the first and the last.
    """
    instants = distinct_instants(observations)
    near = instant_neighbors(instants, "airport_code", "observed_at").select("airport_code", "observed_at", "__prev", "__next")
    span = whole_seconds(F.coalesce("__next", "observed_at")) - whole_seconds(F.coalesce("__prev", "observed_at"))
    both = instants.join(near, ["airport_code", "observed_at"])
    return both.groupBy("condition").agg((F.sum(span) / 7200).alias("hours"))


def accident_rate_by_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accidents per 1,000 airport-hours of each weather condition.

    Only accidents between the first and the last observation at their airport count, as only that time does.
    """
    wh = Warehouse.from_tables(spark, base_dir)
    spans = distinct_instants(wh.observations).groupBy("airport_code").agg(
        F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at"))
    start = F.date_trunc("second", "start_time")
    inside = _matched(wh).join(spans, "airport_code").where((start >= F.col("first_at")) & (start <= F.col("last_at")))
    accidents = inside.groupBy("condition").agg(F.count_distinct("id").alias("accidents"))
    rows = condition_hours(wh.observations).join(accidents, "condition", "left")
    count = F.coalesce("accidents", F.lit(0)).cast("bigint")
    return rows.select("condition", count.alias("accidents"), "hours", (1000 * count / F.nullif("hours", F.lit(0.0))).alias("rate"))


def stale_observation_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport and month of start: accidents matched to an observation more than a day away, and all matched."""
    gap = F.abs(whole_seconds(F.col("start_time")) - whole_seconds(F.col("observed_at")))
    rows = _matched(Warehouse.from_tables(spark, base_dir)).where(F.col("observed_at").isNotNull()).withColumn("gap", gap)
    return rows.groupBy("airport_code", F.year("start_time").cast("smallint").alias("year"), F.month("start_time").cast("smallint").alias("month")).agg(
        F.count_distinct(F.when(F.col("gap") > DAY_SECONDS, F.col("id"))).alias("stale"), F.count_distinct("id").alias("matched"),
        F.max("gap").alias("max_gap_seconds"))


def condition_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accidents per weather condition at their start and UTC hour of start."""
    rows = _matched(Warehouse.from_tables(spark, base_dir))
    return rows.groupBy(F.coalesce("condition", F.lit(UNKNOWN_CONDITION)).alias("condition"), F.hour("start_time").alias("hour")).agg(
        F.count_distinct("id").alias("accidents"))
