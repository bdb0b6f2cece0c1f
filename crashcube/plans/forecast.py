"""How many accidents each airport's area will see in every coming hour.

The rate of an hour is the airport's usual number, times the share of its hour of the day, times how much
likelier the latest observed weather condition makes accidents. Rates are learned from earlier accidents,
pulled towards the average where there are few, and stored for later forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.functions.calendar import whole_seconds
from crashcube.operators.nearest import nearest_join
from crashcube.plans.model import Warehouse
from crashcube.plans.weather import distinct_instants
from crashcube.session import run_dir

LEARN_FROM, FORECAST_FROM, FORECAST_TO = "2020-01-01 00:00:00", "2020-06-01 00:00:00", "2020-07-01 00:00:00"
#: Expected accidents that a condition needs before its own record outweighs the average.
WEIGHT = 10.0


def hours_with_weather(airports: DataFrame, observations: DataFrame, start: str, end: str) -> DataFrame:
    """(airport_code, hour_start, condition): every hour of a period with the latest condition up to its start."""
    hours = airports.select("airport_code", F.explode(F.expr(
        f"sequence(timestamp'{start}', timestamp'{end}' - interval 1 hour, interval 1 hour)")).alias("hour_start"))
    matched = nearest_join(hours, distinct_instants(observations), ["airport_code"], whole_seconds(F.col("hour_start")),
                           F.ceil(F.unix_micros("observed_at") / 1_000_000), ["condition"], "__weather", direction="backward")
    return matched.select("airport_code", "hour_start", F.coalesce("__weather.condition", F.lit("")).alias("condition"))


def counts_per_hour(reports: DataFrame) -> DataFrame:
    """Distinct accidents per airport and hour of start."""
    return reports.where("airport_code IS NOT NULL AND start_time IS NOT NULL").groupBy(
        "airport_code", F.date_trunc("hour", "start_time").alias("hour_start")).agg(F.count_distinct("id").alias("accidents"))


def _usual(hours: DataFrame, folder: str) -> DataFrame:
    spark = hours.sparkSession
    return hours.withColumn("hour", F.hour("hour_start")).join(spark.read.parquet(f"{folder}/airports"), "airport_code").join(
        spark.read.parquet(f"{folder}/hours"), "hour").withColumn("usual", F.col("rate") * F.col("share"))


def learn(counts: DataFrame, observations: DataFrame, folder: str, start: str = LEARN_FROM, end: str = FORECAST_FROM) -> None:
    """Store the rates of airports, hours of the day and conditions in a new folder."""
    spark = counts.sparkSession
    days = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date"))
    counts.groupBy("airport_code").agg((F.sum("accidents") / days).alias("rate")).write.parquet(f"{folder}/airports")
    total = counts.agg(F.sum("accidents")).first()[0] or 0
    spark.range(24).select(F.col("id").cast("int").alias("hour")).join(
        counts.groupBy(F.hour("hour_start").alias("hour")).agg(F.sum("accidents").alias("n")), "hour", "left").select(
        "hour", ((F.coalesce("n", F.lit(0)) + 1) / (total + 24)).alias("share")).write.parquet(f"{folder}/hours")
    hours = _usual(hours_with_weather(spark.read.parquet(f"{folder}/airports"), observations, start, end), folder)
    hours.join(counts, ["airport_code", "hour_start"], "left").groupBy("condition").agg(
        ((F.coalesce(F.sum("accidents"), F.lit(0)) + WEIGHT) / (F.sum("usual") + WEIGHT)).alias("factor")).write.parquet(f"{folder}/conditions")


def forecast(observations: DataFrame, folder: str, start: str = FORECAST_FROM, end: str = FORECAST_TO) -> DataFrame:
    """(airport_code, hour_start, expected) for every learned airport and hour of a period."""
    spark = observations.sparkSession
    hours = _usual(hours_with_weather(spark.read.parquet(f"{folder}/airports"), observations, start, end), folder)
    return hours.join(spark.read.parquet(f"{folder}/conditions"), "condition", "left").select(
        "airport_code", "hour_start", (F.col("usual") * F.coalesce("factor", F.lit(1.0))).alias("expected"))


def hourly_forecast(reports: DataFrame, observations: DataFrame, folder: str) -> DataFrame:
    """Learn from what came before the forecast's first hour, and set the forecast beside what happened."""
    counts, border = counts_per_hour(reports), F.lit(FORECAST_FROM).cast("timestamp")
    learn(counts.where(F.col("hour_start") < border), observations.where(F.col("observed_at") < border), folder)
    return forecast(observations, folder).join(counts, ["airport_code", "hour_start"], "left").select(
        "airport_code", "hour_start", F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents"), "expected")


def forecast_hourly_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse.from_tables(spark, base_dir)
    return hourly_forecast(wh.accident_reports, wh.observations, run_dir(spark, "hourly-forecast"))
