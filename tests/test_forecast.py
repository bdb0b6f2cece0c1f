"""Hourly forecasts against the usual number per airport and hour of the day."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from crashcube.plans.forecast import counts_per_hour, forecast_hourly_accidents, hourly_forecast
from crashcube.session import run_dir
from crashcube.sources import tables


def _errors(result, reports):
    """Mean error of the forecast and of the plain average."""
    rows = result.toPandas()
    past = counts_per_hour(reports).where("hour_start < '2020-06-01'").toPandas()
    share = past.groupby(past.hour_start.dt.hour).accidents.sum() / past.accidents.sum()
    usual = rows.airport_code.map(past.groupby("airport_code").accidents.sum()) * rows.hour_start.dt.hour.map(share).fillna(0) / 152
    n = rows.accidents.to_numpy(float)
    loss = lambda e: float(np.mean(e - n + np.where(n > 0, n * np.log(np.maximum(n, 1) / e), 0)))
    assert len(rows) == 720 * past.airport_code.nunique() and (rows.expected > 0).all()
    return loss(rows.expected.to_numpy()), loss(usual.to_numpy())


def test_as_good_as_the_average(spark, sf001):
    own, plain = _errors(forecast_hourly_accidents(spark, sf001), tables.accident_reports(spark, sf001))
    assert own <= 1.02 * plain, (own, plain)


def test_learns_that_rain_brings_accidents(spark):
    # Made up for the test: an accident in every hour that follows an observation of rain, none in others.
    hours = spark.range(182 * 24).select(F.timestamp_seconds(F.col("id") * 3600 + 1577836800).alias("at"), F.explode(F.array(F.lit("KAAA"), F.lit("KBBB"))).alias("airport_code"))
    seen = hours.withColumn("condition", F.when(F.crc32(F.concat("airport_code", F.col("at").cast("string"))) % 5 == 0, "Rain").otherwise("Clear"))
    observations = seen.select("airport_code", F.col("at").alias("observed_at"), F.lit(1.0).alias("temperature"), F.lit(1.0).alias("visibility"), "condition")
    reports = seen.where("condition = 'Rain'").select(F.concat("airport_code", F.col("at").cast("string")).alias("id"), "airport_code", (F.col("at") + F.expr("interval 9 minutes")).alias("start_time"))
    own, plain = _errors(hourly_forecast(reports, observations, run_dir(spark, "t")), reports)
    assert own < plain / 2, (own, plain)
