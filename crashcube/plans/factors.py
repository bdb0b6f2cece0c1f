"""Which road features, daylight and weather go together with which severity.

An accident is a basket of factors and severities.  Frequent sets are mined with Spark's FP-growth, which
splits its trees by factor; comparing each set with and without its severity gives how much likelier it is.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.plans.steps import accident_weather_bands
from crashcube.session import shared_dir
from crashcube.sources import tables

ROAD_FEATURES = ("amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway", "roundabout", "station",
                 "stop", "traffic_calming", "traffic_signal", "turning_loop")
WEATHER_FACTORS = ("condition", "temperature_id", "visibility_id")
ONE_IN = 1000


def _named(column: str):
    return F.concat(F.lit(f"{column}="), F.col(column).cast("string"))


def baskets(reports: DataFrame, weather: DataFrame) -> DataFrame:
    """(id, items): everything that any row of an accident carries, once."""
    own = [F.when(F.col(c), F.lit(c)) for c in ROAD_FEATURES] + [_named("sunrise_sunset"), _named("severity")]
    rows = reports.select("id", F.array_compact(F.array(*own)).alias("items")).unionByName(
        weather.select("id", F.array_compact(F.array(*[_named(c) for c in WEATHER_FACTORS])).alias("items")))
    return rows.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def factor_lifts(carried: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """(factors, severity, accidents, share, lift) of every set that, with the severity, one in `one_in` accidents carry."""
    shared_dir(carried.sparkSession)
    carried = carried.checkpoint()
    total = carried.count()
    schema = "factors string, severity int, accidents bigint, share double, lift double"
    if not total:
        return carried.sparkSession.createDataFrame([], schema)
    # The miner rounds its limit up, so it gets a slightly lower one and the exact limit follows.
    mined = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(carried).freqItemsets.where(F.col("freq") * one_in >= total)
    is_severity = lambda item: item.startswith("severity=")
    sets = mined.select(F.array_sort(F.filter("items", lambda i: ~is_severity(i))).alias("set"),
                        F.filter("items", is_severity).alias("severities"), "freq").where("size(severities) < 2").checkpoint()
    alone = sets.where("size(severities) = 0").select("set", F.col("freq").alias("any"))
    overall = sets.where("size(set) = 0").select("severities", F.col("freq").alias("all"))
    both = sets.where("size(set) > 0 AND size(severities) = 1").join(alone, "set").join(overall, "severities")
    share = F.col("freq") / F.col("any")
    return both.select(F.array_join("set", " & ").alias("factors"), F.substring_index(F.col("severities")[0], "=", -1).cast("int").alias("severity"),
                       F.col("freq").alias("accidents"), share.alias("share"), (share / (F.col("all") / total)).alias("lift"))


def severity_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return factor_lifts(baskets(tables.accident_reports(spark, base_dir), accident_weather_bands(spark, base_dir)))
