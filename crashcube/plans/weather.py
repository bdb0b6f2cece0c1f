"""Weather at each accident, and the weather series itself.

``nearest_weather`` gives every accident row the observation at its airport
nearest in time to its start (whole seconds, fraction dropped), the earlier one
on a tie, with no maximum gap.  Observations at one airport and instant count
as one, carrying the least (temperature, visibility, condition), nulls last.
Airport codes compare exactly.  Rows without an airport, a start or any
observation at their airport get null weather; every input row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.functions.calendar import whole_seconds
from crashcube.operators.bands import band_expr
from crashcube.operators.nearest import nearest_join, one_per_instant
from crashcube.operators.sequence import instant_neighbors, positions, previous_next_rows
from crashcube.schemas import TEMPERATURE_BANDS, UNKNOWN_BAND_ID, VISIBILITY_BANDS

READINGS = ("temperature", "visibility", "condition")
EPOCH = "1970-01-01 00:00:00"


def distinct_instants(observations: DataFrame) -> DataFrame:
    """One observation per (airport_code, observed_at), with a real time."""
    return one_per_instant(observations, ["airport_code"], "observed_at", READINGS)


def nearest_weather(accidents: DataFrame, observations: DataFrame, start: str = "start_time") -> DataFrame:
    """Accident rows plus observed_at, temperature, visibility and condition of their match."""
    obs = distinct_instants(observations)
    matched = nearest_join(
        accidents, obs, ["airport_code"],
        left_pos=whole_seconds(F.col(start)), right_pos=whole_seconds(F.col("observed_at")),
        payload=["observed_at", *READINGS], name="__weather",
    )
    return matched.select(
        *accidents.columns,
        *[F.col(f"__weather.{c}").alias(c) for c in ("observed_at", *READINGS)],
    )


def observation_bands(observations: DataFrame) -> DataFrame:
    """Each observation with its temperature band and visibility band (5 for unknown)."""
    return observations.select(
        "airport_code", "observed_at", "temperature", "visibility",
        band_expr("temperature", TEMPERATURE_BANDS, UNKNOWN_BAND_ID).alias("temperature_id"),
        band_expr("visibility", VISIBILITY_BANDS, UNKNOWN_BAND_ID).alias("visibility_id"),
    )


def previous_next(observations: DataFrame) -> DataFrame:
    """For each observation with a time, the previous and next observation time at its airport.

    The first gets 1970-01-01 00:00:00 as previous and the last as next; copies
    at one instant are adjacent to each other.  Observations carry their log
    line's file_name and line_no, which identify them.
    """
    epoch = F.to_timestamp(F.lit(EPOCH))
    rows = observations.select("file_name", "line_no", "airport_code", "observed_at")
    out = previous_next_rows(rows, "airport_code", "observed_at", epoch, row_id=["file_name", "line_no"])
    return out.select("airport_code", "observed_at", "previous_at", "next_at")


def ordered_series(observations: DataFrame) -> DataFrame:
    """Observations ordered by airport then time (nulls first), with their position.

    position = 1 + the number of rows strictly before; equal (airport, time) rows
    share it.
    """
    cols = observations.select("airport_code", "observed_at", "temperature", "visibility", "condition")
    return positions(cols, "airport_code", "observed_at")


def observation_gaps(observations: DataFrame) -> DataFrame:
    """Per airport: observations, distinct instants, first and last time, longest silence."""
    timed = observations.where(F.col("observed_at").isNotNull())
    inst = instant_neighbors(timed, "airport_code", "observed_at")
    gap = F.unix_seconds(F.col("observed_at")) - F.unix_seconds(F.col("__prev"))
    return inst.groupBy("airport_code").agg(
        F.sum("__copies").cast("bigint").alias("observations"),
        F.count("*").cast("bigint").alias("instants"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.max(gap).cast("bigint").alias("max_gap_seconds"),
    )


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """Airports and instants with two or more observations, and how many distinct readings."""
    timed = observations.where(F.col("observed_at").isNotNull())
    grouped = timed.groupBy("airport_code", "observed_at").agg(
        F.count("*").alias("observations"),
        F.count_distinct(F.struct(*READINGS)).alias("readings"),
    )
    return grouped.where(F.col("observations") >= 2)
