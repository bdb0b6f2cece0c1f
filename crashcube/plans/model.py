"""The warehouse computed from its three raw inputs, as lazily built DataFrames.

``Warehouse`` holds the inputs and builds each derived table once per instance
(staged accidents, observations, the six dimensions, the fact and its
per-day contributions).  Nothing runs until an action; every table is a plan
over the inputs, so its work grows with them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crashcube.plans import dimensions as D
from crashcube.plans.fact import daily_rows, fact_cells, fact_contributions, keyed_rows, street_cells
from crashcube.plans.staging import parse_weather, stage_accidents
from crashcube.sources import files, tables


class Warehouse:
    def __init__(self, spark: SparkSession, accidents: DataFrame, geography: DataFrame, log: DataFrame,
                 unknown_member: bool = True):
        self.spark = spark
        self.accident_reports = accidents
        self.geography = geography
        self.log = log
        self.unknown_member = unknown_member

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str, unknown_member: bool = True) -> "Warehouse":
        """The warehouse over the Parquet input tables in ``base_dir``."""
        return cls(spark, tables.accident_reports(spark, base_dir), tables.zip_places(spark, base_dir),
                   tables.weather_log(spark, base_dir), unknown_member)

    @classmethod
    def from_files(cls, spark: SparkSession, base_dir: str, unknown_member: bool = True,
                   log_pattern: str = "weather*") -> "Warehouse":
        """The warehouse over raw files: regional accident and geography CSVs and text logs."""
        return cls(spark, files.read_accident_files(spark, base_dir), files.read_geo_files(spark, base_dir),
                   files.read_log_lines(spark, base_dir, log_pattern), unknown_member)

    @cached_property
    def accidents(self) -> DataFrame:
        return stage_accidents(self.accident_reports)

    @cached_property
    def observations(self) -> DataFrame:
        return parse_weather(self.log)

    @cached_property
    def time(self) -> DataFrame:
        return D.dim_time(self.accidents)

    @cached_property
    def location(self) -> DataFrame:
        return D.dim_location(self.accidents, self.geography)

    @cached_property
    def surrounding(self) -> DataFrame:
        return D.dim_surrounding(self.spark)

    @cached_property
    def temperature(self) -> DataFrame:
        return D.dim_temperature(self.spark)

    @cached_property
    def visibility(self) -> DataFrame:
        return D.dim_visibility(self.spark)

    @cached_property
    def weather_condition(self) -> DataFrame:
        return D.dim_weather_condition(self.log, self.unknown_member)

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {
            "Time": self.time, "Location": self.location, "Surrounding": self.surrounding,
            "Temperature": self.temperature, "Visibility": self.visibility,
            "WeatherCondition": self.weather_condition,
        }

    @cached_property
    def contributions(self) -> DataFrame:
        return fact_contributions(self.accidents, self.observations, self.dims)

    @cached_property
    def cells(self) -> DataFrame:
        """The fact's cells by street, before they are spread over the Locations there."""
        return street_cells(daily_rows(keyed_rows(self.accidents, self.observations, self.dims)))

    @cached_property
    def fact(self) -> DataFrame:
        return fact_cells(self.cells, self.location)
