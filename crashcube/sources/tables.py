"""The three raw inputs as Parquet tables in one folder.

``accident_reports`` holds the four regional accident files together (the 34 file
columns plus ``region``), ``zip_places`` the four regional geography files (six
columns plus ``region``), and ``weather_log`` the text log one line per row
(``file_name``, ``line_no``, ``line``).  Times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCIDENT_REPORTS = "accident_reports"
ZIP_PLACES = "zip_places"
WEATHER_LOG = "weather_log"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that has fewer scan partitions than the cluster has task slots.

    A small table stored as one file and row group scans as one partition, so
    every narrow step before the first shuffle (the log's regular expressions,
    filters, day expansion, partial aggregation) would run in a single task.
    Such an input is redistributed round-robin.  A large input already scans as
    many splits and is left alone, so no shuffle is added where it would cost.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; timestamps are normalised to UTC instants."""
    df = spread(spark.read.parquet(table_path(base_dir, name)))
    casts = [
        F.col(f.name).cast(T.TimestampType()).alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    if any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        df = df.select(*casts)
    return df


def accident_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, ACCIDENT_REPORTS)


def zip_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, ZIP_PLACES)


def weather_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, WEATHER_LOG)


def select_regions(df: DataFrame, regions) -> DataFrame:
    """Keep the rows of the named regions (exact names); ``None`` keeps all."""
    if regions is None:
        return df
    return df.where(F.col("region").isin(list(regions)))
