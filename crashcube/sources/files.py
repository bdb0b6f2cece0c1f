"""Readers for the raw files as delivered: regional CSV files and the text log.

Accident files are named ``main<Region>.csv`` or ``mainData<Region>.csv`` and
geography files ``geoData<Region>.csv``; both have a header row, ``"`` quoting and
bind to a fixed schema by position.  A field that does not parse becomes null.
The region of a row is taken from its file name, so one scan covers all regions.
The weather log is any number of ``weather*`` text files read one row per line.

An empty field is null, a quoted empty one (``""``) the empty string, a quote
within a field is doubled, and quoted fields keep line breaks, backslashes and
spaces.  As only a whole file tells which line breaks end a row, each CSV file is
read by one task: a large region is delivered as a folder of that name holding
several files, as the writers here leave it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashcube.schemas import ACCIDENT_FILE_SCHEMA, GEO_FILE_SCHEMA

ACCIDENT_FILE_PREFIX = "mainData"
ACCIDENT_FILE_START = "main"
GEO_FILE_PREFIX = "geoData"

# A header to skip, double-quote quoting, doubled quotes as escapes, line breaks and spaces within fields.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _region_from_file(start: str):
    # A regional file is either a plain file or a folder of part files of that name; its address is percent-encoded.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, rf"/{start}(?:Data)?([^/]*)\.csv(/[^/]*)?$", 1)


def _regional_csv(spark: SparkSession, base_dir: str, start: str, schema, regions: Iterable[str] | None,
                  options: dict | None) -> DataFrame:
    names = None if regions is None else list(regions)
    if names == []:
        empty = [(f.name, f.dataType) for f in schema.fields] + [("region", "string")]
        return spark.createDataFrame([], ", ".join(f"`{n}` {t if isinstance(t, str) else t.simpleString()}"
                                                    for n, t in empty))
    # The reader turns an empty field into this text and this text into null; no data can hold it.
    missing = uuid.uuid4().hex
    opts = {**CSV_OPTIONS, "mode": "PERMISSIVE", "nullValue": missing, "emptyValue": "", **(options or {})}
    df = spark.read.schema(schema).options(**opts).csv(f"{base_dir.rstrip('/')}/{start}*.csv")
    rows = df.select(*schema.fieldNames(), _region_from_file(start).alias("region"))
    return rows if names is None else rows.where(F.col("region").isin(names))


def read_accident_files(spark: SparkSession, base_dir: str, regions: Iterable[str] | None = None,
                        options: dict | None = None) -> DataFrame:
    """All 34 accident columns plus ``region`` from the accident files, all or those of the named regions."""
    return _regional_csv(spark, base_dir, ACCIDENT_FILE_START, ACCIDENT_FILE_SCHEMA, regions, options)


def read_geo_files(spark: SparkSession, base_dir: str, regions: Iterable[str] | None = None,
                   options: dict | None = None) -> DataFrame:
    """The six geography columns plus ``region`` from the geography files, all or those of the named regions."""
    return _regional_csv(spark, base_dir, GEO_FILE_PREFIX, GEO_FILE_SCHEMA, regions, options)


def read_log_lines(spark: SparkSession, base_dir: str, pattern: str = "weather*") -> DataFrame:
    """The lines of every log file matching ``pattern``, as all that building a warehouse needs."""
    return spark.read.text(f"{base_dir.rstrip('/')}/{pattern}").select(F.col("value").alias("line"))


def read_log_files(spark: SparkSession, base_dir: str, pattern: str = "weather*") -> DataFrame:
    """Every log file matching ``pattern`` as ``file_name``, ``line_no`` and ``line``.

    The text source splits large files across tasks.  A line's number is its
    position within its split plus the number of lines in the earlier splits of
    the same file: a per-split count, a running sum over each file's splits (one
    row per split) and a join back.  No file passes whole through one task.
    """
    raw = spark.read.text(f"{base_dir.rstrip('/')}/{pattern}").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        # Rows of one split are contiguous and in file order within a task.
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"),
    )
    numbered = raw.join(offsets, ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def write_accident_files(df: DataFrame, base_dir: str) -> list[str]:
    """Write accident rows as one ``mainData<Region>.csv`` folder per region."""
    return _write_regional(df, base_dir, ACCIDENT_FILE_PREFIX, ACCIDENT_FILE_SCHEMA.fieldNames())


def write_geo_files(df: DataFrame, base_dir: str) -> list[str]:
    """Write geography rows as one ``geoData<Region>.csv`` folder per region."""
    return _write_regional(df, base_dir, GEO_FILE_PREFIX, GEO_FILE_SCHEMA.fieldNames())


def _write_regional(df: DataFrame, base_dir: str, prefix: str, columns: list[str]) -> list[str]:
    written = []
    for region in sorted(r["region"] for r in df.select("region").distinct().collect()):  # one file each
        path = f"{base_dir.rstrip('/')}/{prefix}{region}.csv"
        (df.where(F.col("region") == region).select(*columns)
         .write.mode("errorifexists").options(**CSV_OPTIONS)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .csv(path))
        written.append(path)
    return written


def write_log_files(lines: DataFrame, base_dir: str) -> list[str]:
    """Write log lines (file_name, line_no, line), each file's in order, as one folder per ``file_name``."""
    written = []
    for name in sorted(r["file_name"] for r in lines.select("file_name").distinct().collect()):
        path = f"{base_dir.rstrip('/')}/{name if name.startswith('weather') else 'weather-' + name}"
        lines.where(F.col("file_name") == name).orderBy("line_no").select("line").write.mode("errorifexists").text(path)
        written.append(path)
    return written
