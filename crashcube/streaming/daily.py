"""Distinct accidents active on each day, kept current from a stream of accident reports.

Each micro-batch expands its rows to the days they touch and stores those
(id, day) pairs, partitioned by day.  Then only the days the batch touched are read
and recounted from all their stored pairs, and appended as a new version of those days, so a
late row updates old days and the counts stay exact: distinct ids per day and
(row, day) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashcube.operators.days import expand_days
from crashcube.streaming.common import append_batch, days_in, latest_per_key, on_days, read_batches

PAIRS = T.StructType([T.StructField("id", T.StringType()), T.StructField("day", T.DateType())])
DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("accidents", T.LongType()),
                      T.StructField("rows", T.LongType())])


def start_daily_active(accidents: DataFrame, state_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    spark = accidents.sparkSession
    pairs_dir, daily_dir = f"{state_dir}/pairs", f"{state_dir}/daily"

    def update(batch: DataFrame, batch_id: int) -> None:
        pairs = expand_days(batch.select("id", "start_time", "end_time"), "start_time", "end_time")
        written = append_batch(pairs.select("id", "day"), pairs_dir, batch_id, by="day")
        stored = on_days(read_batches(spark, pairs_dir, PAIRS), "day", days_in(spark.read.schema(PAIRS).parquet(written), "day"))
        counts = stored.groupBy("day").agg(F.count_distinct("id").cast("bigint").alias("accidents"),
                                           F.count("*").cast("bigint").alias("rows"))
        append_batch(counts, daily_dir, batch_id)

    writer = accidents.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current count of every day: its latest version."""
    return latest_per_key(read_batches(spark, f"{state_dir}/daily", DAILY), ["day"]).select("day", "accidents", "rows")
