"""How many intervals of a group are open at once, at most, and when.

Openings and closings are added up per instant and kept in hours.  Each hour starts from the number
still open before it, which comes from one row per group and hour, so no window holds more than the
instants of one hour, however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def most_at_once(intervals: DataFrame, group: list[str], id_col: str, start: str, end: str) -> DataFrame:
    """One row per group: `peak` distinct ids open at one instant, the first such `peak_time`, and all `ids`.

    Both ends belong to an interval. Overlapping intervals of one id count once. Rows with a null time or
    an end before the start take no part; nulls in `group` are values of their own.
    """
    held = intervals.where(F.col(start) <= F.col(end)).select(
        *group, F.col(id_col).alias("__id"), F.unix_micros(start).alias("__from"), F.unix_micros(end).alias("__to")).distinct()
    before = Window.partitionBy(*group, "__id").orderBy("__from", "__to").rowsBetween(Window.unboundedPreceding, -1)
    # What earlier intervals of the same id cover is cut off.
    parts = held.withColumn("__covered", F.max("__to").over(before)).where("__covered IS NULL OR __to > __covered")
    opened = F.struct(F.greatest("__from", F.col("__covered") + 1).alias("at"), F.lit(1).alias("change"),
                      F.col("__covered").isNull().cast("int").alias("first"))
    closed = F.struct((F.col("__to") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("first"))
    events = parts.select(*group, F.explode(F.array(opened, closed)).alias("e")).groupBy(*group, F.col("e.at").alias("__at")).agg(
        F.sum("e.change").alias("__change"), F.sum("e.first").alias("__first")).withColumn("__hour", F.floor(F.col("__at") / HOUR))

    hours = Window.partitionBy(*group).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*group, "__hour").agg(F.sum("__change").alias("__sum")).select(
        *group, F.lit(None).cast("bigint").alias("__at"), F.coalesce(F.sum("__sum").over(hours), F.lit(0)).alias("__change"),
        F.lit(0).cast("bigint").alias("__first"), "__hour")
    within = Window.partitionBy(*group, "__hour").orderBy(F.asc_nulls_first("__at")).rowsBetween(Window.unboundedPreceding, 0)
    open_ = events.unionByName(carried).withColumn("__open", F.sum("__change").over(within)).where("__at IS NOT NULL")
    best = open_.groupBy(*group).agg(F.max(F.struct("__open", (-F.col("__at")).alias("back"))).alias("best"), F.sum("__first").alias("ids"))
    return best.select(*group, F.col("best.__open").alias("peak"), F.timestamp_micros(-F.col("best.back")).alias("peak_time"), "ids")
