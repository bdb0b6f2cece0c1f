"""Nearest-in-position join (two-way as-of join) and its preparation.

``nearest_join`` gives every left row the right row of the same key whose
position is closest to its own, the earlier one on a tie, with no maximum gap.
``direction="backward"`` gives the closest right row at or before it instead.

How it runs, and why it scales:

1. Left rows are reduced to their distinct (key, position) pairs.  The match
   depends only on those, so repeated rows and bursts at one instant cost nothing
   extra, and no window partition grows with the number of left rows.
2. Positions are cut into buckets (a day of seconds by default).  Each window
   partition is one (key, bucket): at most one row per distinct position, however
   hot the key is, so a key holding a third of all rows still spreads over all
   of its buckets.
3. A bucket may hold no right row near its left rows, so each bucket that has
   left rows is seeded with two extra right rows: the last one of the nearest
   earlier non-empty bucket and the first one of the nearest later non-empty
   bucket.  Those come from a per-(key, bucket) summary -- one row per bucket,
   tiny next to the data -- scanned by a window over each key's buckets.
4. Within a (key, bucket), left and right rows are sorted together.  The last
   right row so far is carried forward by a running frame; the next right row
   is carried backward by a second running frame over the reversed order (an
   unbounded-following frame would be recomputed for every row).
5. The matches, one per distinct (key, position), are joined back to the left
   rows on (key, position).  A hot pair there is a skewed equi-join with a
   one-row side, which adaptive execution splits.

Right rows must be unique per (key, position); ``one_per_instant`` makes them so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY_SECONDS = 86400


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def one_per_instant(df: DataFrame, by: Sequence[str], time: str, values: Sequence[str]) -> DataFrame:
    """One row per (by, time): the least ``values`` tuple, compared in order, nulls last.

    Rows with a null key or time are dropped.  Strings compare by code point.
    """
    order_key = []
    for v in values:
        order_key += [F.col(v).isNull().alias(f"__null_{v}"), F.col(v).alias(v)]
    least = F.min(F.struct(*order_key)).alias("__least")
    picked = df.where(_not_null([*by, time])).groupBy(*by, time).agg(least)
    return picked.select(*by, time, *[F.col(f"__least.{v}").alias(v) for v in values])


def nearest_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_pos: Column, right_pos: Column,
                 payload: Sequence[str], name: str = "match", direction: str = "nearest",
                 bucket_width: float = DAY_SECONDS) -> DataFrame:
    """Add struct column ``name`` = (pos, *payload) of each left row's match, or null.

    ``by`` names the key columns, the same in both frames.  A left row with a null
    key or position, or without candidates, gets null.  Left rows are kept
    exactly, repeats included.
    """
    if direction not in ("nearest", "backward"):
        raise ValueError("direction must be 'nearest' or 'backward'")
    by = list(by)
    width = F.lit(bucket_width)

    lhs = left.withColumn("__pos", left_pos)
    keys = (lhs.where(_not_null([*by, "__pos"])).select(*by, "__pos").distinct()
            .withColumn("__b", F.floor(F.col("__pos") / width)))

    obs_struct = F.struct(right_pos.alias("pos"), *[F.col(p) for p in payload])
    rhs = (right.select(*by, right_pos.alias("__pos"), obs_struct.alias("__obs"))
           .where(_not_null([*by, "__pos"]))
           .withColumn("__b", F.floor(F.col("__pos") / width)))

    # Per (key, bucket): first and last right row; structs order by their position first.
    summary = rhs.groupBy(*by, "__b").agg(F.min("__obs").alias("__first"), F.max("__obs").alias("__last"),
                                         F.lit(False).alias("__wanted"))
    wanted = keys.select(*by, "__b").distinct().select(
        *by, "__b", F.lit(None).cast(summary.schema["__first"].dataType).alias("__first"),
        F.lit(None).cast(summary.schema["__last"].dataType).alias("__last"), F.lit(True).alias("__wanted"))
    buckets = summary.unionByName(wanted).groupBy(*by, "__b").agg(
        F.max("__first").alias("__first"), F.max("__last").alias("__last"), F.max("__wanted").alias("__wanted"))
    before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    seeds = [F.last("__last", ignorenulls=True).over(before)]
    if direction == "nearest":
        after = Window.partitionBy(*by).orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
        seeds.append(F.last("__first", ignorenulls=True).over(after))
    boundary = (buckets.select(*by, "__b", "__wanted", F.array(*seeds).alias("__seeds"))
                .where("__wanted")
                .select(*by, "__b", F.explode("__seeds").alias("__obs"))
                .where(F.col("__obs").isNotNull())
                .select(*by, "__b", F.col("__obs.pos").alias("__pos"), F.lit(0).alias("__kind"), "__obs"))

    events = keys.select(*by, "__b", "__pos", F.lit(1).alias("__kind"),
                         F.lit(None).cast(rhs.schema["__obs"].dataType).alias("__obs"))
    stacked = events.unionByName(rhs.select(*by, "__b", "__pos", F.lit(0).alias("__kind"), "__obs")) \
        .unionByName(boundary)

    # Right rows sort before left rows at an equal position, so an exact hit is found.
    upto = (Window.partitionBy(*by, "__b").orderBy(F.col("__pos"), F.col("__kind"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cols = [F.last("__obs", ignorenulls=True).over(upto).alias("__prev")]
    if direction == "nearest":
        downfrom = (Window.partitionBy(*by, "__b").orderBy(F.col("__pos").desc(), F.col("__kind"))
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        cols.append(F.last("__obs", ignorenulls=True).over(downfrom).alias("__next"))
    carried = stacked.select(*by, "__pos", "__kind", *cols).where(F.col("__kind") == 1)

    if direction == "nearest":
        prev, nxt = F.col("__prev"), F.col("__next")
        gap_prev = F.col("__pos") - prev["pos"]
        gap_next = nxt["pos"] - F.col("__pos")
        chosen = (F.when(prev.isNull(), nxt).when(nxt.isNull(), prev)
                  .when(gap_prev <= gap_next, prev).otherwise(nxt))
    else:
        chosen = F.col("__prev")
    matches = carried.select(*by, "__pos", chosen.alias(name))

    return lhs.join(matches, [*by, "__pos"], "left").select(*left.columns, name)
