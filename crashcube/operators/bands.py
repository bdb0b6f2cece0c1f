"""Band join: classify a value into half-open bands [lower, upper), with a default id.

A band table is a dimension with an id, a lower bound (included) and an upper
bound (excluded).  Bands that overlap fail the job.  A value outside every band,
or null, gets the default id (the Unknown member).

The caller chooses the method.  A table of a few bands is broadcast.  A long one
is joined as of its lower bounds (the band with the greatest lower bound not above
the value), followed by the upper-bound test, which never builds a nested-loop
product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashcube.operators.nearest import nearest_join

def band_table(spark: SparkSession, bands: Sequence[tuple], id_col: str, lo_col: str, hi_col: str,
               description_col: str = "Description", unknown: tuple | None = None) -> DataFrame:
    """A band dimension from literal members (id, lower, upper, description)."""
    rows = list(bands) + ([unknown] if unknown else [])
    schema = f"`{id_col}` bigint, `{lo_col}` int, `{hi_col}` int, `{description_col}` string"
    return spark.createDataFrame(rows, schema)


def band_join(df: DataFrame, bands: DataFrame, value: str, id_col: str, lo_col: str, hi_col: str,
              default: int, out: str | None = None, few: bool = True, width: float = 1.0e3) -> DataFrame:
    """Add column ``out`` (default ``id_col``): the id of the band holding ``value``, else ``default``.

    ``few`` says that the band table is small by construction and can be
    broadcast.  Otherwise values are dealt out in ranges of ``width``.
    """
    out = out or id_col
    b = bands.where(F.col(lo_col).isNotNull() & F.col(hi_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("__band_id"),
        F.col(lo_col).cast("double").alias("__band_lo"),
        F.col(hi_col).cast("double").alias("__band_hi"),
    )
    following = F.lead("__band_lo").over(Window.orderBy("__band_lo", "__band_hi"))
    b = b.withColumn("__band_id", F.when(following < F.col("__band_hi"), F.raise_error(F.lit("bands overlap")))
                     .otherwise(F.col("__band_id")))
    if few:
        hit = (F.col(value) >= F.col("__band_lo")) & (F.col(value) < F.col("__band_hi"))
        joined = df.join(F.broadcast(b), hit, "left")
        band_id = F.col("__band_id")
    else:
        left = df.withColumn("__band_key", F.lit(0))
        right = b.withColumn("__band_key", F.lit(0))
        joined = nearest_join(left, right, ["__band_key"], F.col(value).cast("double"), F.col("__band_lo"),
                              ["__band_id", "__band_hi"], name="__band", direction="backward",
                              bucket_width=width)
        within = F.col("__band").isNotNull() & (F.col(value) < F.col("__band.__band_hi"))
        band_id = F.when(within, F.col("__band.__band_id"))
    return joined.select(*df.columns, F.coalesce(band_id, F.lit(default)).cast("bigint").alias(out))


def band_expr(value: str, bands: Sequence[tuple], default: int):
    """The band id of ``value`` as one expression over literal members (id, lower, upper, ...)."""
    v = F.col(value)
    expr = None
    for member in bands:
        band_id, lo, hi = member[0], member[1], member[2]
        cond = (v >= F.lit(lo)) & (v < F.lit(hi))
        expr = F.when(cond, F.lit(band_id)) if expr is None else expr.when(cond, F.lit(band_id))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("bigint")
