"""Dimension members and lookups.

* ``members`` -- the distinct tuples of some columns, nulls comparing equal.
* ``flag_combinations`` -- every true/false combination of n flags, numbered so
  that true sorts first and the last flag varies fastest.
* ``lookup`` -- attach a dimension's columns by an equi-join (nulls never match).
  ``broadcast=True`` is for dimensions whose size is fixed by construction (the
  eight Surrounding rows, the six bands); otherwise the choice is left to adaptive
  execution, which broadcasts from measured runtime sizes and otherwise
  shuffles, splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def flag_combinations(spark: SparkSession, names: Sequence[str], id_col: str = "id") -> DataFrame:
    """2^n rows: id, then one boolean per name; id 0 has every flag true.

    Bit (n-1-i) of the id is set when flag i is false, so
    id = sum over i of 2^(n-1-i) * (not flag_i).
    """
    n = len(names)
    flags = [(F.getbit(F.col("id"), F.lit(n - 1 - i)) == 0).alias(name) for i, name in enumerate(names)]
    return spark.range(2 ** n).select(F.col("id").alias(id_col), *flags)


def flags_to_id(names: Sequence[str]):
    """The ``flag_combinations`` id of the given flag columns (null if any is null)."""
    n = len(names)
    expr = F.lit(0).cast("bigint")
    for i, name in enumerate(names):
        expr = expr + F.when(F.col(name), F.lit(0)).otherwise(F.lit(2 ** (n - 1 - i)))
    return F.when(_all_not_null(names), expr)


def _all_not_null(names: Sequence[str]):
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def lookup(df: DataFrame, dim: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
           take: Sequence[str], how: str = "inner", broadcast: bool = False) -> DataFrame:
    """Add the dimension columns ``take`` to ``df`` where the keys are equal.

    ``how="inner"`` drops rows without a member; a member repeated under one key
    repeats the row (fan-out).
    """
    renamed = dim.select(*[F.col(r).alias(f"__k{i}") for i, r in enumerate(right_keys)],
                         *[F.col(t) for t in take])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for i, lk in enumerate(left_keys):
        c = df[lk] == renamed[f"__k{i}"]
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, how)
    return joined.select(*[df[c] for c in df.columns], *[renamed[t] for t in take])
