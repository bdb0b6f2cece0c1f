"""Surrogate keys.

Dimension keys are a 64-bit hash of the member's natural attributes, so a
member gets the same key in every run, on any partitioning, in batch or in a
stream.  ``xxhash64`` skips null arguments, which would make ``('a', null)`` and
``(null, 'a')`` collide; a null flag is hashed in front of every attribute to
keep them apart.  Hash keys can collide by chance (about n^2 / 2^65 for n
members), so loads check uniqueness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def natural_key(*cols: str | Column, seed_salt: int = 0) -> Column:
    args: list[Column] = [F.lit(seed_salt)] if seed_salt else []
    for c in cols:
        column = F.col(c) if isinstance(c, str) else c
        args.extend([column.isNull(), column])
    return F.xxhash64(*args)


def with_key(df: DataFrame, name: str, natural_cols: list[str] | None = None) -> DataFrame:
    """Add a 64-bit key: a hash of ``natural_cols``, or a unique id per row when None.

    The per-row id is unique but depends on partitioning; it suits fact cells,
    whose identity is their dimension keys.
    """
    if natural_cols is None:
        key = F.monotonically_increasing_id()
    else:
        key = natural_key(*natural_cols)
    return df.select(key.alias(name), *df.columns)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row (empty when the key is unique)."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when ``key`` is not unique in ``df``; the check runs as one aggregation."""
    clash = duplicate_keys(df, key).limit(1).collect()
    if clash:
        raise ValueError(f"{what}: key {key}={clash[0][key]} is not unique")
