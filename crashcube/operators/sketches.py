"""Mergeable distinct-count sketches (HyperLogLog, 2^12 registers).

A sketch is binary; sketches of any groups merge into the sketch of their
union, so distinct counts over any set of cells come from merging first and
estimating once.  Adding estimates double counts anything in two groups.
The standard error at 2^12 registers is about 1.6%.  Sketches ignore nulls.
Both aggregates run partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashcube.schemas import SKETCH_LG_K


def sketch(ids: Column | str) -> Column:
    """Aggregate: a sketch of the distinct values of ``ids``."""
    return F.hll_sketch_agg(ids, SKETCH_LG_K)


def merge_sketches(sketches: Column | str) -> Column:
    """Aggregate: the union of sketches, itself a sketch."""
    return F.hll_union_agg(sketches)


def estimate(sketch_col: Column | str) -> Column:
    """The estimated distinct count of a sketch; 0 for null (no cells)."""
    return F.coalesce(F.hll_sketch_estimate(sketch_col), F.lit(0)).cast("bigint")


def merged_estimate(sketches: Column | str) -> Column:
    """Aggregate: the estimated distinct count over a group's sketches."""
    return estimate(merge_sketches(sketches))
