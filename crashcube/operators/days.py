"""Interval-to-day expansion and calendar spines.

An interval touches every UTC date from the date of its start to the date of its
end, both included, so an interval ending exactly at midnight also touches that
day.  A reversed interval (end date before start date) or a null bound touches
nothing.  Expansion is a generator inside the same stage as its input (no
shuffle); run it after the filters and joins that drop rows, since a wrong
far-future end multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.functions.calendar import days_between


def expand_days(df: DataFrame, start: str, end: str, out: str = "day") -> DataFrame:
    """One row per (row, date touched); rows touching nothing are dropped."""
    days = days_between(F.to_date(F.col(start)), F.to_date(F.col(end)))
    return df.select(*df.columns, F.explode(days).alias(out))


def date_bounds(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row: the earliest start date and the latest end date, each over non-null values."""
    return df.agg(F.min(F.to_date(F.col(start))).alias("first_day"),
                  F.max(F.to_date(F.col(end))).alias("last_day"))


def date_spine(bounds: DataFrame, lo: str = "first_day", hi: str = "last_day", out: str = "day") -> DataFrame:
    """Every date from ``lo`` to ``hi`` of each bounds row, without gaps; none if a bound is null."""
    return bounds.select(F.explode(days_between(F.col(lo), F.col(hi))).alias(out))
