"""Calendar helpers over UTC dates (the session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def days_between(start: Column, end: Column) -> Column:
    """Dates from ``start`` to ``end`` inclusive; empty when reversed or either is null."""
    return F.when(
        start.isNotNull() & end.isNotNull() & (start <= end),
        F.sequence(start, end, F.expr("INTERVAL 1 DAY")),
    ).otherwise(F.array().cast("array<date>"))


def span_days(start: Column, end: Column) -> Column:
    """How many dates ``days_between`` lists."""
    return F.when(start <= end, F.datediff(end, start) + 1).otherwise(F.lit(0))


def weekday_name(day: Column) -> Column:
    """Three-letter English weekday: Mon, Tue, Wed, Thu, Fri, Sat, Sun."""
    return F.date_format(day, "E")


def calendar_columns(day: Column) -> list[Column]:
    """Year, Month, Day (as shorts) and DayOfWeek of a date."""
    return [
        F.year(day).cast("short").alias("Year"),
        F.month(day).cast("short").alias("Month"),
        F.dayofmonth(day).cast("short").alias("Day"),
        weekday_name(day).alias("DayOfWeek"),
    ]


def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch with any fraction dropped."""
    return F.unix_seconds(ts)
