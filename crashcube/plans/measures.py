"""Reading the fact's two measures by any dimension attributes.

``count_accidents`` (distinct accidents) merges the cells' sketches per group
and estimates once, so an accident spanning several days or falling under
several locations counts once per group; ``total_distance`` sums Distance,
which repeats the full distance on each day and location (distance-days).
``measure`` returns both, and so does ``street_measure`` from the cells of streets,
which it never spreads over the Locations there.  ``exact_measure`` reads the per-day contributions
instead of the sketches and counts distinct ids exactly.

Attributes are written ``"Table.Column"``; the fact's own columns use
``Accident``.  Only the dimensions an attribute needs are joined; the fixed
dimensions are broadcast and the others are left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.operators.members import lookup
from crashcube.operators.sketches import merge_sketches, merged_estimate
from crashcube.plans.fact import STREET, exact_sum, exact_weighted_sum

DIMENSION_KEYS = {
    "Time": "TimeId", "Location": "LocationId", "Surrounding": "SurroundingId",
    "Temperature": "TemperatureId", "Visibility": "VisibilityId", "WeatherCondition": "WeatherConditionId",
}
# Dimensions whose size is fixed by construction; the others grow with the data.
FIXED_DIMENSIONS = {"Surrounding", "Temperature", "Visibility"}


def star(fact: DataFrame, dims: dict[str, DataFrame], by: Sequence[tuple[str, str]]) -> DataFrame:
    """The fact with each wanted attribute as a column; one join per dimension."""
    wanted: dict[str, list[tuple[str, str]]] = {}
    for alias, attribute in by:
        table, column = attribute.split(".", 1)
        wanted.setdefault(table, []).append((alias, column))
    out = fact
    for table, columns in wanted.items():
        if table == "Accident":
            out = out.select("*", *[F.col(column).alias(_inner(alias)) for alias, column in columns])
            continue
        key = DIMENSION_KEYS[table]
        dim = dims[table].select(F.col(key).alias(f"__{table}_key"),
                                 *[F.col(column).alias(_inner(alias)) for alias, column in columns])
        out = lookup(out, dim, [key], [f"__{table}_key"], [_inner(alias) for alias, _ in columns],
                     broadcast=table in FIXED_DIMENSIONS or None)
    return out


def _inner(alias: str) -> str:
    # Attribute columns get private names until grouping, so an alias may equal a fact column.
    return f"__by_{alias}"


def _group(df: DataFrame, by: Sequence[tuple[str, str]]):
    return df.groupBy(*[F.col(_inner(alias)).alias(alias) for alias, _ in by])


def measure(fact: DataFrame, dims: dict[str, DataFrame], by: Sequence[tuple[str, str]]) -> DataFrame:
    """by columns, accidents (from merged sketches) and distance."""
    grouped = _group(star(fact, dims, by), by)
    return grouped.agg(merged_estimate("NumberOfAccidents").alias("accidents"),
                       exact_sum("Distance").alias("distance"))


def street_measure(cells: DataFrame, dims: dict[str, DataFrame], by: Sequence[tuple[str, str]]) -> DataFrame:
    """What ``measure`` gives for the fact of these ``street_cells``.

    Cells are merged for each street first.  Its Locations then count by how many share the wanted attributes:
    that often a distance is repeated, while accidents count once.
    """
    places = [(alias, attribute.split(".", 1)[1]) for alias, attribute in by if attribute.startswith("Location.")]
    others = [(alias, attribute) for alias, attribute in by if not attribute.startswith("Location.")]
    streets = star(cells, dims, others).groupBy(*STREET, *[_inner(alias) for alias, _ in others]).agg(
        merge_sketches("NumberOfAccidents").alias("__sketch"), exact_sum("Distance").alias("__distance"))
    shared = dims["Location"].groupBy("Zipcode", "Street", *[F.col(column).alias(_inner(alias)) for alias, column in places]).agg(
        F.count("*").alias("__places"))
    placed = lookup(streets, shared, STREET, ["Zipcode", "Street"], [*[_inner(alias) for alias, _ in places], "__places"])
    return _group(placed, by).agg(merged_estimate("__sketch").alias("accidents"),
                                  exact_weighted_sum("__distance", F.col("__places")).alias("distance"))


def count_accidents(fact: DataFrame, dims: dict[str, DataFrame], by: Sequence[tuple[str, str]]) -> DataFrame:
    return measure(fact, dims, by).drop("distance")


def total_distance(fact: DataFrame, dims: dict[str, DataFrame], by: Sequence[tuple[str, str]]) -> DataFrame:
    return measure(fact, dims, by).drop("accidents")


def exact_measure(contributions: DataFrame, dims: dict[str, DataFrame],
                  by: Sequence[tuple[str, str]]) -> DataFrame:
    """by columns, the exact distinct accident count and distance, from per-day contributions."""
    grouped = _group(star(contributions, dims, by), by)
    return grouped.agg(F.count_distinct("id").cast("bigint").alias("accidents"),
                       exact_sum("distance").alias("distance"))
