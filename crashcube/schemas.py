"""Fixed schemas of the raw inputs and the warehouse, and the fixed dimension members.

Schemas are declared, never inferred.  Raw CSV files bind by position; the
header row is only skipped.  Warehouse tables use the warehouse's own column
names; a column listed in ``REQUIRED`` must never hold null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four regional shards of the raw accident and geography files.
REGIONS = ("Central", "Eastern", "Mountain", "Pacific")

# The 34 columns of a regional accident file, in file order.
ACCIDENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("tmc", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("airport_code", T.StringType()),
    ]
    + [
        T.StructField(flag, T.BooleanType())
        for flag in (
            "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
            "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
        )
    ]
    + [
        T.StructField(name, T.StringType())
        for name in ("sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight")
    ]
)

# The six columns of a regional geography file, in file order.
GEO_FILE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType())
     for name in ("zipcode", "city", "county", "state", "country", "timezone")]
)

# The eleven accident columns the warehouse uses, plus the region of the file.
STAGED_ACCIDENT_COLUMNS = (
    "id", "start_time", "end_time", "distance", "severity", "street", "zipcode",
    "crossing", "railway", "stop", "airport_code", "region",
)

# The three road-feature flags of the Surrounding dimension, most significant first.
SURROUNDING_FLAGS = ("crossing", "railway", "stop")

# Band members: (id, lower bound included, upper bound excluded, description).
# Readings outside every band, and null readings, belong to the Unknown band 5.
TEMPERATURE_BANDS = (
    (0, -128, 14, "Frosty"),
    (1, 14, 32, "Cold"),
    (2, 32, 59, "Warm"),
    (3, 59, 75, "Optimal"),
    (4, 75, 127, "Hot"),
)
VISIBILITY_BANDS = (
    (0, 0, 2, "Terrible"),
    (1, 2, 4, "Bad"),
    (2, 4, 6, "Average"),
    (3, 6, 8, "Good"),
    (4, 8, 127, "Excellent"),
)
UNKNOWN_BAND_ID = 5
UNKNOWN_DESCRIPTION = "Unknown"
UNKNOWN_CONDITION = "Unknown"

# Precision of the distinct-count sketches: 2^12 registers.
SKETCH_LG_K = 12


def _f(name: str, dtype: T.DataType, required: bool = False) -> T.StructField:
    return T.StructField(name, dtype, nullable=not required)


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "Accident": T.StructType([
        _f("AccidentId", T.LongType(), True),
        _f("Distance", T.DoubleType()),
        _f("NumberOfAccidents", T.BinaryType()),
        _f("Severity", T.IntegerType()),
        _f("TimeId", T.DateType()),
        _f("LocationId", T.LongType(), True),
        _f("SurroundingId", T.LongType(), True),
        _f("TemperatureId", T.LongType(), True),
        _f("VisibilityId", T.LongType(), True),
        _f("WeatherConditionId", T.LongType(), True),
    ]),
    "Time": T.StructType([
        _f("TimeId", T.DateType()),
        _f("Year", T.ShortType()),
        _f("Month", T.ShortType()),
        _f("Day", T.ShortType()),
        _f("DayOfWeek", T.StringType()),
    ]),
    "Location": T.StructType([
        _f("LocationId", T.LongType(), True),
        _f("Zipcode", T.StringType()),
        _f("AirportCode", T.StringType()),
        _f("City", T.StringType()),
        _f("County", T.StringType()),
        _f("State", T.StringType()),
        _f("Country", T.StringType()),
        _f("Street", T.StringType()),
    ]),
    "Surrounding": T.StructType([
        _f("SurroundingId", T.LongType(), True),
        _f("Crossing", T.BooleanType(), True),
        _f("Railway", T.BooleanType(), True),
        _f("Stop", T.BooleanType(), True),
    ]),
    "Temperature": T.StructType([
        _f("TemperatureId", T.LongType(), True),
        _f("MinimumTemperature", T.IntegerType()),
        _f("MaximumTemperature", T.IntegerType()),
        _f("Description", T.StringType()),
    ]),
    "Visibility": T.StructType([
        _f("VisibilityId", T.LongType(), True),
        _f("MinimumDistance", T.IntegerType()),
        _f("MaximumDistance", T.IntegerType()),
        _f("Description", T.StringType()),
    ]),
    "WeatherCondition": T.StructType([
        _f("WeatherConditionId", T.LongType(), True),
        _f("Description", T.StringType()),
    ]),
}

# Dimension tables load before the fact.
DIMENSION_TABLES = ("Time", "Location", "Surrounding", "Temperature", "Visibility", "WeatherCondition")
WAREHOUSE_TABLES = ("Accident",) + DIMENSION_TABLES


def required_columns(table: str) -> list[str]:
    """Columns of a warehouse table that must never hold null."""
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields if not f.nullable]


def ddl(table: str) -> str:
    """Column list of a warehouse table as SQL DDL, REQUIRED columns NOT NULL."""
    parts = []
    for f in WAREHOUSE_SCHEMAS[table].fields:
        parts.append(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}")
    return ", ".join(parts)
