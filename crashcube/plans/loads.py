"""Loading the warehouse tables: the six dimension loads, the fact load and the full rebuild.

A ``Store`` is one warehouse: a catalog database (optionally at a given
location) holding the seven tables.  Loads append.  The fact load reads the
five dimensions it needs back from the store, so its keys are exactly the
stored ones.  Hash keys are checked for uniqueness on the stored table (a scan
of one Parquet column) so the dimension is computed once; REQUIRED columns are
checked in the write itself.

``rebuild`` is the full reload: reset the seven tables, load the six
dimensions, then the fact.  Since it starts from the reset, it is also the way
to recover from a rebuild that stopped part way: rerunning a single append
would duplicate rows, while ``rebuild`` leaves exactly one clean load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.functions.keys import assert_unique
from crashcube.plans import dimensions as D
from crashcube.plans.fact import fact_accident
from crashcube.plans.model import Warehouse
from crashcube.schemas import TEMPERATURE_BANDS, VISIBILITY_BANDS, WAREHOUSE_TABLES, required_columns
from crashcube.session import run_dir, shared_dir, unique_name
from crashcube.sources import warehouse as io


@dataclass
class Store:
    spark: SparkSession
    db: str
    location: str | None = None

    @classmethod
    def for_run(cls, spark: SparkSession, purpose: str = "warehouse") -> "Store":
        """A new warehouse owned by this run, in the session's shared folder."""
        name = unique_name(purpose)
        return cls(spark, name, run_dir(spark, name))

    def create(self) -> "Store":
        io.create_database(self.spark, self.db, self.location)
        io.create_tables(self.spark, self.db)
        return self

    def reset(self) -> "Store":
        io.reset_warehouse(self.spark, self.db, self.location)
        return self

    def append(self, df: DataFrame, table: str) -> None:
        io.append(df, self.db, table)

    def read(self, table: str) -> DataFrame:
        return io.read_table(self.spark, self.db, table)

    def dimensions(self) -> dict[str, DataFrame]:
        return io.read_dimensions(self.spark, self.db)

    def row_counts(self) -> DataFrame:
        return io.row_counts(self.spark, self.db)


def load_time(store: Store, wh: Warehouse) -> None:
    store.append(wh.time, "Time")


def load_location(store: Store, wh: Warehouse) -> None:
    store.append(wh.location, "Location")
    assert_unique(store.read("Location"), "LocationId", "Location")


def load_surrounding(store: Store, wh: Warehouse) -> None:
    store.append(wh.surrounding, "Surrounding")


def load_temperature(store: Store, wh: Warehouse) -> None:
    store.append(wh.temperature, "Temperature")


def load_visibility(store: Store, wh: Warehouse) -> None:
    store.append(wh.visibility, "Visibility")


def load_weather_condition(store: Store, wh: Warehouse) -> None:
    store.append(wh.weather_condition, "WeatherCondition")
    assert_unique(store.read("WeatherCondition"), "WeatherConditionId", "WeatherCondition")


DIMENSION_LOADS = (load_time, load_location, load_surrounding, load_temperature, load_visibility,
                   load_weather_condition)


def check_dimension_keys(store: Store) -> None:
    """Fail if a stored dimension repeats a key, which would count accidents more than once."""
    for table in WAREHOUSE_TABLES:
        if table != "Accident":
            assert_unique(store.read(table), f"{table}Id", table)


def append_fact(store: Store, fact: DataFrame) -> None:
    """Append fact cells, numbering them after the stored ones so that AccidentId stays unique."""
    last = store.read("Accident").agg(F.max("AccidentId")).first()[0]
    offset = 0 if last is None else last + 1
    store.append(fact.withColumn("AccidentId", F.col("AccidentId") + offset), "Accident")


def load_fact(store: Store, wh: Warehouse) -> None:
    """Build the fact against the stored dimensions, once their keys are checked, and append it."""
    check_dimension_keys(store)
    append_fact(store, fact_accident(wh.accidents, wh.observations, store.dimensions(), stored_dims=True))


def rebuild(store: Store, wh: Warehouse, share_scans: bool = False) -> DataFrame:
    """Full reload: reset, the six dimensions, then the fact; returns the row counts.

    With ``share_scans`` the staged accidents -- read by the Time, Location and
    fact loads -- are kept on the executors' disks for the rebuild and released
    after it; a lost block is recomputed from the input.  That pays for inputs
    which are costly to read again, such as CSV files.  It is off by default: of
    Parquet tables each load reads only its own columns, so repeated scans are cheap.
    """
    store.reset()
    if share_scans:
        wh.accidents.persist(StorageLevel.DISK_ONLY)
    try:
        for load in DIMENSION_LOADS:
            load(store, wh)
        load_fact(store, wh)
    finally:
        if share_scans:
            wh.accidents.unpersist()
    return store.row_counts()


def build_warehouse(spark: SparkSession, base_dir: str, db: str, location: str | None = None,
                    raw_files: bool = False) -> DataFrame:
    """Full reload of warehouse ``db`` from the inputs in ``base_dir``; returns the row counts.

    ``raw_files`` reads the regional CSV files and text logs instead of the
    Parquet input tables; the accident files are parsed once for all loads.
    """
    wh = (Warehouse.from_files if raw_files else Warehouse.from_tables)(spark, base_dir)
    return rebuild(Store(spark, db, location), wh, share_scans=raw_files)


#: Each table's load by the name of its job.
SINGLE_LOADS = {
    "load_time_dimension": load_time, "load_location_dimension": load_location,
    "load_surrounding_dimension": load_surrounding, "load_temperature_dimension": load_temperature,
    "load_visibility_dimension": load_visibility, "load_weather_condition_dimension": load_weather_condition,
    "load_accident_fact": load_fact,
}


def load_into(spark: SparkSession, job: str, base_dir: str, db: str, raw_files: bool = False) -> DataFrame:
    """Run one load into warehouse ``db``, which is created if it does not exist; returns the row counts.

    Loads append, and the fact needs the dimensions loaded before it.
    """
    store = Store(spark, db).create()
    SINGLE_LOADS[job](store, (Warehouse.from_files if raw_files else Warehouse.from_tables)(spark, base_dir))
    return store.row_counts()


# Queries over the inputs in ``base_dir``; each writes a warehouse owned by the run.

def _loaded(spark: SparkSession, base_dir: str, *loads) -> tuple[Store, Warehouse]:
    store = Store.for_run(spark).create()
    wh = Warehouse.from_tables(spark, base_dir)
    for load in loads:
        load(store, wh)
    return store, wh


def load_time_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    store, _ = _loaded(spark, base_dir, load_time)
    return store.read("Time")


def load_location_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    store, _ = _loaded(spark, base_dir, load_location)
    return store.read("Location")


def load_surrounding_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight Surrounding members with the number of accident rows carrying each."""
    store, wh = _loaded(spark, base_dir, load_surrounding)
    return D.with_counts(store.read("Surrounding"), D.surrounding_counts(wh.accidents), "SurroundingId",
                         "accident_rows")


def load_temperature_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six temperature bands with the number of observations in each."""
    store, wh = _loaded(spark, base_dir, load_temperature)
    counts = D.band_counts(wh.observations, "temperature", TEMPERATURE_BANDS, "TemperatureId")
    return D.with_counts(store.read("Temperature"), counts, "TemperatureId", "observation_rows")


def load_visibility_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six visibility bands with the number of observations in each."""
    store, wh = _loaded(spark, base_dir, load_visibility)
    counts = D.band_counts(wh.observations, "visibility", VISIBILITY_BANDS, "VisibilityId")
    return D.with_counts(store.read("Visibility"), counts, "VisibilityId", "observation_rows")


def load_weather_condition_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    store, _ = _loaded(spark, base_dir, load_weather_condition)
    return store.read("WeatherCondition")


def load_accident_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact as stored, after loading the dimensions it reads back."""
    store, _ = _loaded(spark, base_dir, *DIMENSION_LOADS, load_fact)
    return store.read("Accident")


def rebuild_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full reload into a warehouse owned by the run; one row per table with its row count."""
    store = Store.for_run(spark)
    return rebuild(store, Warehouse.from_tables(spark, base_dir))


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per REQUIRED column of the given tables: how many rows hold null there."""
    parts = []
    for table in WAREHOUSE_TABLES:
        if table not in tables:
            continue
        cols = required_columns(table)
        if not cols:
            continue
        counts = tables[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(f"'{table}' AS table_name",
                                       f"stack({len(cols)}, {stack}) AS (column_name, nulls)"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "column_name", F.col("nulls").cast("bigint"))


def required_column_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per REQUIRED column of the seven tables as built from the inputs; fails on any null.

    The counts are checkpointed, so the check and the returned table come from
    one computation.
    """
    wh = Warehouse.from_tables(spark, base_dir)
    tables = dict(wh.dims)
    tables["Accident"] = wh.fact
    shared_dir(spark)
    counts = null_counts(tables).checkpoint()
    failed = counts.where(F.col("nulls") > 0).limit(1).collect()
    if failed:
        row = failed[0]
        raise ValueError(f"{row['nulls']} null(s) in REQUIRED column {row['table_name']}.{row['column_name']}")
    return counts
