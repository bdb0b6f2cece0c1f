"""The warehouse as catalog tables: create, reset, append and read back.

A warehouse is a catalog database holding the seven tables of
``crashcube.schemas.WAREHOUSE_SCHEMAS`` stored as Parquet.  Loads only append,
so a rerun of one load duplicates its rows; a full rebuild drops the warehouse with
everything in it first.  Databases created here carry a mark, and only those are
ever dropped.  Files are deleted only with a warehouse that the same session
created; tables of an earlier session are external, so dropping them leaves their
files in place.

A Parquet table declared ``NOT NULL`` still accepts nulls, so ``append`` checks
the REQUIRED columns itself: the check is a ``raise_error`` fused into the write
stage, so it costs no extra pass over the data and a null fails the write before
the job commits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, ddl, required_columns

TABLE_FORMAT = "parquet"
# The cells of a street repeat under each of its Locations, one after the other. Differences between
# neighbouring values take a third of the space there.
TABLE_OPTIONS = {"parquet.writer.version": "PARQUET_2_0", "compression": "zstd"}
#: Database property that marks a warehouse of this library.
OWNED = "crashcube.warehouse"

# (application id, database) of the warehouses that this process has created.
_created: set[tuple[str, str]] = set()


def qualified(db: str, table: str) -> str:
    return f"`{db}`.`{table}`"


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create a warehouse database unless there is one of that name; another one with tables in it is refused."""
    if spark.catalog.databaseExists(db):
        if not is_owned(spark, db) and any(not t.isTemporary for t in spark.catalog.listTables(db)):
            raise ValueError(f"{db} is not a warehouse of this library; choose another name")
    else:
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE `{db}`{where} WITH DBPROPERTIES ('{OWNED}' = 'true')")
        _created.add((spark.sparkContext.applicationId, db))


def is_owned(spark: SparkSession, db: str) -> bool:
    """Whether a database was created by this library."""
    facts = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED `{db}`").collect()}
    return f"({OWNED},true)" in (facts.get("Properties") or "")


def drop_warehouse(spark: SparkSession, db: str) -> None:
    """Drop a warehouse with everything in it; one that is not this library's, and not empty, is refused.

    A warehouse that this session created goes with its files.  Of an older one all tables and views leave the
    catalog and their files stay; should it hold a managed table, whose files would go too, it is refused.
    """
    if not spark.catalog.databaseExists(db):
        return
    if (mine := (spark.sparkContext.applicationId, db)) in _created:
        spark.sql(f"DROP DATABASE `{db}` CASCADE")
        _created.discard(mine)
        return
    held = [t for t in spark.catalog.listTables(db) if not t.isTemporary]
    if held and not is_owned(spark, db):
        raise ValueError(f"{db} is not a warehouse of this library; choose another name")
    if managed := [t.name for t in held if t.tableType == "MANAGED"]:
        raise ValueError(f"{db} holds tables that are not part of a warehouse: {', '.join(sorted(managed))}")
    for t in held:
        spark.sql(f"DROP {'VIEW' if t.tableType == 'VIEW' else 'TABLE'} {qualified(db, t.name)}")
    spark.sql(f"ALTER DATABASE `{db}` SET DBPROPERTIES ('{OWNED}' = 'true')")


def database_location(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def create_tables(spark: SparkSession, db: str, tables=WAREHOUSE_TABLES) -> None:
    """Create the empty, typed warehouse tables that do not exist yet.

    Each table is external, stored in a new folder under the database location,
    so dropping it later removes the catalog entry and never deletes data.
    """
    base = database_location(spark, db)
    for table in tables:
        if spark.catalog.tableExists(f"{db}.{table}"):
            continue
        folder = f"{base}/{table}-{uuid.uuid4().hex[:12]}"
        options = ", ".join(f"'{k}' = '{v}'" for k, v in TABLE_OPTIONS.items())
        spark.sql(f"CREATE TABLE {qualified(db, table)} ({ddl(table)}) USING {TABLE_FORMAT} OPTIONS ({options}) LOCATION '{folder}'")


def renew_table(spark: SparkSession, db: str, table: str) -> None:
    """Start a warehouse table anew, empty and in a new folder; the files of the old one stay."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(db, table)}")
    create_tables(spark, db, [table])


def reset_warehouse(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Drop the warehouse with everything in it and create it anew, with seven empty tables."""
    drop_warehouse(spark, db)
    create_database(spark, db, location)
    create_tables(spark, db)


def with_required_check(df: DataFrame, table: str) -> DataFrame:
    """Pass rows through unchanged, failing the job on a null in a REQUIRED column."""
    required = set(required_columns(table))
    cols = []
    for name in df.columns:
        if name in required:
            message = F.lit(f"null in REQUIRED column {table}.{name}")
            cols.append(F.when(F.col(name).isNull(), F.raise_error(message)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to a warehouse table's declared shape."""
    schema = WAREHOUSE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append(df: DataFrame, db: str, table: str) -> None:
    """Append rows to a warehouse table, rejecting nulls in REQUIRED columns."""
    checked = with_required_check(conform(df, table), table)
    checked.write.mode("append").insertInto(qualified(db, table))


def replace(df: DataFrame, db: str, table: str) -> None:
    """Give a warehouse table new rows, which may derive from its old ones; the old files stay.

    The rows are written to a new folder first, then the table is pointed at it in one step.
    """
    spark = df.sparkSession
    folder = f"{database_location(spark, db)}/{table}-{uuid.uuid4().hex[:12]}"
    with_required_check(conform(df, table), table).write.format(TABLE_FORMAT).options(**TABLE_OPTIONS).save(folder)
    spark.sql(f"ALTER TABLE {qualified(db, table)} SET LOCATION '{folder}'")


def save_new(df: DataFrame, db: str, table: str) -> None:
    """Write rows to a new table beside the warehouse tables, external and in a new folder like those."""
    folder = f"{database_location(df.sparkSession, db)}/{table}-{uuid.uuid4().hex[:12]}"
    df.write.format(TABLE_FORMAT).options(**TABLE_OPTIONS).option("path", folder).saveAsTable(qualified(db, table))


def read_table(spark: SparkSession, db: str, table: str) -> DataFrame:
    """A stored table as it is now; the cached file listing is refreshed first, since appends
    made from another session (a stream's micro-batch) do not invalidate this session's cache."""
    spark.catalog.refreshTable(qualified(db, table))
    return spark.table(qualified(db, table))


def read_dimensions(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    """The six stored dimension tables, by name."""
    return {t: read_table(spark, db, t) for t in WAREHOUSE_TABLES if t != "Accident"}


def row_counts(spark: SparkSession, db: str) -> DataFrame:
    """One row per warehouse table with its row count, in one job."""
    parts = [read_table(spark, db, t).select(F.lit(t).alias("table_name")) for t in WAREHOUSE_TABLES]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counted = union.groupBy("table_name").agg(F.count("*").alias("row_count"))
    names = spark.createDataFrame([(t,) for t in WAREHOUSE_TABLES], "table_name string")
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
