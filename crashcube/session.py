"""Session settings the warehouse relies on, and the shared folder for state.

All times are UTC instants and every calendar date is a UTC date, so the session
time zone is pinned to UTC.  Adaptive query execution stays on: it coalesces
small shuffle partitions, turns joins with small runtime sides into broadcasts
and splits skewed join partitions (one airport carries a large share of rows).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the warehouse needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "crashcube", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job-owned tables.

    This is the folder named by ``spark.checkpoint.dir``.  Where the session names
    none, a local run gets a new temporary folder.  A cluster uses its warehouse
    folder if that is in a shared store, and is refused if it is on local disk,
    where executors would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        current = _default_dir(sc.master, spark.conf.get("spark.sql.warehouse.dir"))
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def _default_dir(master: str, warehouse: str) -> str:
    if master.startswith("local") and not master.startswith("local-cluster"):
        return tempfile.mkdtemp(prefix="crashcube-checkpoints-")
    if "://" not in warehouse or warehouse.startswith("file:"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{warehouse.rstrip('/')}/_checkpoints"


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once into a new shared folder and read from there.

    Spark then knows their size before it plans a join, so a large other side isn't shuffled to meet a few rows.
    """
    folder = run_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, an action's shuffle files leave the disk as soon as it ends.

    Otherwise they stay until the driver next collects garbage, and a job of many steps holds those of all.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, for databases and tables owned by one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
