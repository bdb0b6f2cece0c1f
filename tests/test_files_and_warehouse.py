"""Raw file readers, warehouse tables and their guarantees."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from crashcube.catalog import JOBS
from crashcube.plans import loads, staging, steps
from crashcube.plans.model import Warehouse
from crashcube.schemas import ACCIDENT_FILE_SCHEMA, GEO_FILE_SCHEMA, WAREHOUSE_TABLES
from crashcube.session import unique_name
from crashcube.sources import files, tables
from crashcube.sources import warehouse as io


def test_accident_files_round_trip(spark, sf001, scratch_dir):
    raw = tables.accident_reports(spark, sf001)
    files.write_accident_files(raw, scratch_dir)
    back = files.read_accident_files(spark, scratch_dir)
    assert back.columns == ACCIDENT_FILE_SCHEMA.fieldNames() + ["region"]
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    pacific = files.read_accident_files(spark, scratch_dir, ["Pacific"])
    assert pacific.count() == raw.where("region = 'Pacific'").count()


def test_csv_quirks_bind_by_position(spark, scratch_dir):
    # A hand-written regional file: other header names, a quoted comma, a leading-zero zipcode, a bad boolean.
    header = ",".join(f"h{i}" for i in range(34))
    fields = ["A-1", "src", "", "2", "2020-02-28T10:00:00Z", "2020-02-28T11:00:00Z", "", "", "", "", "1.5",
              '"Slow, then stopped"', "", "Main St", "R", "01001", "KAAA"] + ["maybe"] + ["false"] * 12 + [
        "Day", "Day", "Day", "Night"]
    with open(os.path.join(scratch_dir, "mainDataEastern.csv"), "w") as f:
        f.write(header + "\n" + ",".join(fields) + "\n")
    with open(os.path.join(scratch_dir, "geoDataEastern.csv"), "w") as f:
        f.write("a,b,c,d,e,f\n01001,Alpha ,North,MA,US,\n")
    row = files.read_accident_files(spark, scratch_dir, ["Eastern"]).first()
    assert row["description"] == "Slow, then stopped"
    assert row["zipcode"] == "01001" and row["amenity"] is None and row["bump"] is False
    assert row["region"] == "Eastern" and row["distance"] == 1.5
    geo = files.read_geo_files(spark, scratch_dir, ["Eastern"]).first()
    assert geo["city"] == "Alpha " and geo["timezone"] is None and geo["region"] == "Eastern"


def test_log_files_number_lines_across_splits(spark, scratch_dir):
    # Made-up log lines; small read splits force each file over several tasks.
    for month in (1, 2):
        with open(os.path.join(scratch_dir, f"weather_20200{month}.txt"), "w") as f:
            f.write("\n".join(f"line {month}-{i}" for i in range(1, 2001)) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = files.read_log_files(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(lines) == 4000
    for r in lines:
        month = 1 if r["file_name"].endswith("01.txt") else 2
        assert r["line"] == f"line {month}-{r['line_no']}"


@pytest.fixture()
def store(spark):
    return loads.Store.for_run(spark, "test").create()


def test_required_columns_reject_null(spark, store):
    bad = spark.createDataFrame([(None, "01001", "K", "C", "Co", "S", "US", "Main")],
                                "LocationId long, Zipcode string, AirportCode string, City string, County string, "
                                "State string, Country string, Street string")
    with pytest.raises(Exception, match="REQUIRED"):
        store.append(bad, "Location")
    assert store.read("Location").count() == 0


def test_appends_duplicate_and_rebuild_does_not(spark, sf001, store):
    wh = Warehouse.from_tables(spark, sf001)
    loads.load_surrounding(store, wh)
    loads.load_surrounding(store, wh)
    assert store.read("Surrounding").count() == 16
    first = {r["table_name"]: r["row_count"] for r in loads.rebuild(store, wh).collect()}
    second = {r["table_name"]: r["row_count"] for r in loads.rebuild(store, wh).collect()}
    assert first == second
    assert first["Surrounding"] == 8 and first["Temperature"] == 6 and first["Visibility"] == 6


def test_stored_fact_keys_resolve_once(spark, sf001, store):
    wh = Warehouse.from_tables(spark, sf001)
    loads.rebuild(store, wh)
    fact = store.read("Accident")
    assert fact.select("AccidentId").distinct().count() == fact.count()
    for table, key in (("Location", "LocationId"), ("Surrounding", "SurroundingId"), ("Time", "TimeId"),
                       ("Temperature", "TemperatureId"), ("Visibility", "VisibilityId"),
                       ("WeatherCondition", "WeatherConditionId")):
        dim = store.read(table)
        assert dim.select(key).distinct().count() == dim.count(), table
        assert fact.join(dim, key, "left_anti").count() == 0, table
    cells = fact.groupBy("TimeId", "LocationId", "SurroundingId", "Severity", "TemperatureId", "VisibilityId",
                         "WeatherConditionId").count()
    assert cells.where("count > 1").count() == 0


def test_location_keys_do_not_depend_on_partitioning(spark, sf001):
    wh = Warehouse.from_tables(spark, sf001)
    one = set(wh.location.repartition(1).collect())
    seven = set(wh.location.repartition(7).collect())
    assert one == seven


def test_required_column_check_reports_zero(spark, sf001):
    rows = JOBS["required_column_check"](spark, sf001).collect()
    assert len(rows) == 14 and all(r["nulls"] == 0 for r in rows)


def test_null_counts_catch_nulls(spark):
    bad = spark.createDataFrame([(None, True, True, True)], "SurroundingId long, Crossing boolean, Railway boolean, "
                                                            "Stop boolean")
    counts = {r["column_name"]: r["nulls"] for r in loads.null_counts({"Surrounding": bad}).collect()}
    assert counts == {"SurroundingId": 1, "Crossing": 0, "Railway": 0, "Stop": 0}


def test_a_warehouse_is_dropped_with_everything_in_it(spark, store):
    spark.range(3).write.saveAsTable(f"`{store.db}`.`notes`")
    io.reset_warehouse(spark, store.db, store.location)
    assert {t.name.lower() for t in spark.catalog.listTables(store.db) if not t.isTemporary} == {t.lower() for t in WAREHOUSE_TABLES}
    assert io.read_table(spark, store.db, "Accident").count() == 0 and io.is_owned(spark, store.db)


def test_an_older_warehouse_leaves_its_files(spark, store, monkeypatch):
    wh = spark.createDataFrame([(1, True, False, True)], "SurroundingId long, Crossing boolean, Railway boolean, Stop boolean")
    store.append(wh, "Surrounding")
    io.save_new(wh, store.db, "Notes")
    files_before = [f.removeprefix("file:") for t in ("Surrounding", "Notes") for f in store.read(t).inputFiles()]
    monkeypatch.setattr(io, "_created", set())  # as in a later session
    io.reset_warehouse(spark, store.db)
    assert {t.name.lower() for t in spark.catalog.listTables(store.db) if not t.isTemporary} == {t.lower() for t in WAREHOUSE_TABLES}
    assert store.read("Surrounding").count() == 0 and files_before and all(map(os.path.exists, files_before))
    spark.range(3).write.saveAsTable(f"`{store.db}`.`managed`")
    with pytest.raises(ValueError, match="managed"):
        io.reset_warehouse(spark, store.db)


def test_other_databases_are_refused(spark):
    db = unique_name("other")
    spark.sql(f"CREATE DATABASE {db}")
    io.reset_warehouse(spark, db)  # an empty one is taken over
    other = unique_name("other")
    spark.sql(f"CREATE DATABASE {other}")
    spark.range(3).write.saveAsTable(f"{other}.notes")
    with pytest.raises(ValueError, match="not a warehouse"):
        io.reset_warehouse(spark, other)
    assert spark.table(f"{other}.notes").count() == 3


def test_every_value_survives_the_trip_through_files(spark, scratch_dir):
    # Made-up texts that a careless CSV form would change.
    texts = [None, "", " ", " both ends ", '"', '""', 'a"b', "a,b", "back\\slash\\", '\\"', "line\nbreak", "\r\n", "\r", "\n", "tab\t", "00123", "null", "\\N", "#x", "'", "é\u0301\u2028", ";|"]
    names = [f.name for f in ACCIDENT_FILE_SCHEMA.fields if f.dataType.simpleString() == "string"]
    rows = []
    for k, text in enumerate(texts):
        row = {f.name: None for f in ACCIDENT_FILE_SCHEMA.fields} | {n: texts[(k + i) % len(texts)] for i, n in enumerate(names)}
        row |= {"id": f"A-{k}", "start_time": dt.datetime(2020, 2, 29, 23, 59, 59, k), "distance": 0.1 + k / 3, "stop": k % 2 == 0, "severity": k,
                "region": ["North East", "Süd+West", "100%", "a_b.c", ""][k % 5]}
        rows.append(tuple(row.values()))
    accidents = spark.createDataFrame(rows, T.StructType([*ACCIDENT_FILE_SCHEMA.fields, T.StructField("region", T.StringType())]))
    geography = spark.createDataFrame([(t, *[texts[(k + i) % len(texts)] for i in range(5)], "North East") for k, t in enumerate(texts)],
                                      ", ".join(f"{n} string" for n in (*GEO_FILE_SCHEMA.fieldNames(), "region")))
    files.write_accident_files(accidents, scratch_dir)
    files.write_geo_files(geography, scratch_dir)
    assert sorted(map(str, files.read_accident_files(spark, scratch_dir).collect())) == sorted(map(str, accidents.collect()))
    assert sorted(map(str, files.read_geo_files(spark, scratch_dir).collect())) == sorted(map(str, geography.collect()))


def test_any_main_file_is_read(spark, scratch_dir):
    header, row = ",".join(["h"] * 34), ",".join(["A-1"] + [""] * 33)
    for name in ("mainNorth.csv", "mainDataWest.csv", "other.csv"):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(f"{header}\n{row}\n")
    assert sorted(r["region"] for r in files.read_accident_files(spark, scratch_dir).collect()) == ["North", "West"]


def test_raw_files_build_the_same_warehouse(spark, sf001, scratch_dir):
    import pyarrow.parquet as pq

    from crashcube.plans.fact import FACT_KEYS
    from compare import diff, spark_rows

    raw = tables.accident_reports(spark, sf001)
    files.write_accident_files(raw, scratch_dir)
    files.write_geo_files(tables.zip_places(spark, sf001), scratch_dir)
    log = pq.read_table(f"{sf001}/weather_log.parquet").to_pandas().sort_values(["file_name", "line_no"])
    for name, part in log.groupby("file_name"):
        assert list(part["line_no"]) == list(range(1, len(part) + 1))
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="\n") as f:
            f.write("\n".join(part["line"]) + "\n")
    from_files = Warehouse.from_files(spark, scratch_dir)
    from_tables = Warehouse.from_tables(spark, sf001)
    got = spark_rows(files.read_log_files(spark, scratch_dir))
    want = spark_rows(tables.weather_log(spark, sf001))
    assert not diff(got, want), diff(got, want)
    cells = [*FACT_KEYS, "Distance"]
    got = spark_rows(from_files.fact.select(*cells))
    want = spark_rows(from_tables.fact.select(*cells))
    assert not diff(got, want), diff(got, want)


def test_accident_files_are_parsed_once(spark, odd, scratch_dir, monkeypatch):
    files.write_accident_files(tables.accident_reports(spark, odd), scratch_dir)
    files.write_geo_files(tables.zip_places(spark, odd), scratch_dir)
    files.write_log_files(tables.weather_log(spark, odd), scratch_dir)
    read = {}

    def append(df, db, table):
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
        read[table] = [leaves.apply(k).toString() for k in range(leaves.size())]
        appended(df, db, table)

    appended = io.append
    monkeypatch.setattr(io, "append", append)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    loads.build_warehouse(spark, scratch_dir, unique_name("once"), raw_files=True)
    for table in ("Time", "Location", "Accident"):
        assert any("InMemoryRelation" in leaf for leaf in read[table]), table
        assert not any("start_time" in leaf and "InMemoryRelation" not in leaf for leaf in read[table]), table
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_read_geography_named_regions(spark, sf001):
    from crashcube.plans import steps

    all_rows = tables.zip_places(spark, sf001)
    picked = steps.read_geography(spark, sf001, ["Pacific", "Mountain"])
    assert picked.count() == all_rows.where("region IN ('Pacific', 'Mountain')").count()
    assert steps.read_geography(spark, sf001, []).count() == 0


def test_command_line_build(spark, sf001, capsys):
    from crashcube.__main__ import main
    from crashcube.session import unique_name

    db = unique_name("cli")
    main(["build", sf001, "--db", db])
    printed = capsys.readouterr().out
    assert "Accident" in printed and "WeatherCondition" in printed
    assert io.read_table(spark, db, "Surrounding").count() == 8


def test_rejected_log_lines_are_read_back_from_their_table(spark, sf001):
    stored = steps.weather_line_quarantine(spark, sf001)
    read = stored.inputFiles()
    assert read and all("/WeatherLineQuarantine-" in f for f in read)
    rejected = staging.quarantine(tables.weather_log(spark, sf001))
    assert stored.columns == rejected.columns and stored.count() > 0
    assert stored.exceptAll(rejected).count() == rejected.exceptAll(stored).count() == 0
