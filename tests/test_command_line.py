"""Single loads into a named warehouse, and reports from it, from the command line."""

from __future__ import annotations

import pytest

from crashcube.__main__ import main
from crashcube.catalog import JOBS
from crashcube.plans.loads import SINGLE_LOADS, Store, append_fact
from crashcube.session import unique_name


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    db = unique_name("named")
    for job in SINGLE_LOADS:
        main([job, f"{data_dir}/sf0.001", "--db", db])
    return db


def test_single_loads_equal_a_rebuild(spark, data_dir, loaded, capsys):
    counts = {r["table_name"]: r["row_count"] for r in Store(spark, loaded).row_counts().collect()}
    assert counts == {r["table_name"]: r["row_count"] for r in JOBS["rebuild_warehouse"](spark, f"{data_dir}/sf0.001").collect()}


def test_wrong_uses_are_explained(data_dir, capsys):
    for arguments in (["build", data_dir], ["accidents_by_state"], ["parse_weather_log", data_dir, "--db", "x"]):
        with pytest.raises(SystemExit):
            main(arguments)
    assert "input folder is needed" in capsys.readouterr().err


def test_appended_facts_keep_unique_keys(spark, loaded):
    store = Store(spark, loaded)
    fact = store.read("Accident").repartition(5)
    before = fact.count()
    for _ in range(2):
        append_fact(store, fact.limit(before).repartition(3))
    after = store.read("Accident")
    assert after.count() > before and after.select("AccidentId").distinct().count() == after.count()
