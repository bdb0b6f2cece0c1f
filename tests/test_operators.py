"""Operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashcube.functions.calendar import days_between
from crashcube.functions.keys import natural_key
from crashcube.operators.bands import band_join, band_table
from crashcube.operators.days import date_bounds, date_spine, expand_days
from crashcube.operators.members import flag_combinations, flags_to_id
from crashcube.operators.nearest import nearest_join, one_per_instant
from crashcube.plans.fact import exact_sum
from crashcube.plans.weather import nearest_weather
from crashcube.schemas import TEMPERATURE_BANDS, VISIBILITY_BANDS
from crashcube.session import _default_dir

T0 = dt.datetime(2020, 2, 28, 10, 0, 0)


def _ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_duplicate_instants_keep_least_reading_and_nearest_wins(spark):
    obs = spark.createDataFrame(
        [("KAAA", _ts(0), 30.0, 1.0, "Fog"), ("KAAA", _ts(0), 20.0, None, "Rain"), ("KAAA", _ts(120), 5.0, 2.0, "Snow"),
         ("KAAA", _ts(0), None, 0.5, "Clear")],
        "airport_code string, observed_at timestamp, temperature double, visibility double, condition string")
    acc = spark.createDataFrame(
        [("A-1", "KAAA", _ts(5)), ("A-2", "KAAA", _ts(180)), ("A-3", None, _ts(5)), ("A-4", "KAAA", None),
         ("A-5", "KZZZ", _ts(5)), ("A-1", "KAAA", _ts(5))],
        "id string, airport_code string, start_time timestamp")
    rows = {(r["id"], r["temperature"]) for r in nearest_weather(acc, obs).collect()}
    assert nearest_weather(acc, obs).count() == 6
    assert rows == {("A-1", 20.0), ("A-2", 5.0), ("A-3", None), ("A-4", None), ("A-5", None)}


def test_tie_goes_to_the_earlier_observation_and_fractions_are_dropped(spark):
    obs = spark.createDataFrame([("K", _ts(0), 1.0), ("K", _ts(120), 2.0)],
                                "airport_code string, observed_at timestamp, temperature double")
    acc = spark.createDataFrame(
        [("tie", "K", _ts(60)), ("later", "K", _ts(60) + dt.timedelta(seconds=1)),
         ("fraction", "K", _ts(60) + dt.timedelta(microseconds=900_000))],
        "id string, airport_code string, start_time timestamp")
    obs = one_per_instant(obs, ["airport_code"], "observed_at", ["temperature"])
    out = nearest_join(acc, obs, ["airport_code"], F.unix_seconds("start_time"), F.unix_seconds("observed_at"),
                       ["temperature"], name="m")
    got = {r["id"]: r["m"]["temperature"] for r in out.collect()}
    assert got == {"tie": 1.0, "later": 2.0, "fraction": 1.0}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    obs=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 400)), max_size=12, unique=True),
    acc=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.one_of(st.none(), st.integers(-50, 450))),
                 min_size=1, max_size=14),
    width=st.sampled_from([7, 50, 1000]),
)
def test_nearest_join_equals_brute_force(spark, obs, acc, width):
    right = spark.createDataFrame([(k, p, float(p)) for k, p in obs] or [("A", 0, 0.0)][:0],
                                  "k string, pos long, v double")
    left = spark.createDataFrame([(i, k, p) for i, (k, p) in enumerate(acc)], "i long, k string, pos long")
    out = nearest_join(left, right, ["k"], F.col("pos"), F.col("pos"), ["v"], name="m", bucket_width=width)
    got = {r["i"]: (r["m"]["pos"] if r["m"] else None) for r in out.collect()}
    want = {}
    for i, (k, p) in enumerate(acc):
        cands = sorted(q for kk, q in obs if kk == k)
        want[i] = min(cands, key=lambda q: (abs(q - p), q)) if cands and p is not None else None
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.floats(-200, 200, allow_nan=False)), min_size=1, max_size=12))
def test_band_join_fallback_equals_broadcast(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, t double")
    bands = band_table(spark, TEMPERATURE_BANDS, "TemperatureId", "MinimumTemperature", "MaximumTemperature")
    fast = band_join(df, bands, "t", "TemperatureId", "MinimumTemperature", "MaximumTemperature", 5)
    slow = band_join(df, bands, "t", "TemperatureId", "MinimumTemperature", "MaximumTemperature", 5, few=False)
    assert sorted(fast.collect()) == sorted(slow.collect())


@pytest.mark.parametrize("few", [True, False])
def test_overlapping_bands_are_refused(spark, few):
    df = spark.createDataFrame([(1, 5.0)], "i long, t double")
    bands = spark.createDataFrame([(0, 0, 10), (1, 4, 20)], "id long, lo int, hi int")
    with pytest.raises(Exception, match="bands overlap"):
        band_join(df, bands, "t", "id", "lo", "hi", 5, few=few).collect()


def test_sums_keep_values_that_are_not_finite(spark):
    rows = [("a", 1.0), ("a", float("nan")), ("b", 0.1), ("b", 0.2), ("c", float("inf")), ("c", 1.0), ("d", None)]
    sums = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_sum("v").alias("s"))
    found = {r["k"]: r["s"] for r in sums.collect()}
    assert found["a"] != found["a"] and (found["b"], found["c"], found["d"]) == (0.3, float("inf"), None)


def test_shared_folder_of_a_cluster():
    assert _default_dir("yarn", "hdfs://store/warehouse") == "hdfs://store/warehouse/_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        _default_dir("spark://host:7077", "file:/home/user/warehouse")


def test_band_edges(spark):
    temps = [-128.1, -128.0, 13.9, 14.0, 32.0, 59.0, 75.0, 126.9, 127.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(temps)], "i long, t double")
    bands = band_table(spark, TEMPERATURE_BANDS, "TemperatureId", "MinimumTemperature", "MaximumTemperature")
    out = band_join(df, bands, "t", "TemperatureId", "MinimumTemperature", "MaximumTemperature", 5)
    assert [r["TemperatureId"] for r in out.orderBy("i").collect()] == [5, 0, 0, 1, 2, 3, 4, 4, 5, 5]
    vis = [0.0, 1.9, 2.0, 4.0, 6.0, 8.0, 127.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vis)], "i long, v double")
    bands = band_table(spark, VISIBILITY_BANDS, "VisibilityId", "MinimumDistance", "MaximumDistance")
    out = band_join(df, bands, "v", "VisibilityId", "MinimumDistance", "MaximumDistance", 5)
    assert [r["VisibilityId"] for r in out.orderBy("i").collect()] == [0, 0, 1, 2, 3, 4, 5, 5]


def test_day_expansion_edges(spark):
    rows = [("midnight", dt.datetime(2020, 2, 28, 9), dt.datetime(2020, 3, 1, 0)),
            ("reversed", dt.datetime(2020, 2, 29, 10), dt.datetime(2020, 2, 28, 10)),
            ("same day reversed", dt.datetime(2020, 2, 28, 10), dt.datetime(2020, 2, 28, 9)),
            ("null end", dt.datetime(2020, 2, 28, 10), None),
            ("late night", dt.datetime(2020, 2, 28, 23, 30), dt.datetime(2020, 2, 28, 23, 45))]
    df = spark.createDataFrame(rows, "id string, s timestamp, e timestamp")
    days = expand_days(df, "s", "e")
    got = sorted((r["id"], r["day"].isoformat()) for r in days.collect())
    assert got == [("late night", "2020-02-28"), ("midnight", "2020-02-28"), ("midnight", "2020-02-29"),
                   ("midnight", "2020-03-01"), ("same day reversed", "2020-02-28")]
    spine = date_spine(date_bounds(df, "s", "e"))
    assert spine.count() == 3
    empty = spark.createDataFrame([], "s timestamp, e timestamp")
    assert date_spine(date_bounds(empty, "s", "e")).count() == 0
    assert df.select(F.size(days_between(F.lit(None).cast("date"), F.current_date()))).first()[0] == 0


def test_flag_combinations_and_ids(spark):
    combos = flag_combinations(spark, ["c", "r", "s"]).collect()
    assert len(combos) == 8
    for row in combos:
        assert row["id"] == 4 * (not row["c"]) + 2 * (not row["r"]) + (not row["s"])
    df = spark.createDataFrame([(True, True, True), (False, False, False), (None, True, True)], "c boolean, r boolean, s boolean")
    assert [r[0] for r in df.select(flags_to_id(["c", "r", "s"])).collect()] == [0, 7, None]


def test_natural_key_separates_null_positions_and_is_stable(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), (None, None)], "x string, y string")
    keys = [r[0] for r in df.select(natural_key("x", "y")).collect()]
    assert len(set(keys)) == 4
    one = {tuple(r) for r in df.repartition(1).select("x", "y", natural_key("x", "y")).collect()}
    seven = {tuple(r) for r in df.repartition(7).select("x", "y", natural_key("x", "y")).collect()}
    assert one == seven


def test_hot_airport_with_copies_and_empty_days(spark):
    import random

    rng = random.Random(11)
    day = 86400
    # One airport holds most rows: a burst of copies at one second, the rest spread over ten days.
    acc = [(i, "HOT", 3 * day + 5) for i in range(1000)]
    acc += [(1000 + i, "HOT", rng.randrange(0, 10 * day)) for i in range(1500)]
    acc += [(3000 + i, "COLD", rng.randrange(0, 10 * day)) for i in range(50)]
    # Observations skip whole days (2, 3, 4 and 7 have none at HOT).
    obs = sorted({("HOT", d * day + rng.randrange(0, day)) for d in (0, 1, 5, 6, 8, 9) for _ in range(4)})
    obs += [("COLD", 9 * day + 10)]
    left = spark.createDataFrame(acc, "i long, k string, pos long")
    right = spark.createDataFrame([(k, p, float(p)) for k, p in obs], "k string, pos long, v double")
    out = nearest_join(left, right, ["k"], F.col("pos"), F.col("pos"), ["v"], name="m", bucket_width=day)
    got = {r["i"]: r["m"]["pos"] for r in out.collect()}
    assert len(got) == len(acc)
    by_key = {}
    for k, p in obs:
        by_key.setdefault(k, []).append(p)
    for i, k, p in acc:
        want = min(by_key[k], key=lambda q: (abs(q - p), q))
        assert got[i] == want, (i, k, p)
