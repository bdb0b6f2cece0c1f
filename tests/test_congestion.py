"""Accidents near earlier ones, the most at once in a county, and factors of severity, against brute force."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from compare import diff, duck_rows, duckdb_over, spark_rows
from crashcube.operators.followers import latest_followed
from crashcube.operators.overlap import most_at_once
from crashcube.plans import congestion
from crashcube.plans.factors import baskets, factor_lifts
from crashcube.plans.reference_sql import COUNTY_PEAKS_SQL, SECONDARY_ACCIDENTS_SQL
from crashcube.plans.steps import accident_weather_bands
from crashcube.sources import tables
from shuffles import shuffled_rows

EVENTS = "id string, s timestamp, e timestamp, lat double, lng double, extra int"
START = datetime(2020, 1, 1)


@pytest.mark.parametrize("job, sql", [(congestion.secondary_accidents, SECONDARY_ACCIDENTS_SQL),
                                      (congestion.peak_simultaneous_accidents, COUNTY_PEAKS_SQL)])
def test_dirty_tables(spark, odd, job, sql):
    got, want = spark_rows(job(spark, odd)), duck_rows(duckdb_over(odd), sql)
    assert want and not diff(got, want), diff(got, want)


def _km(a, b):
    (p, q), (r, s) = np.radians(a), np.radians(b)
    return 2 * 6371 * np.arcsin(min(1, np.sqrt(np.sin((p - r) / 2) ** 2 + np.cos(p) * np.cos(r) * np.sin((q - s) / 2) ** 2)))


@pytest.mark.parametrize("centre", [(48.0, 11.0), (10.0, 179.99), (89.98, 30.0)])
def test_latest_followed_equals_all_pairs(spark, centre):
    random = np.random.default_rng(5)
    rows = []
    for _ in range(500):  # many ties in time and place, some lasting years, across the date line and at a pole
        begin = START + timedelta(hours=int(random.integers(0, 300)))
        lasts = timedelta(hours=float(random.choice([-1, 0, 1, 3, 30, 700, 40_000], p=[.05, .05, .4, .3, .1, .05, .05])))
        lng = centre[1] + random.integers(-8, 8) * 0.01 / max(0.01, np.cos(np.radians(centre[0])))
        rows.append((f"A-{random.integers(0, 300)}", begin, begin + lasts, min(90.0, centre[0] + float(random.integers(-8, 8)) * 0.01), float((lng + 180) % 360 - 180), 1))
    rows += rows[:40]
    want = []
    for q in rows:
        near = [(-p[1].timestamp(), p[0], _km(p[3:5], q[3:5])) for p in rows if p[0] != q[0] and p[1] < q[1] <= p[2]]
        near = [n for n in near if n[2] <= 3]
        if near:
            want.append((q[0], q[1], min(near)[1], -min(near)[0], round(min(near)[2], 5)))
    odd_rows = [("x", None, START, 1.0, 1.0, 1), ("x", START, None, *centre, 1), ("x", START, START, 91.0, 1.0, 1), ("x", START, START, None, 1.0, 1), ("x", START, START, 1.0, float("nan"), 1)]
    got = latest_followed(spark.createDataFrame(rows + odd_rows, EVENTS), "id", "s", "e", "lat", "lng", 3.0).collect()
    assert sorted((r[0], r[1], r[2], r[3].timestamp(), round(r[4], 5)) for r in got) == sorted(want) and want


def _along_a_road(count):
    """Made-up accidents spread over 200 km and 40 days."""
    random = np.random.default_rng(3)
    return [(f"A-{k}", begin := START + timedelta(hours=float(random.uniform(0, 960))), begin + timedelta(hours=float(random.choice([5, 60, 64, 70]))),
             float(random.uniform(47, 48.8)), 11.0, 1) for k in range(count)]


def test_no_border_hides_an_earlier_accident(spark):
    rows = _along_a_road(1500)
    when = np.array([[r[1].timestamp(), r[2].timestamp()] for r in rows])
    lat = np.radians([r[3] for r in rows])
    follows = (when[:, :1] > when[:, 0]) & (when[:, :1] <= when[:, 1]) & (np.abs(lat[:, None] - lat) * 6371 <= 3)
    latest = np.where(follows, when[:, 0], 0).argmax(axis=1)
    want = {(rows[q][0], rows[p][0]) for q, p in enumerate(latest) if follows[q, p]}
    got = latest_followed(spark.createDataFrame(rows, EVENTS), "id", "s", "e", "lat", "lng", 3.0).collect()
    assert {(r["id"], r["earlier_id"]) for r in got} == want and len(want) == len(got) > 100


def test_copies_of_a_follower_stay_whatever_their_ends(spark):
    later = START + timedelta(hours=1)
    ends = [None, START, later, later, later + timedelta(hours=2), later + timedelta(hours=2), later + timedelta(days=900)]
    rows = [("p", START, later, 1.0, 1.0, 1)] * 2 + [("q", later, end, 1.0, 1.0, 1) for end in ends]
    got = latest_followed(spark.createDataFrame(rows, EVENTS), "id", "s", "e", "lat", "lng", 3.0).collect()
    assert [(r["id"], r["earlier_id"]) for r in got] == [("q", "p")] * len(ends)


def test_accidents_are_shuffled_a_few_times_at_most(spark):
    events = spark.createDataFrame(_along_a_road(3000), EVENTS)
    assert sum(shuffled_rows(latest_followed(events, "id", "s", "e", "lat", "lng", 3.0))) < 8 * 3000


def test_most_at_once(spark):
    at = lambda minutes: START + timedelta(minutes=minutes)
    rows = [("k", "a", at(0), at(60)), ("k", "a", at(30), at(90)), ("k", "b", at(90), at(100)), ("k", "b", at(90), at(100)),
            ("k", "c", at(400), at(3_000_000)), ("k", "d", at(2_000_000), at(2_000_001)), ("k", "e", at(5), at(4)),
            (None, "a", at(7), at(7)), ("k", "f", None, at(4))]
    df = spark.createDataFrame(rows, "county string, id string, s timestamp, e timestamp")
    got = {r["county"]: tuple(r)[1:] for r in most_at_once(df, ["county"], "id", "s", "e").collect()}
    assert got == {"k": (2, at(90), 4), None: (1, at(7), 1)}
    assert most_at_once(df.limit(0), ["county"], "id", "s", "e").count() == 0


def test_factor_lifts_equal_counting_every_set(spark, odd):
    carried = baskets(tables.accident_reports(spark, odd), accident_weather_bands(spark, odd))
    rows = [r["items"] for r in carried.collect()]
    one_in, counts = 20, {}
    for items in rows:
        factors = sorted(i for i in items if not i.startswith("severity="))
        for severity in [None, *(int(i[9:]) for i in items if i.startswith("severity="))]:
            for size in range(len(factors) + 1):
                for chosen in combinations(factors, size):
                    counts[chosen, severity] = counts.get((chosen, severity), 0) + 1
    want = {(" & ".join(f), s): (n, round(n / counts[f, None], 9), round(n / counts[f, None] / (counts[(), s] / len(rows)), 9))
            for (f, s), n in counts.items() if f and s is not None and n * one_in >= len(rows)}
    got = {(r[0], r[1]): (r[2], round(r[3], 9), round(r[4], 9)) for r in factor_lifts(carried, one_in).collect()}
    assert got == want and want
    assert factor_lifts(carried.limit(0)).count() == 0
