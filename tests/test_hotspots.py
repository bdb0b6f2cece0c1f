"""Dense areas against comparing all pairs, and components of long chains."""

from __future__ import annotations

import math

import numpy as np
import pytest
from crashcube.operators.components import components
from crashcube.plans.hotspots import hotspots
from crashcube.sources import tables

SCHEMA = "id string, start_lat double, start_lng double, extra int"


def by_all_pairs(rows, least=10, reach=1.0):
    points = sorted({(i, la, lo) for i, la, lo in rows if i is not None and la is not None and lo is not None and abs(la) <= 90 and abs(lo) <= 180})
    ids, lat, lng = (np.array(x) for x in zip(*points))
    a, o = np.radians(lat), np.radians(lng)
    haversine = np.sin((a[:, None] - a) / 2) ** 2 + np.cos(a)[:, None] * np.cos(a) * np.sin((o[:, None] - o) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(haversine))) <= reach
    dense = np.array([len(set(ids[n])) >= least for n in near])
    left, found = set(np.flatnonzero(dense).tolist()), []
    while left:
        area, edge = set(), {left.pop()}
        while edge:
            area |= edge
            edge = {int(k) for e in edge for k in np.flatnonzero(near[e] & dense)} - area
        left -= area
        own = sorted(area)
        found.append((min(ids[own]), len(set(ids[own])), round(float(lat[own].mean()), 9), round(float(lng[own].mean()), 9)))
    return sorted(found)


def _found(df):
    return sorted((r["first_id"], r["accidents"], round(r["latitude"], 9), round(r["longitude"], 9)) for r in df.collect())


@pytest.mark.parametrize("centre", [(48.0, 11.0), (0.0, 179.999), (89.999, 30.0), (-33.9, -70.0)])
def test_areas_equal_all_pairs(spark, centre):
    random = np.random.default_rng(int(abs(centre[1])))
    rows = []
    for k in range(1500):  # groups of very different density, across the date line and at a pole too
        spread = random.choice([0.0005, 0.01, 0.05])
        lat, lng = centre[0] + random.normal() * spread, centre[1] + random.normal() * spread / max(0.05, math.cos(math.radians(centre[0])))
        lat, lng = min(90.0, lat), (lng + 180) % 360 - 180
        rows.append((f"A-{random.integers(0, 1200)}", float(lat), float(lng)))
    rows += [("x", None, 1.0), ("x", 91.0, 1.0), ("x", 1.0, float("nan")), (None, 1.0, 1.0), ("x", 1.0, 180.5)] + rows[:50]
    expected = by_all_pairs([r for r in rows if r[2] == r[2]])
    assert _found(hotspots(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA))) == expected and expected


def test_a_chain_of_places_is_one_area(spark):
    rows = [(f"A-{k:04d}-{n}", 40.0 + k * 0.008, -100.0, 0) for k in range(120) for n in range(5)]  # 0.89 km apart, 10 or 15 ids in reach
    found = _found(hotspots(spark.createDataFrame(rows, SCHEMA)))
    assert [(f[0], f[1]) for f in found] == [("A-0000-0", 600)]


def test_hotspots_of_given_reports_equal_all_pairs(spark, sf001, odd):
    for folder in (sf001, odd):
        reports = tables.accident_reports(spark, folder)
        rows = [tuple(r) for r in reports.select("id", "start_lat", "start_lng").distinct().collect()]
        expected = by_all_pairs([r for r in rows if None not in r and not any(isinstance(x, float) and math.isnan(x) for x in r)])
        assert _found(hotspots(reports)) == expected


def test_no_reports_have_no_hotspots(spark):
    assert hotspots(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1100)] + [(5000, 5000), (3000, 2999), (2999, 3000)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(201)} | {k: 1000 for k in range(1000, 1100)} | {3000: 2999, 2999: 2999}
