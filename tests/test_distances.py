"""Nearest chargers and charging stops against brute force. All positions are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from chargeready.operators import trips
from chargeready.operators.trips import trip_stops
from chargeready.session import reliable_checkpoint


def km(a, b):
    lat, lat2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def positions(rng, n):
    """Places all over the earth, near the poles and the date line, and crowded in a town."""
    some = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n)]
    edges = [(rng.choice([-90.0, 90.0, 89.9, -89.99]), rng.uniform(-180, 180)) for _ in range(n // 4)]
    edges += [(rng.uniform(-20, 20), rng.choice([-180.0, 180.0, 179.99, -179.98])) for _ in range(n // 4)]
    return some + edges + [(1 + rng.uniform(0, 0.01), 100 + rng.uniform(0, 0.01)) for _ in range(n)]


STATIONS = "workbook string, sheet_row int, city string, charger_category string, latitude double, longitude double"


def search(start, goal, reach, sites):
    """Breadth-first search over single positions."""
    now, left, stops = [start], list(sites), 0
    while now:
        if any(km(p, goal) <= reach for p in now):
            return stops
        new = [s for s in left if any(km(p, s) <= reach for p in now)]
        now, left, stops = new, [s for s in left if s not in new], stops + 1
    return None


TRIPS = "trip_id long, from_latitude double, from_longitude double, to_latitude double, to_longitude double, range_km int"


@pytest.mark.parametrize("sites_in_task", [1000, 0])
def test_stops_equal_a_plain_search(spark, sites_in_task):
    rng = random.Random(4)

    def place():
        return rng.uniform(-8, 8), (rng.uniform(172, 188) + 180) % 360 - 180

    sites = [place() for _ in range(60 if sites_in_task else 25)]
    trips = [(k, *place(), *place(), rng.choice([60, 200, 300, 450, 900])) for k in range(80 if sites_in_task else 12)]
    table = spark.createDataFrame(sites, "latitude double, longitude double")
    found = {r.trip_id: r for r in trip_stops(spark.createDataFrame(trips, TRIPS), table, sites_in_task).collect()}
    assert {k: r.stops for k, r in found.items()} == {t[0]: search(t[1:3], t[3:5], t[5], sites) for t in trips}
    assert all(found[t[0]].direct_km == pytest.approx(km(t[1:3], t[3:5])) for t in trips)
    assert len({r.stops for r in found.values()}) > 2


def test_few_sites_are_compared_for_a_plain_trip(monkeypatch):
    """Where chargers are dense, a trip is answered without a search over all of them."""
    rng = np.random.default_rng(3)
    sites = trips.points_on_sphere(rng.uniform(-8, 8, 50_000), rng.uniform(100, 116, 50_000))
    ends = trips.points_on_sphere(np.array([-5.0, 5.0]), np.array([101.0, 114.0]))
    grid = trips.by_cube(sites)
    assert trips._search_outwards(*ends, (2 * math.sin(300 / 6371 / 2)) ** 2, grid) == 6
    monkeypatch.setattr(trips, "_search_outwards", None)
    assert trips.fewest_stops(*ends, 300, grid) == 6


def test_stops_of_odd_trips(spark):
    rows = [(1, None, 1.0, 2.0, 2.0, 100), (2, 0.0, 0.0, 2.0, 2.0, 100), (3, 1.0, 1.0, 1.0, 1.0, 0), (4, 1.0, 1.0, 1.0, 1.0, None), (5, 1.0, 1.0, 1.0, 1.0, 10), (6, 1.0, 1.0, 5.0, 1.0, 50), (7, 1.0, 1.0, -1.0, -179.0, 30_000)]
    trips = spark.createDataFrame(rows, TRIPS)
    for sites in ([], [(1.0, 1.0)]):
        found = {r.trip_id: (r.direct_km is None, r.stops) for r in trip_stops(trips, spark.createDataFrame(sites, "latitude double, longitude double")).collect()}
        assert found == {1: (True, None), 2: (True, None), 3: (False, None), 4: (False, None), 5: (False, 0), 6: (False, None), 7: (False, 0)}
