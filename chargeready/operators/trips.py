"""Charging stops of long drives.

Most trips need no more stops than their length asks for, and get there by driving straight on. For the others a
search goes outwards from the start: first all chargers in reach, then those in reach of these, and so on, until the
destination is. The chargers' positions are far smaller than the tables they come from, so every task holds them and searches
its trips alone. Should they ever be too many for that, all trips take each step together, by distributed joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.operators.distances import EARTH_KM, great_circle_km, nearest_km, nearest_of, points_on_sphere, valid_position
from chargeready.session import reliable_checkpoint, ship_by_value

# Positions that a task may hold: 240 MB.
SITES_IN_TASK = 10_000_000
# Sites are searched in cubes of 50 km.
CUBES_PER_UNIT = 128
PAIRS_AT_ONCE = 1 << 22


def cubes(points: np.ndarray) -> np.ndarray:
    """The number of each point's cube."""
    at = np.floor((points + 1) * CUBES_PER_UNIT).astype(np.int64)
    return at[:, 0] << 40 | at[:, 1] << 20 | at[:, 2]


def by_cube(sites: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``sites`` in the order of their cubes, where each cube's sites begin (and the last ones end), and the corners of the box around them."""
    number = cubes(sites)
    order = np.argsort(number, kind="stable")
    sites, first = sites[order], np.flatnonzero(np.diff(number[order], prepend=-1))
    if not len(sites):
        return sites, np.zeros(1, np.int64), sites, sites
    return sites, np.append(first, len(sites)), np.minimum.reduceat(sites, first), np.maximum.reduceat(sites, first)


def _members(begin: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The numbers of all sites in the cubes ``part``."""
    size = begin[part + 1] - begin[part]
    return np.arange(size.sum()) + np.repeat(begin[part] - np.cumsum(size) + size, size)


def _from_box(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The squared distance of a point from each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(1)


def _straight_on(start: np.ndarray, goal: np.ndarray, reach: float, grid: tuple) -> int | None:
    """The stops of a car that always drives to the site in reach that is nearest to the goal; None if it gets stuck."""
    sites, begin, low, high = grid
    here, stops, left = start, 0, ((start - goal) ** 2).sum()
    to_goal = _from_box(goal, low, high)
    while left > reach:
        part = np.flatnonzero((_from_box(here, low, high) <= reach) & (to_goal < left))
        part, best = part[np.argsort(to_goal[part])], None
        for k in range(0, len(part), 8):
            if to_goal[part[k]] >= left:
                break
            own = sites[_members(begin, part[k : k + 8])]
            far = np.where(((own - here) ** 2).sum(1) <= reach, ((own - goal) ** 2).sum(1), np.inf)
            if far.min() < left:
                left, best = far.min(), own[far.argmin()]
        if best is None:
            return None
        here, stops = best, stops + 1
    return stops


def fewest_stops(start: np.ndarray, goal: np.ndarray, range_km: float, grid: tuple) -> int | None:
    """The fewest sites to stop at on the way, if no leg may be longer than ``range_km``; None if there is no way.

    All positions are points on a sphere of radius 1, and ``grid`` has the sites as given by :func:`by_cube`. Driving straight on mostly takes as few stops as the
    distance allows. Only if it doesn't, all ways with fewer stops are searched, among the sites that can lie on one.
    """
    # Straight through the sphere, legs have the same order as along its surface.
    leg = min(range_km / EARTH_KM, np.pi)
    reach = (2 * np.sin(leg / 2)) ** 2
    sites, begin, low, high = grid
    known = _straight_on(start, goal, reach, grid)
    direct = _along_surface(((start - goal) ** 2).sum())
    if known is not None:
        if known <= np.ceil(direct / leg - 1e-9) - 1:
            return known
        # A way with fewer stops has at most ``known`` legs.
        longest = known * leg + 1e-9
        part = np.flatnonzero(_along_surface(_from_box(start, low, high)) + _along_surface(_from_box(goal, low, high)) <= longest)
        own = sites[_members(begin, part)]
        grid = by_cube(own[_along_surface(((own - start) ** 2).sum(1)) + _along_surface(((own - goal) ** 2).sum(1)) <= longest])
    elif not any((((sites[begin[c] : begin[c + 1]] - goal) ** 2).sum(1) <= reach).any() for c in np.flatnonzero(_from_box(goal, low, high) <= reach)):
        return None
    found = _search_outwards(start, goal, reach, grid)
    return known if found is None else found


def _along_surface(squares: np.ndarray) -> np.ndarray:
    """The way along the sphere between points with these squared distances."""
    return 2 * np.arcsin(np.minimum(np.sqrt(squares) / 2, 1))


def _search_outwards(start: np.ndarray, goal: np.ndarray, reach: float, grid: tuple) -> int | None:
    """The fewest stops, by a search over all sites in reach of the start, then those in reach of these, and so on.

    Whole cubes are reached at once where even their far ends are near enough; sites are compared one by one only at the edge of what is in reach.
    """
    sites, begin, low, high = grid
    cube = np.repeat(np.arange(len(low)), np.diff(begin))
    open_sites, frontier = np.ones(len(sites), bool), np.zeros(0, np.int64)
    now = start[None]
    for stops in count():
        if ((now - goal) ** 2).sum(1).min() <= reach:
            return stops
        # The box around each cube's part of the latest sites.
        first = np.flatnonzero(np.diff(cube[frontier], prepend=-1)) if stops else np.zeros(1, np.int64)
        now_low, now_high = np.minimum.reduceat(now, first), np.maximum.reduceat(now, first)
        left = np.unique(cube[open_sites])
        found = np.zeros(len(sites), bool)
        step = max(1, PAIRS_AT_ONCE // len(first))
        for k in range(0, len(left), step):
            part = left[k : k + step]
            near = far = 0.0
            for c in range(3):
                below, above = low[part, c, None] - now_high[:, c], now_low[:, c] - high[part, c, None]
                near, far = near + np.maximum(np.maximum(below, above), 0) ** 2, far + np.minimum(below, above) ** 2
            surely, maybe = (far <= reach).any(1), near <= reach
            found[_members(begin, part[surely])] = True
            edge = maybe.any(1) & ~surely
            own = _members(begin, part[edge])
            own = own[open_sites[own]]
            if len(own):
                others = now[_members(np.append(first, len(now)), np.flatnonzero(maybe[edge].any(0)))]
                found[own] = ((sites[own] - others[nearest_of(sites[own], others)]) ** 2).sum(1) <= reach
        frontier = np.flatnonzero(found & open_sites)
        if not len(frontier):
            return None
        open_sites[frontier], now = False, sites[frontier]


def trip_stops(trips: DataFrame, sites: DataFrame, sites_in_task: int = SITES_IN_TASK) -> DataFrame:
    """``trip_id, direct_km, stops``: for every trip the distance and the fewest charging stops.

    ``trips`` has a start, a destination and ``range_km``; ``sites`` has the distinct valid ``latitude, longitude`` of the chargers. A car starts full and
    charges fully at each stop; straight lines stand for roads. ``direct_km`` is null where an end has no valid position. ``stops`` is null too then, and where
    the range is missing or not above 0, or no way is short enough from stop to stop.
    """
    ends = [F.col(c) for c in ("from_latitude", "from_longitude", "to_latitude", "to_longitude")]
    direct = F.when(valid_position(*ends[:2]) & valid_position(*ends[2:]), great_circle_km(*ends))
    rows = trips.select("trip_id", *ends, F.col("range_km").cast("double").alias("range_km"), direct.alias("direct_km"))
    open_trips = rows.where("direct_km > range_km and range_km > 0")
    sites = reliable_checkpoint(sites.select("latitude", "longitude"))
    few = sites.count() <= sites_in_task
    found = _search_in_tasks(open_trips, sites) if few else _search_together(open_trips, sites)
    at_once = F.when((F.col("range_km") > 0) & (F.col("direct_km") <= F.col("range_km")), 0)
    return rows.join(found, "trip_id", "left").select("trip_id", "direct_km", F.coalesce(at_once, "found").alias("stops"))


def _search_in_tasks(trips: DataFrame, sites: DataFrame) -> DataFrame:
    spark = trips.sparkSession
    held = sites.toPandas()
    points = points_on_sphere(held["latitude"].to_numpy(float), held["longitude"].to_numpy(float))
    shared = spark.sparkContext.broadcast(by_cube(points))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = points_on_sphere(batch["from_latitude"], batch["from_longitude"])
            goal = points_on_sphere(batch["to_latitude"], batch["to_longitude"])
            found = [fewest_stops(a, b, r, shared.value) for a, b, r in zip(start, goal, batch["range_km"], strict=True)]
            yield pd.DataFrame({"trip_id": batch["trip_id"], "found": pd.array(found, "Int32")})

    # A search takes long and a trip is a short row, so they are dealt out rather than left in a few large partitions.
    parts = max(spark.sparkContext.defaultParallelism, trips.count() // 100)
    return trips.repartition(parts, "trip_id").mapInPandas(search, "trip_id long, found int")


def _search_together(trips: DataFrame, sites: DataFrame) -> DataFrame:
    """All trips step by step: the sites that are near enough to one reached in the step before."""
    trips = reliable_checkpoint(trips)
    ends = [trips.select(F.col("trip_id").alias("group"), F.col(f"{end}_latitude").alias("latitude"), F.col(f"{end}_longitude").alias("longitude")) for end in ("from", "to")]
    reach = trips.select(F.col("trip_id").alias("group"), "range_km")

    def in_reach(places: DataFrame, reached: DataFrame) -> DataFrame:
        return reliable_checkpoint(nearest_km(places, reached).join(reach, "group").where("distance_km <= range_km").select("group", "latitude", "longitude"))

    reached, goals = ends
    left = goals.select("group").crossJoin(sites)
    done = []
    for stops in count(1):
        reached = in_reach(left, reached)
        arrived = in_reach(goals, reached).select("group")
        done.append(arrived.select(F.col("group").alias("trip_id"), F.lit(stops).alias("found")))
        left = reliable_checkpoint(left.join(reached, ["group", "latitude", "longitude"], "left_anti").join(arrived, "group", "left_anti"))
        goals = reliable_checkpoint(goals.join(arrived, "group", "left_anti").join(reached.select("group").distinct(), "group", "left_semi"))
        if goals.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


ship_by_value(__name__)
