"""Changed verdicts and missing chargers against repeated runs of the plain jobs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.operators import changes, cities, investment, recommend
from chargeready.operators.stations import enrich_stations, register_upsert
from chargeready.plans import jobs
from helpers import catalog, register, register_rows, requests

ORDER = [None, "Belum Layak", "Layak dengan Catatan", "Sangat Layak"]


def test_changes_equal_two_runs_of_feasibility(spark, odd_dir):
    register_table, prices = jobs.load_register(spark, odd_dir), jobs.load_catalog(spark, odd_dir)
    asked = jobs.load_requests(spark, odd_dir).distinct()
    times = [r[0] for r in register_table.select("received_at").distinct().orderBy("received_at").collect()]
    moments = [times[0] - dt.timedelta(days=1), times[len(times) // 3], times[len(times) // 2] + dt.timedelta(seconds=1), times[-2], times[-1]]
    number = F.pmod(F.col("request_id"), F.lit(len(moments)))
    moved = asked.withColumn("requested_at", F.get(F.array(*(F.lit(t) for t in moments)), number.cast("int")))

    def verdicts(rows, at=None):
        scores = cities.city_scores(enrich_stations(register_upsert(rows)))
        wanted = moved if at is None else moved.where(F.col("requested_at") == F.lit(at))
        return {r.request_id: (r.readiness_score, r.verdict) for r in recommend.feasibility(wanted, scores, prices).collect()}

    now, then = verdicts(register_table), {}
    for at in moments:
        then |= verdicts(register_table.where(F.col("received_at") <= F.lit(at)), at)
    readiness = {r.city: r.readiness_score for r in cities.city_scores(enrich_stations(register_upsert(register_table))).collect()}
    found = {r.request_id: r for r in changes.verdict_changes(register_table, prices, moved.union(moved)).collect()}
    want = {k for k in {*now, *then} if now.get(k, (0, None))[1] != then.get(k, (0, None))[1]}
    assert set(found) == want and len(want) > 20
    for k, r in found.items():
        assert (r.verdict_then, r.verdict_now) == (then.get(k, (0, None))[1], now.get(k, (0, None))[1])
        assert r.readiness_now == readiness.get(r.city) and (k not in then or r.readiness_then == then[k][0])
        assert r.improved == (ORDER.index(r.verdict_now) > ORDER.index(r.verdict_then))
    assert not any(r.requested_at == times[-1] for r in moved.where(F.col("request_id").isin(list(found))).collect())


def test_no_register_changes_nothing(spark):
    asked = requests(spark, [(1, "Jakarta", 300.0), (2, None, None)])
    assert changes.verdict_changes(register_rows(spark, []), catalog(spark, [("A", 200.0, "x")]), asked).count() == 0


def city(name, named, kinds, unnamed=0):
    return [(f"S{k}" if k < named else None, kinds[k % len(kinds)], f"Jl. X, {name}, Y") for k in range(named + unnamed)]


@pytest.mark.parametrize("counts", [
    {"Aa": (3, ["Fast 50 kW"]), "Bb": (9, ["Medium"]), "Cc": (1, [None]), "Dd": (9, ["Ultrafast"])},
    {"Aa": (2, ["Fast"]), "Bb": (7, ["Medium", "Ultrafast"])}, {"Aa": (4, ["Fast"]), "Bb": (4, ["Fast"])}, {"Aa": (5, ["Ultrafast"])},
])
def test_needed_stations_equal_trying_each_number(spark, counts):
    def readiness(name=None, added=0):
        """The scores of all cities with more ultrafast stations in one, from plain numbers."""
        rows = {c: ([k % len(kinds) for k in range(n)], kinds) for c, (n, kinds) in counts.items()}
        weights = {c: [{"Fast 50 kW": 4, "Fast": 4, "Medium": 2, "Ultrafast": 8, None: 1}[kinds[k]] for k in ks] + [8] * (added if c == name else 0) for c, (ks, kinds) in rows.items()}
        sizes = {c: len(w) for c, w in weights.items()}
        low, high = min(sizes.values()), max(sizes.values())
        out = {}
        for c, w in weights.items():
            quality = round(sum(w) / len(w) / 8 * 100 * 10) / 10
            out[c] = None if low == high else round((0.6 * (round((sizes[c] - low) / (high - low) * 100 * 10) / 10) + 0.4 * quality) * 10) / 10
        return out

    prices = catalog(spark, [("Car", 300.0, "x")])
    asked = [(10 * k + j, name, b) for k, name in enumerate(counts) for j, b in enumerate([100.0, 200.0, 260.0, 300.0, None])]
    rows = [r for name, (n, kinds) in counts.items() for r in city(name, n, kinds)]
    found = {r.city: r for r in investment.charger_investment(enrich_stations(register(spark, rows)), prices, requests(spark, asked + asked[:2])).collect()}
    assert set(found) == set(counts)
    for name, r in found.items():
        tried = ((x, readiness(name, x)[name]) for x in range(40))
        want = next(((x, s) for x, s in tried if s is not None and round((0.5 * s + 50) * 10) / 10 >= 75), (None, None))
        assert (r.stations_needed, r.readiness_after) == want
        assert r.readiness_score == readiness()[name]
        better = 0
        if r.stations_needed:
            table = spark.createDataFrame([(b, s) for _, n, b in asked if n == name for s in [(r.readiness_score, r.readiness_after)]], "b double, s struct<x: double, y: double>")
            verdict = [scoring.verdict(scoring.blend(F.col(c), scoring.budget_score(F.lit(300.0), F.col("b")), 0.5)) for c in ("s.x", "s.y")]
            better = sum(ORDER.index(v[1]) > ORDER.index(v[0]) for v in table.select(*verdict).collect())
        assert r.requests_improved == better
