"""Rankings and verdicts against worked examples, and the catalog-order shortcut."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.operators import cities, recommend, stations
from chargeready.sources.catalog import DEFAULT_CATALOG
from helpers import catalog, register, requests
from test_scores import EXAMPLE


@pytest.fixture(scope="module")
def scores(spark):
    return cities.city_scores(stations.enrich_stations(register(spark, EXAMPLE)))


@pytest.fixture(scope="module")
def builtin(spark):
    return catalog(spark, list(DEFAULT_CATALOG))


CASES = [
    (1, "Jakarta", 300.0, [100.0, 72.6, 41.2, 23.9, 4.0], [93.8, 80.0, 64.4, 55.7, 45.8], "Sangat Layak"),
    (2, "Bandung", 300.0, [100.0, 72.6, 41.2, 23.9, 4.0], [70.8, 57.2, 41.4, 32.8, 22.8], "Layak dengan Catatan"),
    (3, "Kota Bogor", 150.0, [28.9, 7.1, 2.3, 0.8, 0.0], [17.0, 6.0, 3.6, 2.9, 2.5], "Belum Layak"),
    (4, "Jakarta", 900.0, [100.0] * 5, [93.8] * 5, "Sangat Layak"),
]


def test_rankings_example(spark, scores, builtin):
    reqs = requests(spark, [(rid, city, b) for rid, city, b, *_ in CASES] + [(5, "Kota Hantu", 300.0), (1, "Jakarta", 300.0)])
    recs = recommend.recommend(reqs, scores, builtin).collect()
    by_req = {}
    for r in recs:
        by_req.setdefault(r.request_id, []).append(r)
    assert set(by_req) == {1, 2, 3, 4}
    for rid, _, _, budget_scores, finals, verdict in CASES:
        rows = sorted(by_req[rid], key=lambda r: r.rank)
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert [r.model for r in rows] == [m for m, _, _ in DEFAULT_CATALOG]
        assert [r.budget_score for r in rows] == budget_scores
        assert [r.final_score for r in rows] == finals
    verdicts = {r.request_id: r.verdict for r in recommend.feasibility(reqs, scores, builtin).collect()}
    assert verdicts == {rid: v for rid, *_, v in CASES}


def per_request_ranking(reqs, scores, cat):
    """The ranking computed the slow way: score every pair, then sort within each request."""
    pairs = (
        recommend.dedupe_requests(reqs).join(scores.select("city", "readiness_score"), "city")
        .crossJoin(cat.select("model", "price", "source"))
        .withColumn("budget_score", scoring.budget_score(F.col("price"), F.col("budget")))
        .withColumn("final_score", scoring.blend(F.col("readiness_score"), F.col("budget_score"), scoring.BETA))
    )
    w = Window.partitionBy("request_id").orderBy(
        F.col("final_score").desc_nulls_last(), F.col("price").asc_nulls_last(), "model", F.col("source").asc_nulls_last()
    )
    return pairs.withColumn("rank", F.row_number().over(w)).select(*recommend.RECOMMEND_COLUMNS)


def test_catalog_order_equals_per_request_sort(spark, scores):
    # Odd catalog rows: null and negative prices, equal prices, a duplicate, a null source.
    cat = catalog(spark, [
        ("M1", 300.0, "s1"), ("M2", None, "s2"), ("M0", 300.0, "s0"), ("M3", -5.0, None), ("M4", 1000.0, "s4"),
        ("M1", 300.0, "s1"), ("M5", 300.0, None), ("M6", 301.5, "s6"),
    ])
    reqs = requests(spark, [(1, "Jakarta", 300.0), (2, "Bandung", 0.0), (3, "Kota Bogor", None), (4, "Lainnya", 123.4),
                            (5, "jakarta", 300.0), (6, None, 300.0), (7, "Jakarta", 5000.0)])
    fast = {tuple(r) for r in recommend.recommend(reqs, scores, cat).collect()}
    slow = {tuple(r) for r in per_request_ranking(reqs, scores, cat).collect()}
    assert fast == slow


def test_top_k_cut_equals_uncut(spark, scores, builtin):
    reqs = requests(spark, [(1, "Jakarta", 300.0), (2, "Bandung", 400.0), (3, "Lainnya", None)])
    cut = {tuple(r) for r in recommend.recommend_top_k(reqs, scores, builtin, k=2).collect()}
    uncut = {tuple(r) for r in recommend.recommend(reqs, scores, builtin).where("rank <= 2").collect()}
    assert cut == uncut and len(cut) == 6
    # The same with the catalog forced down the large-catalog path.
    big = {tuple(r) for r in recommend.recommend_top_k(reqs, scores, builtin, k=2, broadcast_row_limit=1).collect()}
    assert big == uncut


def test_empty_catalog_and_unknown_city(spark, scores):
    empty = catalog(spark, [])
    reqs = requests(spark, [(1, "Jakarta", 300.0), (2, "Nowhere", 300.0)])
    assert recommend.feasibility(reqs, scores, empty).count() == 0
    assert recommend.recommend(reqs, scores, empty).count() == 0


def test_unmatched_reasons(spark, scores):
    reqs = requests(spark, [(1, " jakarta ", 1.0), (2, None, 1.0), (3, "Atlantis", 1.0), (4, "Jakarta", 1.0)])
    got = {r.request_id: r.reason for r in recommend.unmatched_requests(reqs, scores).collect()}
    assert got == {1: "case_or_space", 2: "no_city", 3: "unknown_city"}


def test_request_intake_flags(spark):
    reqs = requests(spark, [(1, "Jakarta", 300.0), (1, "Jakarta", 300.0), (2, None, 155.0), (3, "X", 0.0), (4, "X", 950.0), (5, "X", None)])
    got = {r.request_id: (r.city_missing, r.budget_invalid, r.budget_off_form, r.copies)
           for r in recommend.request_intake(reqs).collect()}
    assert got == {1: (False, False, False, 2), 2: (True, False, True, 1), 3: (False, True, True, 1),
                   4: (False, False, True, 1), 5: (False, True, False, 1)}


def test_lower_median_budget(spark, scores):
    reqs = requests(spark, [(1, "Jakarta", 100.0), (2, "Jakarta", 200.0), (3, "Jakarta", 300.0), (4, "Jakarta", 400.0),
                            (5, "Atlantis", None), (6, None, 500.0), (7, None, 700.0), (8, None, 900.0)])
    got = {r.city: (r.requests, r.matched, r.median_budget) for r in recommend.request_demand_by_city(reqs, scores).collect()}
    assert got == {"Jakarta": (4, True, 200.0), "Atlantis": (1, False, None), None: (3, False, 700.0)}


def test_affordable_counts(spark):
    cat = catalog(spark, [("A", 100.0, None), ("A", 100.0, None), ("B", 200.0, None), ("C", None, None)])
    reqs = requests(spark, [(1, "X", 150.0), (2, "X", 0.0), (3, "X", 200.0)])
    got = {r.request_id: (r.affordable, r.cheapest_price) for r in recommend.affordable_model_counts(reqs, cat).collect()}
    assert got == {1: (2, 100.0), 2: (None, 100.0), 3: (3, 100.0)}


def test_grid_is_monotone(spark, scores, builtin):
    grid = recommend.city_budget_grid(scores, builtin).collect()
    assert len(grid) == 4 * 76
    order = {"Belum Layak": 0, "Layak dengan Catatan": 1, "Sangat Layak": 2}
    by_city = {}
    for r in sorted(grid, key=lambda r: (r.city, r.budget)):
        by_city.setdefault(r.city, []).append(r)
    for rows in by_city.values():
        finals = [r.final_score for r in rows if r.final_score is not None]
        assert finals == sorted(finals)
        assert [order[r.verdict] for r in rows] == sorted(order[r.verdict] for r in rows)


def test_median_of_a_hot_city_spread_over_ranges(spark, scores):
    import random

    rnd = random.Random(7)
    rows, rid = [], 0
    # One city holds most requests, with many distinct (fractional) budgets; made up for the test.
    for _ in range(3000):
        rid += 1
        rows.append((rid, "Jakarta", round(rnd.uniform(100, 2000), 1)))
    for city in ("Bandung", None, "Kota Bogor"):
        for _ in range(7):
            rid += 1
            rows.append((rid, city, float(rnd.choice([150, 300, 450, 900]))))
    reqs = requests(spark, rows)
    got = {r.city: r.median_budget for r in recommend.request_demand_by_city(reqs, scores).collect()}

    def lower_median(values):
        values = sorted(values)
        return next(b for b in values if 2 * sum(v <= b for v in values) >= len(values))

    for city in ("Jakarta", "Bandung", None, "Kota Bogor"):
        assert got[city] == lower_median([b for _, c, b in rows if c == city])


def test_min_viable_budget_covers_every_city(spark, scores):
    empty = catalog(spark, [])
    got = recommend.min_viable_budget(recommend.city_budget_grid(scores, empty), scores).collect()
    assert len(got) == 4 and all(r.viable_budget is None and r.very_viable_budget is None for r in got)
    builtin = catalog(spark, list(DEFAULT_CATALOG))
    got = {r.city: (r.viable_budget, r.very_viable_budget)
           for r in recommend.min_viable_budget(recommend.city_budget_grid(scores, builtin), scores).collect()}
    # Jakarta (readiness 87.5): 58.2 at 150, 76.3 at 200. Kota Bogor (5.0): 47.2 at 230, 51.2 at 240, at most 52.5.
    assert got["Jakarta"] == (150.0, 200.0)
    assert got["Kota Bogor"] == (240.0, None)


def test_unmatched_city_folds_the_sharp_s(spark):
    from helpers import requests as request_table

    scores = spark.createDataFrame([("Straße",)], "city string")
    found = recommend.unmatched_requests(request_table(spark, [(1, "STRASSE ", 300.0)]), scores)
    assert [r.reason for r in found.collect()] == ["case_or_space"]
