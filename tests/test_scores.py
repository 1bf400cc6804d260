"""City profiles and scores on a small worked example, and edge cases of the score rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.operators import cities, stations
from helpers import register

EXAMPLE = [
    ("A", "Ultrafast 200 kW", "Jakarta Pusat"),
    ("B", "ULTRAFAST 100kW", "Jakarta Barat"),
    ("C", "Fast 50 kW", "Jl. Jakarta, Kota Bandung"),
    ("C", "Medium 22 kW", "DKI JAKARTA"),
    ("D", "Fast 50 kW", "Kota Bandung"),
    ("E", "Standard 7.4 kW", "Kab. Bandung Barat"),
    (None, "Ultrafast 150 kW", "Bandung"),
    ("F", "Ultra Fast 120 kW", "Jl. Raya, Kota Bogor, Jabar"),
    ("G", None, None),
    (None, "Fast 50 kW", "Kota Hantu"),
]

EXPECTED_SCORES = {
    ("Bandung", 2, 69.0, 1, 33.3, 54.2, 41.7),
    ("Jakarta", 4, 93.0, 2, 100.0, 68.8, 87.5),
    ("Kota Bogor", 1, 120.0, 0, 0.0, 12.5, 5.0),
    ("Lainnya", 1, None, 0, 0.0, 12.5, 5.0),
}


def scores_of(spark, rows):
    return cities.city_scores(stations.enrich_stations(register(spark, rows)))


def test_city_scores_example(spark):
    got = {tuple(r) for r in scores_of(spark, EXAMPLE).collect()}
    assert got == EXPECTED_SCORES


def test_dropped_city_and_counts(spark):
    enriched = stations.enrich_stations(register(spark, EXAMPLE))
    assert {tuple(r) for r in cities.dropped_cities(enriched).collect()} == {("Kota Hantu", 1)}
    counts = {r.city: r.station_count for r in cities.city_station_count(enriched).collect()}
    assert counts["Kota Hantu"] == 0 and counts["Jakarta"] == 4
    bounds = cities.station_count_bounds(cities.city_profile(enriched)).first()
    assert (bounds.min_station_count, bounds.max_station_count) == (1, 4)


def test_equal_counts_give_null_infra(spark):
    rows = [("A", "Fast 50 kW", "Kota X"), ("B", "Fast 50 kW", "Kota Y")]
    got = scores_of(spark, rows).collect()
    assert all(r.infra_score is None and r.readiness_score is None for r in got)
    assert all(r.quality_score == 50.0 for r in got)


def test_round1_ties_to_even(spark):
    df = spark.createDataFrame([(68.75,), (80.05,), (70.85,), (0.25,), (0.35,)], "x double")
    got = [r.y for r in df.select(scoring.round1(F.col("x")).alias("y")).collect()]
    assert got == [68.8, 80.0, 70.8, 0.2, 0.4]


def test_budget_score_rules(spark):
    df = spark.createDataFrame(
        [(300.0, 300.0), (348.0, 300.0), (782.0, 300.0), (None, 300.0), (300.0, None), (300.0, 0.0), (300.0, -5.0)],
        "price double, budget double",
    )
    got = [r.s for r in df.select(scoring.budget_score(F.col("price"), F.col("budget")).alias("s")).collect()]
    assert got == [100.0, 72.6, 4.0, None, None, None, None]


def test_verdict_bands(spark):
    df = spark.createDataFrame([(75.0,), (74.9,), (50.0,), (49.9,), (None,)], "s double")
    got = [r.v for r in df.select(scoring.verdict(F.col("s")).alias("v")).collect()]
    assert got == ["Sangat Layak", "Layak dengan Catatan", "Layak dengan Catatan", "Belum Layak", "Belum Layak"]


def test_scores_do_not_depend_on_partitioning(spark):
    enriched = stations.enrich_stations(register(spark, EXAMPLE * 3))
    one = {tuple(r) for r in cities.city_scores(enriched.coalesce(1)).collect()}
    many = {tuple(r) for r in cities.city_scores(enriched.repartition(7)).collect()}
    assert one == many


def test_approx_count_is_exact_when_small(spark):
    enriched = stations.enrich_stations(register(spark, EXAMPLE + [("H", "Fast", "a,,b")]))
    est = cities.approx_distinct_city_count(enriched).first().city_count_estimate
    assert est == cities.city_profile(enriched).count() == 5


def test_coordinate_issues(spark):
    from helpers import T0, register_rows

    # Positions below are made up for the test.
    rows = [
        ("w.xlsx", 2, "A", "Fast", "Kota X", None, -6.2, 106.8, T0),
        ("w.xlsx", 3, "B", "Fast", "Kota X", None, None, 106.8, T0),
        ("w.xlsx", 4, "C", "Fast", "Kota X", None, 0.0, 0.0, T0),
        ("w.xlsx", 5, "D", "Fast", "Kota X", None, 106.8, -6.2, T0),
        ("w.xlsx", 6, "E", "Fast", "Kota X", None, 95.0, 200.0, T0),
        ("w.xlsx", 7, "F", "Fast", "Kota X", None, float("nan"), 1.0, T0),
    ]
    got = stations.coordinate_issues(register_rows(spark, rows)).first()
    assert (got.rows, got.missing_position, got.zero_position, got.swapped_position, got.out_of_range) == (6, 2, 1, 1, 1)


def test_approx_count_within_five_percent_when_large(spark):
    # 20,000 made-up city names, each with a few named rows.
    df = spark.range(60_000).select(
        F.concat(F.lit("Kota "), (F.col("id") % 20_000).cast("string")).alias("city"),
        F.lit("S").alias("station_name"),
    )
    est = cities.approx_distinct_city_count(df).first().city_count_estimate
    assert abs(est - 20_000) / 20_000 < 0.05
