"""Tiering by Gaussian mixture on planted groups, and its small-input rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from chargeready.operators import tiers

SCORE_SCHEMA = (
    "city string, station_count long, avg_power_kw double, ultrafast_count long, "
    "infra_score double, quality_score double, readiness_score double"
)


def planted(spark, partitions=None):
    rows = []
    for i in range(30):
        rows.append((f"low{i}", 2 + i % 5, 10.0 + (3 * i) % 7, i % 3, 0.0, 12.5, 5.0))
        rows.append((f"mid{i}", 40 + i % 5, 60.0 + (3 * i) % 7, 10 + i % 3, 50.0, 50.0, 50.0))
        rows.append((f"top{i}", 200 + i % 5, 150.0 + (3 * i) % 7, 80 + i % 3, 100.0, 100.0, 100.0))
    df = spark.createDataFrame(rows, SCORE_SCHEMA)
    return df.repartition(partitions) if partitions else df


def tier_of(tiered):
    return {r.city: r.tier for r in tiered.collect()}


def test_planted_groups_become_whole_tiers(spark):
    for parts in (1, 8):
        got = tier_of(tiers.city_tiers(planted(spark, parts)))
        assert {got[f"low{i}"] for i in range(30)} == {"Belum Layak"}
        assert {got[f"mid{i}"] for i in range(30)} == {"Bersyarat"}
        assert {got[f"top{i}"] for i in range(30)} == {"Siap"}


def test_planted_log_likelihood(spark):
    ll = tiers.gmm_log_likelihood(planted(spark)).first()
    assert ll.components == 3 and ll.converged
    assert abs(ll.log_likelihood - 530.5) < 1.0


def test_three_distinct_cities(spark):
    df = spark.createDataFrame(
        [("a", 1, 7.0, 0, 0.0, 1.0, 1.0), ("b", 20, 50.0, 3, 1.0, 1.0, 1.0), ("c", 100, 150.0, 60, 1.0, 1.0, 1.0)],
        SCORE_SCHEMA,
    )
    got = tier_of(tiers.city_tiers(df))
    assert got == {"a": "Belum Layak", "b": "Bersyarat", "c": "Siap"}


def test_fewer_than_three_cities_are_ready(spark):
    df = spark.createDataFrame([("a", 1, 7.0, 0, 0.0, 1.0, 1.0), ("b", 2, None, 0, 1.0, 1.0, 1.0)], SCORE_SCHEMA)
    got = tiers.city_tiers(df).collect()
    assert {(r.city, r.tier, r.cluster_id) for r in got} == {("a", "Siap", None), ("b", "Siap", None)}


def test_identical_cities_form_one_tier(spark):
    df = spark.createDataFrame([(f"c{i}", 5, 22.0, 1, 0.0, 25.0, 10.0) for i in range(4)], SCORE_SCHEMA)
    assert set(tier_of(tiers.city_tiers(df)).values()) == {"Belum Layak"}


def test_null_power_is_zero_for_the_fit_only(spark):
    df = planted(spark).union(spark.createDataFrame([("nullpower", 3, None, 0, 0.0, 12.5, 5.0)], SCORE_SCHEMA))
    out = tiers.city_tiers(df).where(F.col("city") == "nullpower").first()
    assert out.avg_power_kw is None and out.tier == "Belum Layak"
    feats = tiers.cluster_features(df).where(F.col("city") == "nullpower").first()
    assert feats.f_avg_power_kw == 0.0


def test_standardized_features(spark):
    z = tiers.standardize_features(tiers.cluster_features(planted(spark))).collect()
    for col in ("z_station_count", "z_avg_power_kw", "z_ultrafast_count"):
        vals = [r[col] for r in z]
        mean = sum(vals) / len(vals)
        var = sum((v - mean) ** 2 for v in vals) / len(vals)
        assert abs(mean) < 1e-9 and abs(var - 1.0) < 1e-9


def test_tier_reports(spark):
    tiered = tiers.city_tiers(planted(spark))
    report = tiers.tier_report(tiered).collect()
    assert sorted(r.position for r in report) == list(range(1, 91))
    first = sorted(report, key=lambda r: r.position)[:30]
    assert {r.tier for r in first} == {"Siap"}
    assert [r.city for r in first] == sorted(r.city for r in first)
    summary = {r.tier: (r.cities, r.stations) for r in tiers.tier_summary(tiered).collect()}
    assert sum(c for c, _ in summary.values()) == 90
    means = {r.tier: r.mean_station_count for r in tiers.cluster_mean_stations(tiered).collect()}
    assert means["Belum Layak"] < means["Bersyarat"] < means["Siap"]
    assert tiers.cities_in_tier(tiered, "Bersyarat").count() == 30


def test_tier_laws_on_register_tables(spark, sf01):
    from chargeready.plans import jobs

    tiered = jobs.city_tiers(spark, sf01)
    rows = tiered.collect()
    assert len(rows) == jobs.city_scores(spark, sf01).count()
    by_vector = {}
    for r in rows:
        key = (r.station_count, r.avg_power_kw or 0.0, r.ultrafast_count)
        by_vector.setdefault(key, set()).add(r.tier)
    assert all(len(t) == 1 for t in by_vector.values())
    means = {r.tier: r.mean_station_count for r in tiers.cluster_mean_stations(tiered).collect()}
    order = [t for t in tiers.TIER_NAMES if t in means]
    assert [means[t] for t in order] == sorted(means[t] for t in order)


def test_two_distinct_profiles_use_the_two_lowest_tiers(spark):
    rows = [(f"a{i}", 5, 22.0, 1, 0.0, 25.0, 10.0) for i in range(4)] + \
           [(f"b{i}", 50, 60.0, 9, 0.0, 25.0, 10.0) for i in range(3)]
    got = tier_of(tiers.city_tiers(spark.createDataFrame(rows, SCORE_SCHEMA)))
    assert {got[f"a{i}"] for i in range(4)} == {"Belum Layak"}
    assert {got[f"b{i}"] for i in range(3)} == {"Bersyarat"}
