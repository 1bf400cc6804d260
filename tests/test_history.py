"""Station and score history over workbook versions, and suggestions for typed city names. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from chargeready.operators import history, recommend
from chargeready.plans import jobs
from chargeready.session import reliable_checkpoint
from helpers import register_rows, requests


def day(month, d=1):
    return dt.datetime(2026, month, d)


def row(sheet_row, name, received_at, workbook="a.xlsx", charger="Fast 50 kW"):
    return (workbook, sheet_row, name, charger, "Kota Bogor, Jabar", None, float("nan"), None, received_at)


def test_station_history_states(spark):
    rows = [
        row(2, "A", day(3)), row(2, "A", day(1)), row(2, "A", day(1)), row(2, "B", day(2)),  # late, repeated, changed and back
        row(3, "C", day(1)), row(3, "C", day(2)),  # gone in March
        row(4, "D", day(1)), row(4, "D", day(3)),  # missing in February
        row(2, "A", day(2), "b.xlsx"),
    ]
    found = history.station_history(register_rows(spark, rows)).collect()
    assert {(r.workbook[0], r.sheet_row, r.station_name, r.valid_from, r.valid_to, r.change) for r in found} == {
        ("a", 2, "A", day(1), day(2), "added"), ("a", 2, "B", day(2), day(3), "changed"), ("a", 2, "A", day(3), None, "changed"),
        ("a", 3, "C", day(1), day(3), "added"),
        ("a", 4, "D", day(1), day(2), "added"), ("a", 4, "D", day(3), None, "added"),
        ("b", 2, "A", day(2), None, "added"),
    }
    assert len(found) == 7


def test_current_states_are_the_merged_register(spark, odd_dir):
    current = jobs.station_history(spark, odd_dir).where("valid_to is null").drop("valid_from", "valid_to", "change")
    merged = jobs.register_upsert(spark, odd_dir).drop("received_at").select(current.columns)
    assert current.count() == merged.count()
    assert current.exceptAll(merged).isEmpty()


def test_readiness_history_matches_scores_of_each_month(spark, sf001):
    found = jobs.readiness_history(spark, sf001)
    last = found.agg({"month": "max"}).first()[0]
    columns = ["city", "station_count", "infra_score", "quality_score", "readiness_score"]
    now = {tuple(r) for r in found.where(found.month == last).select(columns).collect()}
    assert now == {tuple(r) for r in jobs.city_scores_current(spark, sf001).select(columns).collect()}


def test_readiness_history_has_no_gaps(spark):
    rows = [row(2, "A", day(1, 31)), row(3, "B", day(1, 31)), row(2, "A", day(4, 2)), row(2, "A", day(4, 3), charger="Ultrafast 200 kW")]
    found = history.readiness_history(register_rows(spark, rows)).orderBy("month").collect()
    assert [(r.month.month, r.station_count) for r in found] == [(1, 2), (2, 2), (3, 2), (4, 1)]
    assert found[3].quality_score == 100.0


def test_months_are_in_utc(spark):
    rows = register_rows(spark, [row(2, "A", dt.datetime(2026, 1, 31, 20, tzinfo=dt.timezone.utc)), row(3, "B", dt.datetime(2026, 2, 27, tzinfo=dt.timezone.utc))])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        assert {r.month for r in history.readiness_history(rows).collect()} == {dt.date(2026, 2, 1)} | {dt.date(2026, 1, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_city_suggestions(spark):
    scores = spark.createDataFrame([("Kota Bogor", 5), ("Kota Bonor", 9), ("Jakarta", 1)], "city string, station_count long")
    asked = requests(spark, [(1, " JAKARTA", 200.0), (2, "Kota  Bomor", 200.0), (3, "Kota  Bomor", 300.0), (4, None, 1.0), (5, "  ", 1.0), (6, "Jakarta", 1.0)])
    found = recommend.city_suggestions(recommend.unmatched_requests(asked, scores), scores).collect()
    assert {tuple(r) for r in found} == {(" JAKARTA", 1, "Jakarta", 0), ("Kota  Bomor", 2, "Kota Bonor", 1)}


def test_city_suggestions_keep_no_pairs(spark, monkeypatch):
    """Pairs of names and cities grow much faster than the names, so no step may sort them."""
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return reliable_checkpoint(df)

    monkeypatch.setattr(recommend, "reliable_checkpoint", noted)
    scores = spark.createDataFrame([("Kota Bonor", 9), ("Kota Bogor", 9), ("Kota Bobor", 5)], "city string, station_count long")
    asked = requests(spark, [(1, "Kota Bomor", 200.0), (2, "Surabaya Timur Laut", 1.0)])
    found = recommend.city_suggestions(recommend.unmatched_requests(asked, scores), scores).collect()
    assert {(r.city, r.suggestion) for r in found} == {("Kota Bomor", "Kota Bogor"), ("Surabaya Timur Laut", "Kota Bogor")}
    assert any("levenshtein" in p for p in plans)
    assert not [p for p in plans if "levenshtein" in p and "SortAggregate" in p]
