"""Positions and running sums on tables large enough for several sampled ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from chargeready.operators.cities import sorted_cities
from chargeready.operators.numbering import running_totals
from chargeready.operators.tiers import tier_report

N = 400_000


def test_positions_are_consecutive_and_in_order(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        cities = spark.range(N).select(
            F.concat(F.lit("c"), F.md5(F.col("id").cast("string"))).alias("city"), F.col("id").alias("station_count"), F.rand(1).alias("avg_power_kw"),
            F.lit(1).alias("ultrafast_count"), F.lit(1.0).alias("infra_score"), F.element_at(F.array(*map(F.lit, ("Siap", "Bersyarat", "Belum Layak"))), (F.col("id") % 3 + 1).cast("int")).alias("tier"),
        )
        for found, keys in ((sorted_cities(cities), ["city"]), (tier_report(cities), ["tier", "city"])):
            rows = found.select("position", *keys).toPandas().sort_values("position")
            assert rows["position"].tolist() == list(range(1, N + 1))
            order = rows["city"] if len(keys) == 1 else rows["tier"].map({"Siap": "0", "Bersyarat": "1", "Belum Layak": "2"}) + rows["city"]
            assert order.is_monotonic_increasing
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_running_totals_of_one_large_group(spark):
    rows = running_totals(spark.range(N).select(F.lit("g").alias("g"), F.col("id").alias("at"), F.lit(1).alias("n")), "g", "at", "n")
    assert rows.where(f"cum != at + 1 or total != {N}").count() == 0
