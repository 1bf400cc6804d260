"""The whole readiness job, from raw inputs to published tables.

Stages, each written and read back before the next one starts, so every stage
reads materialised files (a lost executor costs one stage, not the whole
lineage) and each table holds exactly its own operator's output:

1. ``stations``: the register with the missing-cell rule applied, every row kept.
2. ``stations_enriched``: plus power, charger category and city.
3. ``city_scores``: profile and scores per city.
4. ``city_tiers``: scores plus the mixture component and tier.
5. ``recommendations``: every catalog row ranked for every answerable request.
6. ``verdicts``: the best model and verdict per answerable request.

All six are published together (see :mod:`chargeready.plans.publish`); the
verdicts are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeready.operators import cities, recommend, stations, tiers
from chargeready.plans import publish
from chargeready.sources.catalog import read_catalog
from chargeready.sources.register import apply_missing_cells, read_register, read_register_workbooks
from chargeready.sources.requests import read_requests

TABLES = ("stations", "stations_enriched", "city_scores", "city_tiers", "recommendations", "verdicts")


def readiness_refresh(
    spark: SparkSession,
    register_path: str,
    catalog_path: str,
    requests_path: str,
    out_root: str,
    run_id: str | None = None,
    register_format: str = "parquet",
) -> DataFrame:
    """Run every stage over the inputs, publish the six tables together, return the verdicts.

    The catalog falls back to the built-in rows only when ``catalog_path`` does
    not exist. Rerunning over unchanged inputs publishes equal tables (tiers
    aside, which may settle in another local optimum). With ``register_format`` ``"xlsx"``,
    ``register_path`` is a folder of workbooks.
    """
    run_id = run_id or publish.new_run_id()

    def stage(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(publish.write_table(df, out_root, run_id, name))

    if register_format not in ("parquet", "xlsx"):
        raise ValueError(f"unknown register format {register_format!r}; it is parquet or xlsx")
    read = read_register_workbooks if register_format == "xlsx" else read_register
    station_rows = stage(apply_missing_cells(read(spark, register_path)), "stations")
    enriched = stage(stations.enrich_stations(station_rows), "stations_enriched")
    scores = stage(cities.city_scores(enriched), "city_scores")
    stage(tiers.city_tiers(scores), "city_tiers")
    catalog = read_catalog(spark, catalog_path)
    requests = read_requests(spark, requests_path)
    stage(recommend.recommend(requests, scores, catalog), "recommendations")
    verdicts = stage(recommend.feasibility(requests, scores, catalog), "verdicts")
    publish.publish(spark, out_root, run_id)
    return verdicts
