"""Jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the tables
``charger_register``, ``ev_catalog`` and ``readiness_requests`` (one Parquet
dataset each, named ``<table>.parquet``) and returns the job's result as a
lazy DataFrame. They wire the sources to the operators; all logic lives in
:mod:`chargeready.operators`.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from chargeready.operators import changes, cities, distances, history, investment, places, recommend, stations, tiers, tiles, trips
from chargeready.plans import deliveries, publish
from chargeready.sources.catalog import read_catalog
from chargeready.sources.register import read_register, select_register_columns
from chargeready.session import job_folder
from chargeready.sources.requests import read_requests

REGISTER_TABLE = "charger_register"
CATALOG_TABLE = "ev_catalog"
REQUESTS_TABLE = "readiness_requests"
FILES_TABLE = "source_files"
TRIPS_TABLE = "trips"
LISTINGS_TABLE = "station_listings"


def stored(table: str) -> Callable:
    """A job whose result can also be kept: with ``out_root`` it is published there as ``table``, replacing the last version."""

    def decorate(job: Callable) -> Callable:
        @wraps(job)
        def run(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
            found = job(spark, tables_dir)
            return found if out_root is None else publish.store(found, out_root, table)

        return run

    return decorate


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a table folder."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def arriving(tables_dir: str, name: str) -> str:
    """Path by which a stream reads table ``name``, be it one file or a folder of files: streams take single files only from patterns."""
    return posixpath.join(tables_dir.rstrip("/"), f"{{{name}.parquet}}")


def load_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register with the missing-cell rule applied."""
    return read_register(spark, table_path(tables_dir, REGISTER_TABLE))


def load_raw_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register with cells as typed (for audits of the raw cells)."""
    return select_register_columns(spark.read.parquet(table_path(tables_dir, REGISTER_TABLE)))


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed catalog, or the built-in one when the file is missing."""
    return read_catalog(spark, table_path(tables_dir, CATALOG_TABLE))


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request table, retried copies included."""
    return read_requests(spark, table_path(tables_dir, REQUESTS_TABLE))


def load_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register with parsed power, category and city."""
    return stations.enrich_stations(load_register(spark, tables_dir))


def load_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of each workbook's newest version, with parsed power, category and city."""
    return stations.enrich_stations(stations.register_upsert(load_register(spark, tables_dir)))


def load_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City scores over the whole register."""
    return cities.city_scores(load_enriched(spark, tables_dir))


# --- stations ---------------------------------------------------------------

def register_ingest(spark, tables_dir):
    """Every register row with placeholder cells turned into nulls; copies and all workbook versions kept."""
    return load_register(spark, tables_dir)


@stored("stations")
def register_upsert(spark, tables_dir):
    """The current register: per workbook only the rows of its newest version, copies once."""
    return stations.register_upsert(load_register(spark, tables_dir))


def enrich_stations(spark, tables_dir):
    """Every register row with its parsed power, charger category and city."""
    return load_enriched(spark, tables_dir)


def extract_power_kw(spark, tables_dir):
    """Parsed charging power of each distinct register row."""
    return stations.power_by_row(load_register(spark, tables_dir))


def extract_category(spark, tables_dir):
    """Parsed charger category word of each distinct register row."""
    return stations.category_by_row(load_register(spark, tables_dir))


def city_by_keyword(spark, tables_dir):
    """City named by a keyword anywhere in each distinct address."""
    return stations.keyword_cities(load_register(spark, tables_dir))


def city_by_admin_prefix(spark, tables_dir):
    """Leftmost kota/kabupaten/kab. phrase of each distinct address."""
    return stations.admin_prefix_cities(load_register(spark, tables_dir))


def city_by_segment(spark, tables_dir):
    """Second-to-last comma part of each distinct address."""
    return stations.segment_cities(load_register(spark, tables_dir))


def title_case(spark, tables_dir):
    """Each distinct address title-cased as city names are."""
    return stations.titled_addresses(load_register(spark, tables_dir))


def address_city_map(spark, tables_dir):
    """Every distinct address with its city, the deciding rule and its row count, for curating the register."""
    return stations.address_city_map(load_register(spark, tables_dir))


def city_resolution_rules(spark, tables_dir):
    """How many rows, and cities, each city rule decided."""
    return stations.city_resolution_rules(load_register(spark, tables_dir))


def charger_type_catalog(spark, tables_dir):
    """Every distinct charger-type text with its parse, weight and row count."""
    return stations.charger_type_catalog(load_register(spark, tables_dir))


def duplicate_register_rows(spark, tables_dir):
    """Register rows loaded more than once, with their copy counts."""
    return stations.duplicate_register_rows(load_raw_register(spark, tables_dir))


def workbook_versions(spark, tables_dir):
    """Per workbook: versions received, first and last arrival, and rows the newest version changed."""
    return stations.workbook_versions(load_raw_register(spark, tables_dir))


@stored("station_history")
def station_history(spark, tables_dir):
    """Every state of every station row over all versions of its workbook, with its period."""
    return history.station_history(load_register(spark, tables_dir))


@stored("readiness_history")
def readiness_history(spark, tables_dir):
    """City scores at the end of every month, from the register as it was known then."""
    return history.readiness_history(load_register(spark, tables_dir))


def coordinate_issues(spark, tables_dir):
    """Per workbook version: rows whose position is missing, zero, swapped or out of range."""
    return stations.coordinate_issues(load_raw_register(spark, tables_dir))


@stored("register_quality")
def register_quality_report(spark, tables_dir):
    """Per workbook version: missing and placeholder cells, unparsable types and unresolved addresses."""
    return stations.register_quality_report(load_raw_register(spark, tables_dir))


# --- cities -----------------------------------------------------------------

def city_station_count(spark, tables_dir):
    """Named station rows per city, 0 where none is named."""
    return cities.city_station_count(load_enriched(spark, tables_dir))


def city_avg_power(spark, tables_dir):
    """Mean parsed power per city over all its rows."""
    return cities.city_avg_power(load_enriched(spark, tables_dir))


def city_ultrafast_count(spark, tables_dir):
    """Rows with an ultrafast charger per city."""
    return cities.city_ultrafast_count(load_enriched(spark, tables_dir))


def city_quality_score(spark, tables_dir):
    """Charger quality score of every city, 12.5 to 100."""
    return cities.city_quality_score(load_enriched(spark, tables_dir))


def city_profile(spark, tables_dir):
    """Station count, mean power and ultrafast rows of every city with a named station."""
    return cities.city_profile(load_enriched(spark, tables_dir))


def station_count_bounds(spark, tables_dir):
    """Least and greatest station count over profiled cities."""
    return cities.station_count_bounds(city_profile(spark, tables_dir))


def infra_score(spark, tables_dir):
    """Station count of each profiled city min-max scaled to 0-100."""
    return cities.infra_score(city_profile(spark, tables_dir))


def city_scores(spark, tables_dir):
    """Infrastructure, quality and readiness scores of every profiled city."""
    return load_scores(spark, tables_dir)


@stored("city_scores_current")
def city_scores_current(spark, tables_dir):
    """City scores over the current register only (newest version of each workbook)."""
    return cities.city_scores(load_current(spark, tables_dir))


def city_station_names(spark, tables_dir):
    """Per city, named rows next to distinct station names."""
    return cities.city_station_names(load_enriched(spark, tables_dir))


def dropped_cities(spark, tables_dir):
    """Cities with rows but no named station, which get no scores."""
    return cities.dropped_cities(load_enriched(spark, tables_dir))


def city_lookup(spark, tables_dir, city: str = "Jakarta"):
    """The scores of one city (default Jakarta)."""
    return cities.city_lookup(load_scores(spark, tables_dir), city)


def stations_in_city(spark, tables_dir, city: str = "Jakarta"):
    """Every enriched row of one city (default Jakarta)."""
    return cities.stations_in_city(load_enriched(spark, tables_dir), city)


def sorted_cities(spark, tables_dir):
    """Profiled city names in code-point order, as a city picker lists them."""
    return cities.sorted_cities(city_profile(spark, tables_dir))


def city_category_mix(spark, tables_dir):
    """Rows per city and charger category, with weights and shares."""
    return cities.city_category_mix(load_enriched(spark, tables_dir))


def readiness_leaderboard(spark, tables_dir, n: int = 10):
    """The n cities most ready for EVs (default 10)."""
    return cities.readiness_leaderboard(load_scores(spark, tables_dir), n)


def alpha_sensitivity(spark, tables_dir):
    """Each city's readiness under quantity weights 0.0 to 1.0."""
    return cities.alpha_sensitivity(load_scores(spark, tables_dir))


def approx_distinct_city_count(spark, tables_dir):
    """One-pass estimate of the number of cities with a named station."""
    return cities.approx_distinct_city_count(load_enriched(spark, tables_dir))


def dataset_summary(spark, tables_dir):
    """Register rows, profiled cities and catalog rows."""
    return cities.dataset_summary(
        load_register(spark, tables_dir), city_profile(spark, tables_dir), load_catalog(spark, tables_dir)
    )


# --- catalog and requests -----------------------------------------------------

@stored("models")
def catalog_ingest(spark, tables_dir):
    """The EV price catalog as typed rows; the built-in catalog only when the file is missing."""
    return load_catalog(spark, tables_dir)


def catalog_issues(spark, tables_dir):
    """Catalog rows that would distort rankings: missing or non-positive prices, repeats, untrimmed names."""
    from chargeready.operators.catalog import catalog_issues as issues
    return issues(spark.read.parquet(table_path(tables_dir, CATALOG_TABLE)))


@stored("requests")
def request_intake(spark, tables_dir):
    """One row per request with its copy count and the form checks it fails."""
    return recommend.request_intake(load_requests(spark, tables_dir))


def request_city_scores(spark, tables_dir):
    """Each answerable request with its city's scores."""
    return recommend.request_city_scores(load_requests(spark, tables_dir), load_scores(spark, tables_dir))


def unmatched_requests(spark, tables_dir):
    """Requests whose city has no scores, with the reason."""
    return recommend.unmatched_requests(load_requests(spark, tables_dir), load_scores(spark, tables_dir))


def city_suggestions(spark, tables_dir):
    """The scored city that was probably meant by each typed city name without an answer."""
    scores = load_scores(spark, tables_dir)
    return recommend.city_suggestions(recommend.unmatched_requests(load_requests(spark, tables_dir), scores), scores)


def budget_scores(spark, tables_dir):
    """Budget score of every requested budget against every catalog price."""
    return recommend.budget_scores(load_requests(spark, tables_dir), load_catalog(spark, tables_dir))


def affordable_model_counts(spark, tables_dir):
    """Per request: catalog rows within budget and the cheapest price."""
    return recommend.affordable_model_counts(load_requests(spark, tables_dir), load_catalog(spark, tables_dir))


def request_demand_by_city(spark, tables_dir):
    """Requests per typed city against that city's readiness, with the median budget."""
    return recommend.request_demand_by_city(load_requests(spark, tables_dir), load_scores(spark, tables_dir))


# --- recommendations ------------------------------------------------------------

def _rec_inputs(spark, tables_dir):
    """Requests, city scores and catalog, the inputs of every recommender."""
    return load_requests(spark, tables_dir), load_scores(spark, tables_dir), load_catalog(spark, tables_dir)


def recommend_all(spark, tables_dir):
    """Every catalog row scored and ranked for every answerable request."""
    return recommend.recommend(*_rec_inputs(spark, tables_dir))


def recommend_top_k(spark, tables_dir, k: int = 3):
    """The k best-ranked catalog rows of every request (default 3)."""
    return recommend.recommend_top_k(*_rec_inputs(spark, tables_dir), k=k)


def recommendation_report(spark, tables_dir):
    """The ranked recommendations in the display shape."""
    return recommend.recommendation_report(recommend_all(spark, tables_dir))


def best_model(spark, tables_dir):
    """The top-ranked catalog row of every answerable request."""
    return recommend.best_model(*_rec_inputs(spark, tables_dir))


def feasibility(spark, tables_dir):
    """Per answerable request: best model, its score, the city's scores and a verdict."""
    return recommend.feasibility(*_rec_inputs(spark, tables_dir))


def verdict_counts_by_city(spark, tables_dir):
    """Feasibility verdicts counted per requested city."""
    return recommend.verdict_counts_by_city(feasibility(spark, tables_dir))


def best_model_share(spark, tables_dir):
    """How often each catalog row is the top recommendation."""
    return recommend.best_model_share(best_model(spark, tables_dir))


def city_budget_grid(spark, tables_dir):
    """For every scored city and form budget: best model, score and verdict."""
    return recommend.city_budget_grid(load_scores(spark, tables_dir), load_catalog(spark, tables_dir))


def min_viable_budget(spark, tables_dir):
    """Per scored city, the least form budget that is viable, and very viable."""
    scores = load_scores(spark, tables_dir)
    return recommend.min_viable_budget(recommend.city_budget_grid(scores, load_catalog(spark, tables_dir)), scores)


# --- tiers --------------------------------------------------------------------

def cluster_features(spark, tables_dir):
    """The three clustering features per city (missing mean power as 0)."""
    return tiers.cluster_features(load_scores(spark, tables_dir))


def standardize_features(spark, tables_dir):
    """The clustering features as population z-scores."""
    return tiers.standardize_features(tiers.cluster_features(load_scores(spark, tables_dir)))


def city_tiers(spark, tables_dir):
    """Every scored city with its mixture component and readiness tier."""
    return tiers.city_tiers(load_scores(spark, tables_dir))


def gmm_clusters(spark, tables_dir):
    """Each city's standardised features, component and its probability."""
    return tiers.gmm_clusters(load_scores(spark, tables_dir))


def gmm_model(spark, tables_dir):
    """Weight, mean and covariance of each fitted mixture component."""
    return tiers.gmm_model(load_scores(spark, tables_dir))


def gmm_log_likelihood(spark, tables_dir):
    """Log-likelihood of the fitted mixture, to compare fits."""
    return tiers.gmm_log_likelihood(load_scores(spark, tables_dir))


def cluster_mean_stations(spark, tables_dir):
    """Cities and mean station count of each populated tier."""
    return tiers.cluster_mean_stations(city_tiers(spark, tables_dir))


def cities_in_tier(spark, tables_dir, tier: str = "Siap"):
    """The cities of one tier (default Siap)."""
    return tiers.cities_in_tier(city_tiers(spark, tables_dir), tier)


def tier_report(spark, tables_dir):
    """All cities by tier, ready tier first, with positions."""
    return tiers.tier_report(city_tiers(spark, tables_dir))


def tier_summary(spark, tables_dir):
    """Cities, stations and mean readiness of each tier."""
    return tiers.tier_summary(city_tiers(spark, tables_dir))


def tier_scatter_data(spark, tables_dir):
    """Station count against mean power per city, with its tier."""
    return tiers.tier_scatter_data(city_tiers(spark, tables_dir))


# --- planning ---------------------------------------------------------------------

@stored("map_tiles")
def map_tiles(spark, tables_dir):
    """Current stations summed up per map tile at every zoom level."""
    return tiles.map_tiles(load_current(spark, tables_dir))


def ultrafast_distance(spark, tables_dir):
    """How far every current station is from the nearest ultrafast charger."""
    return distances.ultrafast_distance(load_current(spark, tables_dir))


def trip_stops(spark, tables_dir):
    """The fewest charging stops of every planned trip."""
    sites = distances.ultrafast_sites(load_current(spark, tables_dir))
    return trips.trip_stops(spark.read.parquet(table_path(tables_dir, TRIPS_TABLE)), sites)


def station_places(spark, tables_dir):
    """The place that every listing of a public directory stands for, and whether the register has it."""
    # Rows of one version and sheet row are copies, so these columns are enough to merge them.
    named = load_register(spark, tables_dir).select(*stations.ROW_KEY, "station_name", "latitude", "longitude")
    current = stations.register_upsert(named)
    return places.station_places(spark.read.parquet(table_path(tables_dir, LISTINGS_TABLE)), current)


def verdict_changes(spark, tables_dir):
    """Requests whose verdict has changed since they were made, because the register has."""
    return changes.verdict_changes(load_register(spark, tables_dir), load_catalog(spark, tables_dir), load_requests(spark, tables_dir))


def charger_investment(spark, tables_dir):
    """Per city, the ultrafast stations it lacks for an affordable car to be very viable."""
    return investment.charger_investment(load_enriched(spark, tables_dir), load_catalog(spark, tables_dir), load_requests(spark, tables_dir))


# --- files as delivered -------------------------------------------------------------

def workbook_intake(spark, tables_dir):
    """What each delivered workbook held; its rows go to the stations table, unusable files are set aside."""
    return deliveries.workbook_intake(spark.read.parquet(table_path(tables_dir, FILES_TABLE)), job_folder(spark, "workbook_intake"))


def readiness_from_files(spark, tables_dir):
    """One verdict per request, from a folder of files as delivered."""
    files = spark.read.parquet(table_path(tables_dir, FILES_TABLE))
    return deliveries.readiness_from_files(files, load_requests(spark, tables_dir), job_folder(spark, "readiness_from_files"))


# --- whole refresh and streams ---------------------------------------------------
# These write tables: their output goes to a new folder inside the session's
# shared checkpoint folder, and the result is read back from it.

def readiness_refresh(spark, tables_dir):
    """The whole job: write and publish every stage's table, return the verdicts."""
    from chargeready.plans.refresh import readiness_refresh as refresh

    return refresh(
        spark,
        table_path(tables_dir, REGISTER_TABLE),
        table_path(tables_dir, CATALOG_TABLE),
        table_path(tables_dir, REQUESTS_TABLE),
        job_folder(spark, "readiness_refresh"),
    )


def register_ingest_stream(spark, tables_dir):
    """The current register kept by a stream as workbook versions arrive."""
    from chargeready.streaming.register_merge import read_stations, start_register_merge

    root = job_folder(spark, "register_ingest_stream")
    query = start_register_merge(
        spark, arriving(tables_dir, REGISTER_TABLE), f"{root}/stations", f"{root}/_checkpoint",
        max_files_per_trigger=1, available_now=True,
    )
    query.awaitTermination()
    return read_stations(spark, f"{root}/stations")


def city_scores_stream(spark, tables_dir):
    """City scores kept current by a stream of register rows."""
    from chargeready.plans.publish import read_published
    from chargeready.streaming.city_scores import TABLE, start_city_scores_stream

    root = job_folder(spark, "city_scores_stream")
    query = start_city_scores_stream(
        spark, arriving(tables_dir, REGISTER_TABLE), f"{root}/tables", f"{root}/_checkpoint",
        max_files_per_trigger=1, available_now=True,
    )
    query.awaitTermination()
    return read_published(spark, f"{root}/tables", TABLE)


def city_scores_current_stream(spark, tables_dir):
    """Scores of the current register kept by a stream, which takes back what newer workbook versions replace."""
    from chargeready.plans.publish import read_published
    from chargeready.streaming.city_scores import TABLE, start_current_scores_stream

    root = job_folder(spark, "city_scores_current_stream")
    query = start_current_scores_stream(
        spark, arriving(tables_dir, REGISTER_TABLE), f"{root}/stations", f"{root}/tables", f"{root}/_checkpoint",
        max_files_per_trigger=1, available_now=True,
    )
    query.awaitTermination()
    return read_published(spark, f"{root}/tables", TABLE)


def feasibility_stream(spark, tables_dir):
    """One verdict per request, answered by a stream."""
    from chargeready.streaming.feasibility import start_feasibility_stream

    root = job_folder(spark, "feasibility_stream")
    query = start_feasibility_stream(
        spark, arriving(tables_dir, REQUESTS_TABLE), load_scores(spark, tables_dir), load_catalog(spark, tables_dir),
        f"{root}/verdicts", f"{root}/_checkpoint",
        max_files_per_trigger=1, available_now=True,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/verdicts")
