"""City profiles and readiness scores.

All city measures come out of one ``groupBy("city")`` over the enriched station
rows. Spark aggregates partially on the map side before the shuffle, so a city
holding a large share of the rows (the capital) sends one partial row per task,
not its rows. Table-wide bounds (min and max station counts) are scalar
subqueries: Spark computes them once and inlines them as literals, so no join
and no single-partition window is needed. The per-city aggregate is written to
the shared checkpoint folder before the bounds are taken, so the register is
scanned and parsed once, and a lost executor does not send the job back to it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.operators.numbering import number_rows
from chargeready.session import reliable_checkpoint

PROFILE_COLUMNS = ("city", "station_count", "avg_power_kw", "ultrafast_count")
SCORE_COLUMNS = (*PROFILE_COLUMNS, "infra_score", "quality_score", "readiness_score")


def city_aggregates(enriched: DataFrame, weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS) -> DataFrame:
    """Every city with at least one row: named stations, mean power, ultrafast rows,
    mean category weight and row count. Rows count whether named or not."""
    return enriched.groupBy("city").agg(
        F.count("station_name").alias("station_count"),
        F.avg("power_kw").alias("avg_power_kw"),
        F.count(F.when(F.col("charger_category") == F.lit(scoring.ULTRAFAST), 1)).alias("ultrafast_count"),
        F.avg(scoring.category_weight(F.col("charger_category"), weights)).alias("mean_weight"),
        F.count(F.lit(1)).alias("rows"),
    )


def city_station_count(enriched: DataFrame) -> DataFrame:
    """Named station rows per city, 0 where none is named."""
    return enriched.groupBy("city").agg(F.count("station_name").alias("station_count"))


def city_avg_power(enriched: DataFrame) -> DataFrame:
    """Mean parsed power per city, over all rows; null when no row has a power."""
    return enriched.groupBy("city").agg(F.avg("power_kw").alias("avg_power_kw"))


def city_ultrafast_count(enriched: DataFrame) -> DataFrame:
    """Rows with an ultrafast charger per city."""
    return enriched.groupBy("city").agg(
        F.count(F.when(F.col("charger_category") == F.lit(scoring.ULTRAFAST), 1)).alias("ultrafast_count")
    )


def city_quality_score(enriched: DataFrame, weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS) -> DataFrame:
    """Quality score of every city, named stations or not: mean weight scaled to 0-100."""
    return enriched.groupBy("city").agg(
        scoring.quality_from_mean_weight(
            F.avg(scoring.category_weight(F.col("charger_category"), weights)), weights
        ).alias("quality_score")
    )


def city_profile_from(aggregates: DataFrame) -> DataFrame:
    """Cities with a named station, with their profile columns."""
    return aggregates.where(F.col("station_count") > 0).select(*PROFILE_COLUMNS)


def city_profile(enriched: DataFrame) -> DataFrame:
    """One row per city with a named station: station count, mean power, ultrafast rows."""
    return city_profile_from(city_aggregates(enriched))


def dropped_cities(enriched: DataFrame) -> DataFrame:
    """Cities with rows but no named station, which get no scores."""
    return (
        enriched.groupBy("city")
        .agg(F.count("station_name").alias("named"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("named") == 0)
        .select("city", "rows")
    )


def station_count_bounds(profile: DataFrame) -> DataFrame:
    """Least and greatest station count over profiled cities (null when there are none)."""
    return profile.agg(
        F.min("station_count").alias("min_station_count"),
        F.max("station_count").alias("max_station_count"),
    )


def infra_score(profile: DataFrame) -> DataFrame:
    """Station count min-max scaled to 0-100 over all profiled cities."""
    profile = reliable_checkpoint(profile)
    lo = profile.select(F.min("station_count")).scalar()
    hi = profile.select(F.max("station_count")).scalar()
    return profile.select("city", "station_count", scoring.min_max_score(F.col("station_count"), lo, hi).alias("infra_score"))


def scores_from_aggregates(
    aggregates: DataFrame,
    weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS,
    alpha: float = scoring.ALPHA,
) -> DataFrame:
    """Profiled cities with infrastructure, quality and readiness scores.

    The infrastructure bounds are taken over the profiled cities only, and a
    city's quality covers all of its rows, named or not.
    """
    scoring.check_score_params(alpha=alpha)
    profiled = aggregates.where(F.col("station_count") > 0)
    lo = profiled.select(F.min("station_count")).scalar()
    hi = profiled.select(F.max("station_count")).scalar()
    infra = scoring.min_max_score(F.col("station_count"), lo, hi)
    quality = scoring.quality_from_mean_weight(F.col("mean_weight"), weights)
    return (
        profiled.select(*PROFILE_COLUMNS, infra.alias("infra_score"), quality.alias("quality_score"))
        .withColumn("readiness_score", scoring.blend(F.col("infra_score"), F.col("quality_score"), alpha))
    )


def city_scores(
    enriched: DataFrame,
    weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS,
    alpha: float = scoring.ALPHA,
) -> DataFrame:
    """Profile plus infrastructure, quality and readiness scores, 0-100, for every profiled city.

    Runs the per-city aggregation eagerly and checkpoints it (one row per city).
    """
    aggregates = reliable_checkpoint(city_aggregates(enriched, weights))
    return scores_from_aggregates(aggregates, weights, alpha)


def city_lookup(scores: DataFrame, city: str = "Jakarta") -> DataFrame:
    """The scores row of one city, matched exactly; scores stay those computed over all cities."""
    return scores.where(F.col("city") == F.lit(city))


def stations_in_city(enriched: DataFrame, city: str = "Jakarta") -> DataFrame:
    """Every enriched row of one city, matched exactly."""
    return enriched.where(F.col("city") == F.lit(city))


def sorted_cities(profile: DataFrame) -> DataFrame:
    """Profiled city names in code-point order with their 1-based position.

    Numbered by a distributed range sort, so no single task holds every city.
    """
    return number_rows(profile.select("city"), [F.col("city").asc()], "position").select("position", "city")


def city_category_mix(enriched: DataFrame, weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS) -> DataFrame:
    """Rows per (city, charger category), with the category's weight and its share of the city's rows."""
    pairs = enriched.groupBy("city", "charger_category").agg(F.count(F.lit(1)).alias("rows"))
    city_rows = F.sum("rows").over(Window.partitionBy("city"))
    return pairs.select(
        "city",
        "charger_category",
        scoring.category_weight(F.col("charger_category"), weights).cast("int").alias("weight"),
        "rows",
        (F.col("rows") / city_rows).alias("share"),
    )


def readiness_leaderboard(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with the highest readiness, ties by name; a top-k, not a full sort."""
    ranked = scores.where(F.col("readiness_score").isNotNull()).orderBy(
        F.col("readiness_score").desc(), F.col("city").asc()
    ).limit(n)
    w = Window.orderBy(F.col("readiness_score").desc(), F.col("city").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("position"),
        "city", "readiness_score", "infra_score", "quality_score", "station_count",
    )


def alpha_sensitivity(scores: DataFrame, steps: int = 10) -> DataFrame:
    """Readiness of each city under quantity weights 0.0, 0.1, ..., 1.0."""
    alphas = F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda i: i.cast("double") / F.lit(float(steps)))
    return (
        scores.select("city", "infra_score", "quality_score", F.explode(alphas).alias("alpha"))
        .select(
            "city",
            "alpha",
            scoring.round1(F.col("alpha") * F.col("infra_score") + (F.lit(1.0) - F.col("alpha")) * F.col("quality_score"))
            .alias("readiness"),
        )
    )


def approx_distinct_city_count(enriched: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """One-pass estimate of the number of cities with a named station.

    A theta sketch keeps every hash while it holds fewer than ``2**lg_nom_entries``
    entries, so counts below that (4,096 by default) are exact; above it the
    relative standard error is about ``1 / sqrt(2**lg_nom_entries)``, 1.6%.
    Sketches merge map-side, so only one small sketch per task is shuffled.
    """
    # The sketch skips empty strings, and the empty string is a city here, so every
    # value gets the same one-character prefix first (which keeps values distinct).
    keyed = F.concat(F.lit("c"), F.col("city"))
    return enriched.where(F.col("station_name").isNotNull()).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(keyed, lg_nom_entries)).cast("double").alias("city_count_estimate")
    )


def dataset_summary(stations: DataFrame, profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """Headline counts: register rows, profiled cities and catalog rows, as one row."""
    return stations.sparkSession.range(1).select(
        stations.select(F.count(F.lit(1))).scalar().alias("station_rows"),
        profile.select(F.count(F.lit(1))).scalar().alias("city_count"),
        catalog.select(F.count(F.lit(1))).scalar().alias("model_count"),
    )


def city_station_names(enriched: DataFrame) -> DataFrame:
    """Per city with a named station: named rows, distinct station names, and how many
    named rows repeat a name already counted (copies, re-issued versions, reused names).

    The distinct count runs in two aggregation phases (per city and name, then per
    city), both combined map-side, so a city holding most rows is no hot task.
    """
    return (
        enriched.where(F.col("station_name").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("station_count"), F.count_distinct("station_name").alias("distinct_names"))
        .withColumn("repeated_rows", F.col("station_count") - F.col("distinct_names"))
    )
