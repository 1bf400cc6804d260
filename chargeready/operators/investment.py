"""How many ultrafast stations each city lacks for an affordable car to be very viable there."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.operators.cities import city_aggregates, scores_from_aggregates
from chargeready.operators.recommend import best_catalog_row, dedupe_requests
from chargeready.session import reliable_checkpoint


def readiness_with(added: Column, weights: Mapping[str, int], alpha: float) -> Column:
    """A city's readiness with so many more ultrafast stations.

    The bounds of the infrastructure score move with it: ``low`` and ``high`` are those of the other cities, and the city's own count may lie outside.
    """
    stations = F.col("station_count") + added
    infra = scoring.min_max_score(stations, F.least("low", stations), F.greatest("high", stations))
    # A sum of whole weights: rounding takes back what the division left.
    mean = (F.rint(F.col("mean_weight") * F.col("rows")) + F.lit(weights[scoring.ULTRAFAST]) * added) / (F.col("rows") + added)
    return scoring.blend(infra, scoring.quality_from_mean_weight(mean, weights), alpha)


def charger_investment(
    enriched: DataFrame, catalog: DataFrame, requests: DataFrame, weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS,
    alpha: float = scoring.ALPHA, beta: float = scoring.BETA, decay: float = scoring.DECAY,
) -> DataFrame:
    """For every scored city ``stations_needed``, the readiness that they bring, and how many requests for it would get a better verdict.

    ``stations_needed`` is the least number of new ultrafast stations in this city alone with which a car within budget is very viable. It's found by halving, since
    what is viable stays so with more stations. It's null if no number does, as with a single city.
    """
    scoring.check_score_params(alpha, beta, decay)
    totals = reliable_checkpoint(city_aggregates(enriched, weights))
    scores = scores_from_aggregates(totals, weights, alpha).select("city", "readiness_score")
    profiled = totals.where("station_count > 0").select("city", "station_count", "mean_weight", "rows")

    def of_others(best, other, name: str) -> Column:
        """The bound over all other cities: the second one for a city that alone has the first."""
        counts = profiled.groupBy("station_count").agg(F.count("*").alias("cities"))
        first = profiled.select(best("station_count")).scalar()
        alone = counts.where(F.col("station_count") == first).select("cities").scalar() == 1
        second = counts.where(other(F.col("station_count"), first)).select(best("station_count")).scalar()
        return F.when(alone & (F.col("station_count") == first), second).otherwise(first).alias(name)

    bounded = profiled.select("*", of_others(F.min, lambda n, first: n > first, "low"), of_others(F.max, lambda n, first: n < first, "high"))
    bounded = reliable_checkpoint(bounded)
    top = F.lit(scoring.VERDICT_BANDS[0][0])

    def enough(added: Column) -> Column:
        return F.coalesce(scoring.blend(readiness_with(added, weights, alpha), F.lit(100.0), beta) >= top, F.lit(False))

    def halve(span: Column, _: Column) -> Column:
        middle = F.shiftright(span["low"] + span["high"], 1)
        found = enough(middle)
        return F.when(span["low"] >= span["high"], span).otherwise(
            F.struct(F.when(found, span["low"]).otherwise(middle + 1).alias("low"), F.when(found, middle).otherwise(span["high"]).alias("high"))
        )

    # With more stations than any other city, infrastructure is at 100.
    most = F.greatest(F.col("high") - F.col("station_count") + 1, F.lit(0).cast("long"))
    steps = F.sequence(F.lit(1), F.ceil(F.log2(most + 2)).cast("int") + 1)
    span = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("low"), most.alias("high")), halve)
    needed = bounded.where("high is not null").withColumn("added", span["low"]).where(enough(F.col("added")))
    needed = needed.select("city", F.col("added").alias("stations_needed"), readiness_with(F.col("added"), weights, alpha).alias("readiness_after"))
    plan = reliable_checkpoint(scores.join(needed, "city", "left"))

    fits = scoring.budget_score(F.col("best.price"), F.col("budget"), decay)
    rank = [scoring.verdict_rank(scoring.verdict(scoring.blend(F.col(c), fits, beta))) for c in ("readiness_after", "readiness_score")]
    budgets = dedupe_requests(requests).groupBy("city", "budget").agg(F.count_distinct("request_id").alias("requests"))
    asked = budgets.join(plan.where("stations_needed > 0"), "city").withColumn("best", best_catalog_row(catalog)).where(F.col("best").isNotNull() & (rank[0] > rank[1]))
    improved = asked.groupBy("city").agg(F.sum("requests").alias("improved"))
    return plan.join(improved, "city", "left").select("city", "readiness_score", "stations_needed", "readiness_after", F.coalesce("improved", F.lit(0)).cast("long").alias("requests_improved"))
