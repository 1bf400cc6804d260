"""Requests whose verdict is another one today, because the station register has changed since.

A city's scores at a past moment depend on its own stations then and on the least and greatest station counts of all cities
then. Moments are numbered by the arrivals of workbook versions. Each city has a state from one of its changes
to the next. The bounds come from the same periods: each is split into a few periods of standard lengths, every such length
keeps its least and greatest count, and a moment reads the few that cover it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.operators.history import version_periods
from chargeready.operators.numbering import running_totals
from chargeready.operators.recommend import best_catalog_row, dedupe_requests
from chargeready.operators.stations import enrich_stations
from chargeready.session import reliable_checkpoint

STATE = ("named", "weight", "rows")


def moment_numbers(arrivals: DataFrame, times: DataFrame) -> DataFrame:
    """``at, moment``: for each of the distinct ``times``, how many of the distinct ``arrivals`` were not later. Both have a column ``at``."""
    both = arrivals.distinct().select("at", F.lit(1).alias("arrival")).union(times.distinct().select("at", F.lit(0)))
    order = both.select(F.struct("at", (1 - F.col("arrival")).alias("asks")).alias("place"), F.col("arrival").cast("long").alias("arrival"), F.lit(0).alias("all"))
    return running_totals(order, "all", "place", "arrival").where("place.asks = 1").select(F.col("place.at").alias("at"), F.col("cum").cast("long").alias("moment"))


def city_states(stations: DataFrame, numbers: DataFrame, weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS) -> DataFrame:
    """``city, moment, until, named, weight, rows``: the sums over a city's current station rows, from one of its changes to before the next (null: still)."""
    enriched = enrich_stations(stations.distinct().join(version_periods(stations), ["workbook", "received_at"]))
    sums = enriched.groupBy("city", "received_at", "replaced_at").agg(
        F.count("station_name").alias("named"), F.sum(scoring.category_weight(F.col("charger_category"), weights)).alias("weight"), F.count("*").alias("rows")
    )
    # A version's rows come with it and go with the next version of its workbook.
    steps = F.array(F.struct(F.col("received_at").alias("at"), *STATE), F.struct(F.col("replaced_at").alias("at"), *((-F.col(c)).alias(c) for c in STATE)))
    changes = sums.select("city", F.inline(steps)).where("at is not null").groupBy("city", "at").agg(*(F.sum(c).alias(c) for c in STATE))
    # As many rows for a city as versions that touch it.
    order = Window.partitionBy("city").orderBy("moment")
    numbered = changes.join(numbers, "at")
    return numbered.select("city", "moment", F.lead("moment").over(order).alias("until"), *(F.sum(c).over(order).alias(c) for c in STATE))


def _standard_periods(first: Column, end: Column, levels: int) -> Column:
    """The moments from ``first`` to before ``end`` as a few aligned periods of lengths 1, 2, 4, ..., two of each length at most."""
    parts = []
    for k in range(levels + 1):
        a, b = F.shiftright(first + (1 << k) - 1, k), F.shiftright(end, k)
        period = lambda n, k=k: F.struct(F.lit(k).alias("level"), n.alias("period"))
        parts += [F.when((a < b) & (a % 2 == 1), period(a)), F.when((a < b) & (b % 2 == 1), period(b - 1))]
    return F.array_compact(F.array(*parts))


def bounds_by_moment(states: DataFrame, moments: DataFrame, last: int) -> DataFrame:
    """``moment, low, high``: the least and greatest number of named stations over all cities that had one at each of the ``moments``."""
    levels = max(last, 1).bit_length()
    held = states.where("named > 0").select("named", F.inline(_standard_periods(F.col("moment"), F.coalesce("until", F.lit(last + 1)), levels)))
    extremes = held.groupBy("level", "period").agg(F.min("named").alias("low"), F.max("named").alias("high"))
    covering = F.array(*(F.struct(F.lit(k).alias("level"), F.shiftright("moment", k).alias("period")) for k in range(levels + 1)))
    asked = moments.select("moment").distinct().select("moment", F.inline(covering))
    return asked.join(extremes, ["level", "period"]).groupBy("moment").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def _readiness(weights: Mapping[str, int], alpha: float) -> Column:
    infra = scoring.min_max_score(F.col("named"), F.col("low"), F.col("high"))
    return scoring.blend(infra, scoring.quality_from_mean_weight(F.col("weight") / F.col("rows"), weights), alpha)


def readiness_at(states: DataFrame, wanted: DataFrame, last: int, weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS, alpha: float = scoring.ALPHA) -> DataFrame:
    """``city, moment, readiness`` for those of the distinct ``wanted`` (``city, moment``) at which the city had a named station."""
    # Questions are put into the city's row of states, after a state of the same moment, and each takes the latest one.
    asked = wanted.select("city", "moment", F.lit(1).alias("asks"), *(F.lit(None).cast("long").alias(c) for c in STATE))
    line = states.select("city", "moment", F.lit(0).alias("asks"), *STATE).union(asked)
    order = Window.partitionBy("city").orderBy("moment", "asks")
    found = line.select("city", "moment", "asks", *(F.last(c, True).over(order).alias(c) for c in STATE)).where("asks = 1 and named > 0")
    return found.join(bounds_by_moment(states, wanted, last), "moment").select("city", "moment", _readiness(weights, alpha).alias("readiness"))


def verdict_changes(stations: DataFrame, catalog: DataFrame, requests: DataFrame, beta: float = scoring.BETA, decay: float = scoring.DECAY) -> DataFrame:
    """Requests with another verdict now than when they were made, one row each, with both readiness scores and verdicts.

    ``stations`` holds every workbook version ever received. At any moment the newest version of each workbook counts. A
    verdict is null while the request's city has no scores. ``improved`` tells whether the new verdict stands higher, null being lowest.
    """
    scoring.check_score_params(beta=beta, decay=decay)
    asked = reliable_checkpoint(dedupe_requests(requests).select("request_id", "city", "budget", "requested_at"))
    arrivals = stations.select(F.col("received_at").alias("at")).distinct()
    numbers = reliable_checkpoint(moment_numbers(arrivals, arrivals.union(asked.select("requested_at"))))
    last = numbers.agg(F.max("moment")).first()[0] or 0
    states = reliable_checkpoint(city_states(stations, numbers))
    asked = asked.join(numbers, F.col("requested_at") == F.col("at"), "left").drop("at")
    moments = asked.select("city", F.explode(F.array("moment", F.lit(last).cast("long"))).alias("moment")).where("city is not null").distinct()
    known = reliable_checkpoint(readiness_at(states, moments, last))

    then = known.select("city", "moment", F.col("readiness").alias("readiness_then"), F.lit(True).alias("scored_then"))
    now = known.where(F.col("moment") == last).select("city", F.col("readiness").alias("readiness_now"), F.lit(True).alias("scored_now"))
    both = asked.join(then, ["city", "moment"], "left").join(now, "city", "left").withColumn("best", best_catalog_row(catalog))
    fits = scoring.budget_score(F.col("best.price"), F.col("budget"), decay)
    verdicts = {f"verdict_{w}": F.when(F.col(f"scored_{w}") & F.col("best").isNotNull(), scoring.verdict(scoring.blend(F.col(f"readiness_{w}"), fits, beta))) for w in ("then", "now")}
    changed = both.withColumns(verdicts).where(~F.col("verdict_then").eqNullSafe(F.col("verdict_now")))
    return changed.select(
        "request_id", "city", "budget", "readiness_then", "readiness_now", "verdict_then", "verdict_now",
        (scoring.verdict_rank(F.col("verdict_now")) > scoring.verdict_rank(F.col("verdict_then"))).alias("improved"),
    )
