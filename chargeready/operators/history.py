"""How stations and city scores changed as workbook versions arrived.

A workbook's versions are its distinct arrival times. Every version holds until the next one
of the same workbook, so each question about the past is one about periods of versions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.operators.stations import CELL_COLUMNS, enrich_stations


def version_periods(stations: DataFrame) -> DataFrame:
    """``workbook, received_at, version, replaced_at``: each version's number and the arrival of the next (null: none yet)."""
    order = Window.partitionBy("workbook").orderBy("received_at")
    return stations.select("workbook", "received_at").distinct().select(
        "workbook", "received_at", F.row_number().over(order).alias("version"), F.lead("received_at").over(order).alias("replaced_at")
    )


def station_history(stations: DataFrame) -> DataFrame:
    """Every state of every station row (workbook and sheet row), with the period in which it was valid.

    Successive versions with equal cells are one state. ``valid_to`` is null for the current states. ``change``
    is ``changed`` where the version before held the row with other cells, else ``added``. Copies count once and the order
    of arrival doesn't matter. Each row's versions are compared in one window, which is as long as its workbook has versions.
    """
    station = ["workbook", "sheet_row"]
    order = Window.partitionBy(*station).orderBy("version")
    rows = stations.select(*station, "received_at", F.struct(*CELL_COLUMNS).alias("cells")).distinct()
    rows = rows.join(version_periods(stations), ["workbook", "received_at"])
    rows = rows.withColumn("follows", F.coalesce(F.lag("version").over(order) == F.col("version") - 1, F.lit(False)))
    rows = rows.withColumn("same", F.col("follows") & F.lag("cells").over(order).eqNullSafe(F.col("cells")))
    rows = rows.withColumn("state", F.sum((~F.col("same")).cast("int")).over(order))
    first = F.min_by(F.struct("received_at", "follows", "cells"), "version").alias("first")
    states = rows.groupBy(*station, "state").agg(first, F.max_by("replaced_at", "version").alias("valid_to"))
    return states.select(
        *station, F.col("first.received_at").alias("valid_from"), "valid_to",
        F.when(F.col("first.follows"), "changed").otherwise("added").alias("change"), "first.cells.*",
    )


def readiness_history(stations: DataFrame, weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS, alpha: float = scoring.ALPHA) -> DataFrame:
    """City scores at the end of every month (UTC), each from the newest workbook versions received by then.

    Rows are first added up by city and period of validity; only these sums are repeated for the months they
    cover. ``readiness_change`` is null where the city had no scores in the month before.
    """
    scoring.check_score_params(alpha=alpha)

    def month(c):
        # Days are counted from the epoch: the session's time zone has no part in them.
        return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86_400).cast("int")), "month")

    end = stations.select(month(F.max("received_at"))).scalar()
    periods = version_periods(stations).select(
        "workbook", "received_at", month(F.col("received_at")).alias("first"), F.coalesce(F.add_months(month(F.col("replaced_at")), -1), end).alias("last")
    ).where("first <= last")
    rows = enrich_stations(stations.distinct().join(periods, ["workbook", "received_at"]))
    sums = rows.groupBy("city", "first", "last").agg(
        F.count("station_name").alias("named"), F.sum(scoring.category_weight(F.col("charger_category"), weights)).alias("weight"), F.count("*").alias("n")
    )
    months = sums.withColumn("month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    cities = months.groupBy("month", "city").agg(F.sum("named").alias("station_count"), (F.sum("weight") / F.sum("n")).alias("mean_weight")).where("station_count > 0")
    # One row per city and month: a month's cities fit in one window.
    within = Window.partitionBy("month")
    infra = scoring.min_max_score(F.col("station_count"), F.min("station_count").over(within), F.max("station_count").over(within))
    scores = cities.select("month", "city", "station_count", infra.alias("infra_score"), scoring.quality_from_mean_weight(F.col("mean_weight"), weights).alias("quality_score"))
    scores = scores.withColumn("readiness_score", scoring.blend(F.col("infra_score"), F.col("quality_score"), alpha))
    before = Window.partitionBy("city").orderBy("month")
    had_scores = F.lag("month").over(before) == F.add_months("month", -1)
    return scores.withColumn("readiness_change", F.when(had_scores, scoring.round1(F.col("readiness_score") - F.lag("readiness_score").over(before))))
