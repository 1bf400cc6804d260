"""Model recommendations and feasibility verdicts for a table of requests.

Ranking without a per-request sort
----------------------------------
Within one request the readiness score is fixed, the budget score never rises
with price, and rounding is monotone, so the final score never rises with
price. Ordering a request's rows by ``final_score DESC, price ASC`` (nulls
last, then model and source) is therefore the same as ordering the catalog by
``price ASC NULLS LAST, model, source``, and that order is identical for every
request. :func:`ranked_catalog` numbers the catalog once; the recommenders
pair requests with already-ranked rows, so the product is never shuffled or
sorted, and a top-k only needs the catalog's first k rows (a distributed
top-k) before pairing. :func:`chargeready.functions.scoring.check_score_params`
guards the parameter ranges this rests on.

Broadcasts and scalars
----------------------
The best catalog row (for verdicts, best models and the budget grid) is the
same for every request and is attached as a scalar subquery, with no join.
Only the full ranking pairs requests with the ranked catalog (or its top k
rows); that side is broadcast only after its row count is checked against
``broadcast_row_limit``, and a larger catalog is paired by Spark's partitioned
Cartesian product instead. City scores are broadcast to the request join after
a count check against ``CITY_BROADCAST_LIMIT``, else joined by a shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.functions.text import PY_SPACE, strip_space
from chargeready.operators.numbering import number_rows, running_totals
from chargeready.session import reliable_checkpoint

# Largest catalog, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
# Rows of the request x catalog product that one task should emit.
PRODUCT_ROWS_PER_TASK = 2_000_000
# Most cities, in rows, whose scores are broadcast to the request join.
CITY_BROADCAST_LIMIT = 1_000_000



def catalog_order() -> list:
    """Recommendation order of catalog rows: cheapest first, then model and source."""
    return [F.col("price").asc_nulls_last(), F.col("model").asc_nulls_last(), F.col("source").asc_nulls_last()]


RECOMMEND_COLUMNS = (
    "request_id", "city", "budget", "model", "price", "source", "budget_score", "final_score", "rank",
)
FEASIBILITY_COLUMNS = (
    "request_id", "city", "budget", "model", "price", "final_score", "infra_score", "readiness_score", "verdict",
)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; retried submissions are exact copies.

    Copies are identical in every column, so a plain ``distinct`` keeps one of
    each: a hash aggregate on the row, with no sort. A stream de-duplicates by
    request_id in its state store instead, remembering ids across batches.
    """
    if requests.isStreaming:
        return requests.dropDuplicates(["request_id"])
    return requests.distinct()


def spread_requests(requests: DataFrame, rows_per_request: int) -> DataFrame:
    """Distinct requests, hash-partitioned by request_id so that each task of a
    product with ``rows_per_request`` rows per request emits about
    ``PRODUCT_ROWS_PER_TASK`` rows.

    The product is many times larger than the request table, so the partition
    count follows the product, not the requests (which adaptive execution would
    coalesce into a few partitions). Copies are folded before any shuffle, so a request
    retried without end doesn't fill one task. The
    row count comes from the input table (Parquet answers it from file footers).
    Streams keep their own partitioning.
    """
    if requests.isStreaming:
        return dedupe_requests(requests)
    spark = requests.sparkSession
    n = requests.count()
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(n * max(rows_per_request, 1) / PRODUCT_ROWS_PER_TASK))
    return dedupe_requests(requests).repartition(parts, "request_id")


def request_intake(requests: DataFrame) -> DataFrame:
    """One row per request_id with its copy count and the form checks it fails.

    ``budget_off_form``: a budget outside 150-900 or off the step of 10.
    No request is dropped for failing a check.
    """
    b = F.col("budget")
    step_ok = F.abs(b - F.rint(b / F.lit(float(scoring.FORM_BUDGET_STEP))) * F.lit(float(scoring.FORM_BUDGET_STEP))) == 0
    # Copies are identical, so grouping by all columns keeps one row per request
    # with a hash aggregate, and counts the copies on the way.
    return (
        requests.groupBy("request_id", "city", "budget", "requested_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(
            "request_id", "city", "budget", "requested_at",
            F.col("city").isNull().alias("city_missing"),
            (b.isNull() | (b <= 0)).alias("budget_invalid"),
            (b.isNotNull() & ((b < scoring.FORM_BUDGET_MIN) | (b > scoring.FORM_BUDGET_MAX) | ~step_ok)).alias("budget_off_form"),
            "copies",
        )
    )


def request_city_scores(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Each distinct request whose city exactly equals a scored city, with that city's scores."""
    return dedupe_requests(requests).join(
        scores.select("city", "infra_score", "quality_score", "readiness_score"), "city"
    ).select("request_id", "city", "budget", "infra_score", "quality_score", "readiness_score")


def unmatched_requests(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct requests whose city has no scores, with the reason.

    ``no_city`` for a missing city; ``case_or_space`` when the city matches a
    scored city after trimming white space and folding case; else ``unknown_city``.
    """
    def norm(c):
        # Upper case first: letters such as the sharp s fold with their capital form. Without the
        # empty text between the two, the optimizer would drop the inner one.
        return F.lower(F.concat(F.upper(strip_space(c)), F.lit("")))

    unmatched = dedupe_requests(requests).join(scores.select("city"), "city", "left_anti")
    folded = scores.select(norm(F.col("city")).alias("folded")).distinct().withColumn("hit", F.lit(True))
    return (
        unmatched.withColumn("folded", norm(F.col("city")))
        .join(folded, "folded", "left")
        .select(
            "request_id", "city", "budget",
            F.when(F.col("city").isNull(), F.lit("no_city"))
            .when(F.col("hit"), F.lit("case_or_space"))
            .otherwise(F.lit("unknown_city")).alias("reason"),
        )
    )


def city_suggestions(unmatched: DataFrame, scores: DataFrame) -> DataFrame:
    """For every typed city name without an answer, the scored city with the fewest edits to it.

    Case and white space don't count. Among equally close cities the one with most stations wins, then the first
    by name. Missing and blank names get no row.

    The search goes in rounds with a growing number of edits, from 2 on. A name is compared only with cities whose length is that close to its own, and
    is done once a round finds a city, since all nearer ones are found in it too.
    """
    def plain(c):
        return F.regexp_replace(F.lower(strip_space(c)), PY_SPACE + "+", " ")

    typed = unmatched.groupBy("city").agg(F.count("*").alias("requests")).withColumn("typed", plain(F.col("city"))).where("typed != ''")
    cities = scores.select(F.col("city").alias("suggestion"), "station_count", plain(F.col("city")).alias("plain"))
    # Of equally close cities the one with the lowest position wins.
    cities = number_rows(cities.withColumn("length", F.length("plain")), [-F.col("station_count"), F.col("suggestion")])
    cities = reliable_checkpoint(cities.drop("station_count"))
    near = F.broadcast(cities) if _row_count(cities) <= BROADCAST_ROW_LIMIT else cities
    parts = int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, edits, found = reliable_checkpoint(typed.select("typed").distinct()), 2, []
    while not found or not (left.isEmpty() or cities.isEmpty()):
        lengths = F.explode(F.sequence(F.length("typed") - edits, F.length("typed") + edits)).alias("length")
        distance = F.levenshtein("typed", "plain", edits)
        # Distance and position in one number: its minimum is kept in place, so no task sorts or holds the pairs.
        rank = F.when(distance >= 0, F.shiftleft(distance.cast("long"), 32) + F.col("position"))
        best = left.repartition(parts, "typed").select("typed", lengths).join(near, "length").groupBy("typed").agg(F.min(rank).alias("best"))
        found.append(reliable_checkpoint(best.where("best is not null")))
        left, edits = reliable_checkpoint(left.join(found[-1], "typed", "left_anti")), edits * 2
    nearest = reduce(DataFrame.union, found).select("typed", F.shiftright("best", 32).cast("int").alias("distance"), (F.col("best") % (1 << 32)).cast("int").alias("position"))
    return typed.join(nearest, "typed").join(cities, "position").select("city", "requests", "suggestion", "distance")


def _row_count(df: DataFrame) -> int:
    # The proven size of a side that may be broadcast; callers compare it with their limit.
    return df.count()


def ranked_catalog(
    catalog: DataFrame, top_k: int | None = None, broadcast_row_limit: int = BROADCAST_ROW_LIMIT
) -> tuple[DataFrame, bool, int]:
    """The catalog numbered 1..n in recommendation order, whether it may be broadcast,
    and an upper bound of its rows per request.

    With ``top_k`` only its first k rows are kept, found by a distributed top-k.
    The numbering window runs on one partition only when the numbered rows are
    at most ``broadcast_row_limit``; a larger catalog is numbered by a
    distributed range sort.
    """
    order = Window.orderBy(*catalog_order())
    cols = catalog.select("model", "price", "source")
    if top_k is not None:
        if top_k < 1:
            raise ValueError(f"top_k must be at least 1, got {top_k}")
        if top_k <= broadcast_row_limit:
            head = cols.orderBy(*catalog_order()).limit(top_k)
            return head.withColumn("rank", F.row_number().over(order)), True, top_k
    n = _row_count(cols)
    if n <= broadcast_row_limit:
        ranked = cols.withColumn("rank", F.row_number().over(order))
        if top_k is not None:
            ranked = ranked.where(F.col("rank") <= top_k)
        return ranked, True, n
    ranked = number_rows(cols, catalog_order(), "rank")
    if top_k is not None:
        ranked = ranked.where(F.col("rank") <= top_k)
    return ranked, False, n


def _scores_side(scores: DataFrame, *cols: str) -> DataFrame:
    # City scores are one row per city: broadcast them when their count is within bounds,
    # else leave the join to a shuffle.
    side = scores.select("city", *cols)
    return F.broadcast(side) if _row_count(scores) <= CITY_BROADCAST_LIMIT else side


def best_catalog_row(catalog: DataFrame) -> Column:
    """The first catalog row in recommendation order, as a struct (model, price,
    source); null for an empty catalog. A scalar subquery: computed once by a
    distributed top-1 and inlined, so no join is needed to attach it."""
    top = catalog.select("model", "price", "source").orderBy(*catalog_order()).limit(1)
    return top.select(F.struct("model", "price", "source")).scalar()


def _pair(requests: DataFrame, ranked: DataFrame, can_broadcast: bool) -> DataFrame:
    return requests.crossJoin(F.broadcast(ranked) if can_broadcast else ranked)


def recommend(
    requests: DataFrame,
    scores: DataFrame,
    catalog: DataFrame,
    beta: float = scoring.BETA,
    decay: float = scoring.DECAY,
    top_k: int | None = None,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Every catalog row (or the top ``top_k``) scored and ranked for every request.

    Copies of a request count once; a request whose city is not exactly a scored
    city gives no rows. ``rank`` numbers each request's rows from 1.
    """
    scoring.check_score_params(beta=beta, decay=decay)
    ranked, can_broadcast, per_request = ranked_catalog(catalog, top_k, broadcast_row_limit)
    matched = spread_requests(requests, per_request).select("request_id", "city", "budget").join(
        _scores_side(scores, "readiness_score"), "city"
    )
    pairs = _pair(matched, ranked, can_broadcast)
    budget_score = scoring.budget_score(F.col("price"), F.col("budget"), decay)
    return (
        pairs.withColumn("budget_score", budget_score)
        .withColumn("final_score", scoring.blend(F.col("readiness_score"), F.col("budget_score"), beta))
        .select(*RECOMMEND_COLUMNS)
    )


def recommend_top_k(requests: DataFrame, scores: DataFrame, catalog: DataFrame, k: int = 3, **kw) -> DataFrame:
    """The k best-ranked rows of every request, ranked over the whole catalog."""
    return recommend(requests, scores, catalog, top_k=k, **kw)


def recommendation_report(recommendations: DataFrame) -> DataFrame:
    """Recommendations in the display shape: model, price, budget score, final score, price source."""
    return recommendations.select("request_id", "rank", "model", "price", "budget_score", "final_score", "source")


def best_model(
    requests: DataFrame, scores: DataFrame, catalog: DataFrame, beta: float = scoring.BETA, decay: float = scoring.DECAY
) -> DataFrame:
    """The rank-1 catalog row of every answerable request, with its final score.

    The rank-1 row is the same for every request, so it is attached as a scalar.
    """
    scoring.check_score_params(beta=beta, decay=decay)
    matched = spread_requests(requests, 1).select("request_id", "city", "budget").join(
        _scores_side(scores, "readiness_score"), "city"
    )
    final = scoring.blend(
        F.col("readiness_score"), scoring.budget_score(F.col("price"), F.col("budget"), decay), beta
    )
    return (
        matched.withColumn("best", best_catalog_row(catalog))
        .where(F.col("best").isNotNull())
        .select("request_id", "budget", "readiness_score", "best.model", "best.price", "best.source")
        .withColumn("final_score", final)
        .select("request_id", "model", "price", "source", "final_score")
    )


def feasibility(
    requests: DataFrame,
    scores: DataFrame,
    catalog: DataFrame,
    beta: float = scoring.BETA,
    decay: float = scoring.DECAY,
) -> DataFrame:
    """Per answerable request: the best model, its final score, the city's scores and a verdict.

    The best catalog row is the same for every request, so it is attached as a
    scalar (no join); an empty catalog gives no rows.
    """
    scoring.check_score_params(beta=beta, decay=decay)
    matched = spread_requests(requests, 1).select("request_id", "city", "budget").join(
        _scores_side(scores, "infra_score", "readiness_score"), "city"
    )
    best = best_catalog_row(catalog)
    final = scoring.blend(
        F.col("readiness_score"), scoring.budget_score(F.col("price"), F.col("budget"), decay), beta
    )
    return (
        matched.withColumn("best", best)
        .where(F.col("best").isNotNull())
        .select("request_id", "city", "budget", "best.model", "best.price", "infra_score", "readiness_score")
        .withColumn("final_score", final)
        .withColumn("verdict", scoring.verdict(F.col("final_score")))
        .select(*FEASIBILITY_COLUMNS)
    )


def verdict_counts_by_city(verdicts: DataFrame) -> DataFrame:
    """Feasibility verdicts counted per requested city."""
    def n(label):
        return F.count(F.when(F.col("verdict") == F.lit(label), 1))

    high, mid = (label for _, label in scoring.VERDICT_BANDS)
    return verdicts.groupBy("city").agg(
        F.count(F.lit(1)).alias("requests"),
        n(high).alias("sangat_layak"),
        n(mid).alias("layak_dengan_catatan"),
        n(scoring.VERDICT_LOW).alias("belum_layak"),
    )


def best_model_share(best: DataFrame) -> DataFrame:
    """How many requests each rank-1 catalog row wins, and its share of all answered requests.

    ``best`` holds one rank-1 row per answered request (see :func:`best_model`).
    The winners are few; they are checkpointed so the total is summed from them
    rather than by a second pass over the requests.
    """
    winners = reliable_checkpoint(
        best.groupBy("model", "price", "source").agg(F.count(F.lit(1)).alias("requests"))
    )
    total = winners.select(F.sum("requests")).scalar()
    return winners.withColumn("share", F.col("requests") / total)


def form_budgets() -> Column:
    """The request form's budgets as an array column, 150 to 900 in steps of 10."""
    return F.sequence(
        F.lit(scoring.FORM_BUDGET_MIN), F.lit(scoring.FORM_BUDGET_MAX), F.lit(scoring.FORM_BUDGET_STEP)
    )


def city_budget_grid(
    scores: DataFrame,
    catalog: DataFrame,
    beta: float = scoring.BETA,
    decay: float = scoring.DECAY,
) -> DataFrame:
    """For every scored city and form budget: the best model, its final score and the verdict.

    Each city row is exploded into the 76 form budgets; the best catalog row is
    attached as a scalar. An empty catalog gives no rows.
    """
    scoring.check_score_params(beta=beta, decay=decay)
    grid = (
        scores.select("city", "readiness_score", F.explode(form_budgets()).alias("budget"))
        .withColumn("budget", F.col("budget").cast("double"))
        .withColumn("best", best_catalog_row(catalog))
        .where(F.col("best").isNotNull())
        .select("city", "readiness_score", "budget", "best.model", "best.price")
    )
    final = scoring.blend(
        F.col("readiness_score"), scoring.budget_score(F.col("price"), F.col("budget"), decay), beta
    )
    return (
        grid.withColumn("final_score", final)
        .select("city", "budget", "model", "price", "final_score", scoring.verdict(F.col("final_score")).alias("verdict"))
    )


def min_viable_budget(grid: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Per city, the least form budget with a viable verdict, and with the best verdict.

    With ``scores``, every scored city gets a row, with null budgets where the
    grid has none (an empty catalog gives an empty grid).
    """
    high, mid = (label for _, label in scoring.VERDICT_BANDS)
    found = grid.groupBy("city").agg(
        F.min(F.when(F.col("verdict").isin(high, mid), F.col("budget"))).alias("viable_budget"),
        F.min(F.when(F.col("verdict") == F.lit(high), F.col("budget"))).alias("very_viable_budget"),
    )
    if scores is None:
        return found
    return scores.select("city").join(found, "city", "left")


def affordable_model_counts(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct request: catalog rows priced within budget, and the cheapest catalog price.

    Distinct budgets and prices are put into one order, prices first where equal, and
    a running count of catalog rows over it gives each budget its number. No pairs are made.
    """
    reqs = dedupe_requests(requests).select("request_id", "budget")
    prices = catalog.where(F.col("price").isNotNull()).groupBy("price").agg(F.count(F.lit(1)).alias("rows"))
    cheapest = prices.select(F.min("price")).scalar()
    valid = F.col("budget").isNotNull() & (F.col("budget") > 0)
    budgets = reqs.where(valid).select("budget").distinct()

    def point(value: str, is_budget: int, rows: Column) -> list[Column]:
        return [F.struct(F.col(value).alias("value"), F.lit(is_budget).alias("is_budget")).alias("at"), rows.cast("long").alias("rows"), F.lit(0).alias("all")]

    points = prices.select(*point("price", 0, F.col("rows"))).union(budgets.select(*point("budget", 1, F.lit(0))))
    counts = running_totals(points, "all", "at", "rows").where("at.is_budget = 1").select(F.col("at.value").alias("budget"), F.col("cum").alias("n"))
    return reqs.join(counts, "budget", "left").select(
        "request_id", "budget", F.when(valid, F.col("n")).cast("long").alias("affordable"), cheapest.alias("cheapest_price")
    )


def budget_scores(
    requests: DataFrame, catalog: DataFrame, decay: float = scoring.DECAY,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """The budget score of every distinct (requested budget, catalog price) pair."""
    scoring.check_score_params(decay=decay)
    budgets = requests.where(F.col("budget").isNotNull()).select("budget").distinct()
    prices = catalog.where(F.col("price").isNotNull()).select("price").distinct()
    n = _row_count(prices)
    pairs = budgets.crossJoin(F.broadcast(prices) if n <= broadcast_row_limit else prices)
    return pairs.select("budget", "price", scoring.budget_score(F.col("price"), F.col("budget"), decay).alias("budget_score"))


def request_demand_by_city(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Per typed city (null as one): distinct requests, whether it has scores, its
    readiness, and the lower median budget.

    The median is exact and distributed: budgets are first counted per
    (city, budget), map-side combined, and running counts are taken over a range
    partitioning of those pairs, so even a city holding most requests is spread
    over many tasks.
    """
    reqs = dedupe_requests(requests)
    counts = reliable_checkpoint(reqs.groupBy("city", "budget").agg(F.count(F.lit(1)).alias("c")))
    per_city = counts.groupBy("city").agg(F.sum("c").alias("requests"))
    medians = (
        running_totals(counts.where(F.col("budget").isNotNull()), "city", "budget", "c")
        .where(F.col("cum") * 2 >= F.col("total"))
        .groupBy("city")
        .agg(F.min("budget").alias("median_budget"))
        .withColumnRenamed("city", "median_city")
    )
    scored = scores.select("city", "readiness_score").withColumn("matched", F.lit(True))
    return (
        per_city.join(medians, per_city["city"].eqNullSafe(medians["median_city"]), "left")
        .join(scored, "city", "left")
        .select(
            "city", "requests",
            F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
            "readiness_score", "median_budget",
        )
    )
