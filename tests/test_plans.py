"""Physical plans: no Python in the scoring path, pruned scans, no shuffle of the ranked product."""

from __future__ import annotations

from chargeready.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_plan_is_jvm_only_and_pruned(spark, sf001):
    plan = plan_of(jobs.enrich_stations(spark, sf001).groupBy("city").count())
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Only the three text columns the city measures need are read.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "operator" not in scan and "latitude" not in scan


def test_recommend_product_is_not_shuffled(spark, sf001):
    plan = plan_of(jobs.recommend_all(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan
    # The product is never repartitioned or sorted per request.
    after_join = plan.split("BroadcastNestedLoopJoin")[0]
    assert "Exchange" not in after_join and "Window" not in after_join


def test_feasibility_pairs_with_one_catalog_row(spark, sf001):
    plan = plan_of(jobs.feasibility(spark, sf001))
    assert "TakeOrderedAndProject" in plan or "limit" in plan.lower()


def test_city_aggregate_combines_before_the_shuffle(spark, sf001):
    from chargeready.operators import cities

    plan = plan_of(cities.city_aggregates(jobs.enrich_stations(spark, sf001)))
    exchange = plan.index("Exchange hashpartitioning(city")
    # The partial aggregate sits below (after, in the printed tree) the exchange: one row per city and task is shuffled.
    assert "partial_count" in plan[exchange:]
