"""Property tests: score laws over generated inputs."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargeready.functions import scoring

prices = st.one_of(st.none(), st.floats(min_value=-100, max_value=5000, allow_nan=False).map(lambda x: round(x, 1)))
budgets = st.one_of(st.none(), st.floats(min_value=-50, max_value=3000, allow_nan=False).map(lambda x: round(x, 1)))


def _reference_budget_score(price, budget):
    if budget is None or price is None or not budget > 0:
        return None
    if price <= budget:
        return 100.0
    return float(np.rint(100 * math.exp(-2 * ((price - budget) / budget)) * 10) / 10)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(prices, budgets), min_size=1, max_size=40))
def test_budget_score_laws(spark, pairs):
    df = spark.createDataFrame(pairs, "price double, budget double")
    got = [r.s for r in df.select(scoring.budget_score(F.col("price"), F.col("budget")).alias("s")).collect()]
    for (p, b), s in zip(pairs, got):
        assert s == _reference_budget_score(p, b)
        assert s is None or 0.0 <= s <= 100.0
    # Never rising with price, never falling with budget.
    valid = [(p, b, s) for (p, b), s in zip(pairs, got) if s is not None]
    for p1, b1, s1 in valid:
        for p2, b2, s2 in valid:
            if b1 == b2 and p1 <= p2:
                assert s1 >= s2
            if p1 == p2 and b1 <= b2:
                assert s1 <= s2


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 1000)), min_size=1, max_size=40))
def test_round1_and_blend_match_numpy(spark, pairs):
    rows = [(a / 10, b / 10) for a, b in pairs]
    df = spark.createDataFrame(rows, "infra double, quality double")
    got = [r.x for r in df.select(scoring.blend(F.col("infra"), F.col("quality"), scoring.ALPHA).alias("x")).collect()]
    for (i, q), x in zip(rows, got):
        assert x == float(np.rint((0.6 * i + 0.4 * q) * 10) / 10)
        assert min(i, q) - 0.05 <= x <= max(i, q) + 0.05
