"""Score arithmetic as column expressions, with the model's default constants.

Each score is rounded to one decimal before the next score uses it, and the
rounding is half-to-even after scaling by ten (``rint(x * 10) / 10``). Spark's
``round`` rounds half up on the decimal value and ``bround`` on the exact
decimal, and both differ from this on many one-decimal inputs, so neither is used.
Divisions that can meet a zero use ``try_divide``, which gives null instead of
an error or NaN.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality weight of each charger category; any other category, or none, weighs 1.
CATEGORY_WEIGHTS: dict[str, int] = {"standard": 1, "medium": 2, "fast": 4, "ultrafast": 8}
# Share of the quantity (infrastructure) score in the readiness score.
ALPHA = 0.6
# Decay rate of the budget score above budget.
DECAY = 2.0
# Share of the readiness score in the final score.
BETA = 0.5
# Verdict bands on the final score, both bounds inclusive, best band first.
VERDICT_BANDS: tuple[tuple[float, str], ...] = ((75.0, "Sangat Layak"), (50.0, "Layak dengan Catatan"))
VERDICT_LOW = "Belum Layak"
# The request form's budgets, million rupiah: 150 to 900 in steps of 10.
FORM_BUDGET_MIN, FORM_BUDGET_MAX, FORM_BUDGET_STEP = 150, 900, 10
# The category whose rows count as ultrafast chargers.
ULTRAFAST = "ultrafast"


def round1(x: Column) -> Column:
    """Round to one decimal, ties to even after scaling by ten."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def category_weight(category: Column, weights: Mapping[str, int] = CATEGORY_WEIGHTS) -> Column:
    """Quality weight of a charger category; an unknown or missing category weighs 1."""
    expr = None
    for name, w in weights.items():
        cond = category == F.lit(name)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.otherwise(F.lit(1))


def quality_from_mean_weight(mean_weight: Column, weights: Mapping[str, int] = CATEGORY_WEIGHTS) -> Column:
    """Mean category weight scaled to 0-100 by the largest configured weight."""
    w_max = float(max(weights.values()))
    return round1(mean_weight / F.lit(w_max) * F.lit(100.0))


def min_max_score(n: Column, lo: Column, hi: Column) -> Column:
    """``round1((n - lo) / (hi - lo) * 100)``; null when ``hi == lo``."""
    return round1(F.try_divide((n - lo).cast("double"), (hi - lo).cast("double")) * F.lit(100.0))


def blend(a: Column, b: Column, share_a: float) -> Column:
    """``round1(share_a * a + (1 - share_a) * b)``; null when either input is null."""
    return round1(F.lit(float(share_a)) * a + F.lit(1.0 - float(share_a)) * b)


def budget_score(price: Column, budget: Column, decay: float = DECAY) -> Column:
    """How well a price fits a budget: 100 within budget, else exponential decay.

    ``round1(100 * exp(-decay * (price - budget) / budget))`` above budget. Null
    when the budget is null or not positive, or the price is null.
    """
    over = F.try_divide(price - budget, budget)
    decayed = round1(F.lit(100.0) * F.exp(F.lit(-float(decay)) * over))
    return F.when(budget > 0, F.when(price <= budget, F.lit(100.0)).otherwise(decayed))


def verdict(final_score: Column) -> Column:
    """Viability band of a final score; a null score is in the lowest band."""
    expr = None
    for bound, label in VERDICT_BANDS:
        cond = final_score >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(VERDICT_LOW))


def verdict_rank(verdict: Column) -> Column:
    """Where a verdict stands: 0 for none, then 1 for the lowest band and so on."""
    order = [VERDICT_LOW, *(label for _, label in reversed(VERDICT_BANDS))]
    return F.coalesce(F.array_position(F.array(*(F.lit(v) for v in order)), verdict), F.lit(0))


def check_score_params(alpha: float = ALPHA, beta: float = BETA, decay: float = DECAY) -> None:
    """Reject parameters under which the ranking would stop being by price.

    With ``decay >= 0`` the budget score never rises with price, and with
    ``0 <= beta <= 1`` the final score never rises with it either, so every
    request ranks the catalog in the same order. The recommenders rely on that.
    """
    if not (0.0 <= alpha <= 1.0):
        raise ValueError(f"alpha must lie in [0, 1], got {alpha}")
    if not (0.0 <= beta <= 1.0):
        raise ValueError(f"beta must lie in [0, 1], got {beta}")
    if decay < 0:
        raise ValueError(f"decay must not be negative, got {decay}")
