"""Mix a corpus to target weights when documents belong to several domains to a degree.

A naive Bayes classifier, learned from a labelled table, gives every document a posterior
over domains. How far it may trust its words is settled on labels that it hasn't learned from. Then a nonnegative rate for each document is fitted by projected gradient
descent, so that the expected tokens of each domain match the targets.
"""

from __future__ import annotations

import json
import math
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeready.llm.frames import broadcast_if_small, without
from chargeready.session import reliable_checkpoint

BUCKETS = 1 << 16
# A word's weight counts only if its share in a domain differs from the rest by so many standard errors.
SIGNIFICANCE = 5.0
# One labelled document in so many is kept from the classifier, to settle how much its words count.
HELD_OUT = 5
TRUST = [2.0 ** (k / 2) for k in range(-6, 7)]
# A domain's share may be off by so much before a warning says so.
SHARE_TOLERANCE = 0.002


def words(text: Column) -> Column:
    """The parts of a text between white space; the first and the last may be empty. A null text has one empty part."""
    return F.split(F.coalesce(text, F.lit("")), r"\s+")


def word_buckets(words: Column) -> Column:
    """The distinct hash buckets of the words of a text."""
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def domain_weights(labelled: DataFrame, domains: list[str], text_col: str = "text", domain_col: str = "domain") -> DataFrame:
    """The telling word buckets with their log-odds ``w0, w1, ...`` for each domain, and a last row, without a bucket, of log priors.

    Counts cover all labelled rows whose domain is one of ``domains``; there are at most ``BUCKETS`` + 1 rows.
    """
    rows = labelled.where(F.col(domain_col).isin(domains)).select(F.col(domain_col).alias("d"), word_buckets(words(F.col(text_col))).alias("b"))
    seen = rows.select("d", F.explode_outer("b").alias("b")).groupBy("b").agg(*(F.count(F.when(F.col("d") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains)))
    sizes = rows.groupBy().agg(*(F.count(F.when(F.col("d") == d, 1)).cast("double").alias(f"m{k}") for k, d in enumerate(domains))).first()
    total = sum(sizes) or 0.0
    n = sum((F.col(f"n{k}") for k in range(len(domains))), F.lit(0.0))
    logs = []
    for k, m in enumerate(sizes):
        # Documents with the bucket inside the domain and outside it.
        inside, outside = (F.col(f"n{k}") + 0.5) / (m + 1), (n - F.col(f"n{k}") + 0.5) / (total - m + 1)
        pooled = (n + 0.5) / (total + 1)
        error = F.sqrt(pooled * (1 - pooled) * (1 / (m + 1) + 1 / (total - m + 1)))
        logs.append(F.when(F.abs(inside - outside) > SIGNIFICANCE * error, F.log(inside / outside)).otherwise(0.0).alias(f"w{k}"))
    telling = seen.where("b is not null").select("b", *logs).where(" or ".join(f"w{k} != 0" for k in range(len(domains))))
    prior = [F.lit(math.log((m + 1) / (total + len(domains)))).alias(f"w{k}") for k, m in enumerate(sizes)]
    return telling.union(labelled.sparkSession.range(1).select(F.lit(None).cast("int").alias("b"), *prior))


def constant_array(values: list[float]) -> Column:
    """A long array as one constant of the plan."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def domain_odds(docs: DataFrame, weights: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, tokens, odds, prior)``: the words of each text, what they say for each domain, in their order, and the log priors.

    That is the cube root of the summed cubes of the words' log-odds: the words of a text are not independent, and one that
    only a single domain uses must not drown in many that are slightly commoner there. It is 0 for a text without a telling word.
    """
    prior, table = [0.0] * len(domains), [[0.0] * BUCKETS for _ in domains]
    for bucket, *logs in weights.collect():
        for k, x in enumerate(logs):
            if bucket is None:
                prior[k] = x
            else:
                table[k][bucket] = x**3
    arrays = [constant_array(t) for t in table]
    telling = constant_array([float(any(t[b] for t in table)) for b in range(BUCKETS)])

    def odds(k: int) -> Column:
        return F.aggregate("b", F.lit(0.0), lambda total, b: total + F.get(arrays[k], b))

    rows = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("w"))
    tokens = F.greatest(F.lit(0), F.size("w") - (F.element_at("w", 1) == "").cast("int") - (F.element_at("w", -1) == "").cast("int"))
    rows = rows.select("doc_id", tokens.cast("long").alias("tokens"), F.filter(word_buckets(F.col("w")), lambda b: F.get(telling, b) > 0).alias("b"))
    return rows.select("doc_id", "tokens", F.array(*(F.cbrt(odds(k)) for k in range(len(domains)))).alias("odds"), F.array(*map(F.lit, prior)).alias("prior"))


def posterior(trust: Column) -> Column:
    """The probability of each domain, with the odds of the words taken ``trust`` times."""
    s = F.zip_with("odds", "prior", lambda x, y: x * trust + y)
    e = F.transform(s, lambda x: F.exp(x - F.array_max(s)))
    return F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, y: a + y))


def best_trust(odds: DataFrame, held_out: DataFrame, domains: list[str]) -> float:
    """How much the words must count for the true domains of the held-out ``doc_id, domain`` to be most probable; 1 if there are none."""
    true = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int")
    tried = F.explode(F.array(*map(F.lit, TRUST))).alias("trust")
    known = odds.join(broadcast_if_small(held_out), "doc_id").select("odds", "prior", true.alias("true"), tried)
    loss = F.sum(-F.log(F.greatest(F.element_at(posterior(F.col("trust")), F.col("true")), F.lit(1e-300))))
    best = known.groupBy("trust").agg(loss.alias("loss")).orderBy("loss", "trust").first()
    return best.trust if best else 1.0


def fit_rates(posteriors: DataFrame, targets: list[float], tolerance: float = 1e-4, max_steps: int = 50) -> DataFrame:
    """``posteriors`` with a ``rate`` of at least 0 for each document.

    Minimises the squared gaps between expected and wanted domain tokens, from a common rate
    on. The total is set so that the domain with the largest share gives all its tokens once; another domain that has fewer
    than its share then asks for gets rates above 1, so its texts are repeated. The gradient is scaled by the domains' overlap, so a step closes all gaps but for the rates that it
    would take below 0; a few steps settle these. Each step sums a few numbers for each pair of
    domains over all documents, and only these sums reach the driver. Without tokens every rate is 1. A warning names the
    expected shares if they miss the targets, as they do where the posteriors don't tell the domains apart enough.
    """
    d = range(len(targets))
    table = reliable_checkpoint(posteriors)
    p = [F.get("p", F.lit(k)) for k in d]
    have = [x or 0.0 for x in table.agg(*(F.sum(F.col("tokens") * x) for x in p)).first()]
    if not sum(have):
        return table.withColumn("rate", F.lit(1.0))
    share = np.array(targets) / sum(targets)
    total = have[int(share.argmax())] / share.max()
    wanted, last, scale = total * share, math.inf, 1.0
    rate, start = F.col("rate"), float(total / sum(have))
    trial = table.withColumn("rate", F.lit(start))
    movable = F.when(rate > 0, F.col("tokens")).otherwise(0)
    for _ in range(max_steps):
        sums = trial.agg(*(F.sum(F.col("tokens") * rate * x) for x in p), *(F.sum(movable * x * y) for x in p for y in p)).first()
        reached = np.array(sums[: len(d)])
        gaps = reached - wanted
        distance = float(gaps @ gaps)
        if distance < last:
            # Gaps that hardly shrink can't be closed: the posteriors don't tell these domains apart.
            done = np.abs(gaps).max() < tolerance * total or distance > 0.98 * last
            table, best, last, scale = trial, reached, distance, 1.0
            if done:
                break
            overlap = np.array(sums[len(d) :]).reshape(len(d), len(d))
            slope = np.linalg.pinv(overlap, rcond=1e-5, hermitian=True) @ gaps
        else:  # too far: rates that stopped at 0 led past the targets
            scale /= 2
            if scale < 0.01:
                break
        change = sum((x * float(scale * s) for x, s in zip(p, slope, strict=True)), F.lit(0.0))
        trial = reliable_checkpoint(table.withColumn("rate", F.greatest(F.lit(0.0), rate - change)))
    found = best / best.sum() if best.sum() else best
    if np.abs(found - share).max() > SHARE_TOLERANCE:
        warnings.warn(f"The mix misses its targets: expected token shares are {found.round(4).tolist()} instead of {share.round(4).tolist()}", stacklevel=2)
    return table


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain") -> DataFrame:
    """``(doc_id, tokens, p, rate)`` for every row of ``docs``, for target token shares by domain.

    ``labelled`` holds documents with a domain; those that ``docs`` has too settle how much its words count, as far as they are held out. Null and empty texts have no tokens; the priors set their rate. Repeated
    rows count each.
    """
    domains = sorted(targets)
    held_out = F.coalesce(F.pmod(F.xxhash64(F.col(id_col), F.lit("held out")), F.lit(HELD_OUT)) == 0, F.lit(False))
    weights = domain_weights(labelled.where(~held_out), domains, text_col, domain_col)
    odds = reliable_checkpoint(domain_odds(docs, weights, domains, id_col, text_col))
    judged = labelled.where(held_out & F.col(domain_col).isin(domains)).select(F.col(id_col).alias("doc_id"), F.col(domain_col).alias("domain"))
    trust = best_trust(odds, reliable_checkpoint(judged), domains)
    return fit_rates(odds.select("doc_id", "tokens", posterior(F.lit(trust)).alias("p")), [targets[d] for d in domains])


def sample_mix(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of the mix, each as often as its rate says; a hash of its id decides whether the rate is rounded up or down."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11).cast("double") / float(1 << 53)
    times = reliable_checkpoint(rates.select("doc_id", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("times")).where("times != 1"))
    kept = without(docs, times.where("times = 0").select("doc_id"), id_col)
    more = broadcast_if_small(times.where("times > 1").groupBy(F.col("doc_id").alias("__id")).agg(F.max("times").alias("__times")), counted=times)
    repeats = F.explode(F.array_repeat(F.lit(0), F.coalesce("__times", F.lit(1)))).alias("__repeat")
    return kept.join(more, kept[id_col] == F.col("__id"), "left").select(*(kept[c] for c in docs.columns), repeats).drop("__repeat")
