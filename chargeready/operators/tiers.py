"""Readiness tiers: a three-component Gaussian mixture over city profiles.

The mixture is fitted by expectation-maximisation (Dempster, Laird and Rubin,
1977) over the standardised city features, as a sequence of distributed passes:

* each iteration is one ``mapInPandas`` pass in which every partition turns
  its rows into one row of partial sums with vectorised numpy: per component,
  the sum of responsibilities and the first and second moments of the
  features (centred on the current means for numerical stability), plus the
  log-likelihood;
* only these ~30 sums per partition reach the driver, which adds them, inverts
  three 3x3 covariance matrices and sends the new parameters out with the next
  pass. The plan per pass is tiny, so an iteration costs one short job.

Starts are deterministic: farthest-first centres from the city nearest the
mean, farthest-first centres from the most extreme city, and cities at
quantiles of the station count; each is refined by Lloyd's k-means, whose hard
assignments give the first responsibilities. All starts advance in the same
passes, and the one with the highest log-likelihood is kept. Full covariances get
``reg_covar`` added to their diagonal, and the loop stops when the mean
log-likelihood moves by less than ``tol``. The final assignment of cities to
components is a JVM column expression over the fitted parameters.

The feature table is checkpointed before the loop, so every iteration reads
materialised data and an executor loss recomputes nothing upstream.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeready.operators.numbering import number_rows
from chargeready.session import reliable_checkpoint, ship_by_value

FEATURES = ("station_count", "avg_power_kw", "ultrafast_count")
F_COLS = tuple(f"f_{c}" for c in FEATURES)
Z_COLS = tuple(f"z_{c}" for c in FEATURES)
# Tier names from the least to the most ready cluster.
TIER_NAMES = ("Belum Layak", "Bersyarat", "Siap")
# The tier given to every city when there are too few cities to cluster.
SMALL_INPUT_TIER = "Siap"
# Tier display order: ready tier first.
TIER_DISPLAY_ORDER = ("Siap", "Bersyarat", "Belum Layak")
_EPS = float(np.finfo(np.float64).eps)

ship_by_value(__name__)


def _feature_columns() -> list:
    return [
        F.col("station_count").cast("double").alias("f_station_count"),
        F.coalesce(F.col("avg_power_kw").cast("double"), F.lit(0.0)).alias("f_avg_power_kw"),
        F.col("ultrafast_count").cast("double").alias("f_ultrafast_count"),
    ]


def cluster_features(scores: DataFrame) -> DataFrame:
    """The three clustering features per city as doubles; a missing mean power is 0 here only."""
    return scores.select("city", *_feature_columns())


def standardize_features(features: DataFrame) -> DataFrame:
    """Z-score each feature with the population standard deviation; a constant feature gives 0."""
    out = [F.col("city")]
    for f, z in zip(F_COLS, Z_COLS):
        mean = features.select(F.avg(f)).scalar()
        sd = features.select(F.stddev_pop(f)).scalar()
        out.append(F.coalesce(F.try_divide(F.col(f) - mean, sd), F.lit(0.0)).alias(z))
    return features.select(*out)


@dataclass
class MixtureFit:
    """Parameters of a fitted Gaussian mixture on standardised features."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float
    n_samples: int
    n_iter: int
    converged: bool
    alive: list[bool] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.weights)


def _dist2(cols: tuple[str, ...], centre) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)), F.lit(0.0))


def _farthest_first(z: DataFrame, cols: tuple[str, ...], k: int) -> np.ndarray:
    """Two deterministic farthest-first seedings, advanced in shared passes: one
    starts from the city nearest the mean, the other from the city farthest from
    it; each then adds the city farthest from its chosen centres. Ties are
    broken by the feature values themselves. Returns shape (2, k, d)."""
    d0 = _dist2(cols, [0.0] * len(cols)).alias("d")
    row = z.agg(F.min(F.struct(d0, *cols)), F.max(F.struct(d0, *cols))).first()
    starts = [[[row[0][c] for c in cols]], [[row[1][c] for c in cols]]]
    while len(starts[0]) < k:
        picks = []
        for centres in starts:
            nearest = F.least(*[_dist2(cols, c) for c in centres]) if len(centres) > 1 else _dist2(cols, centres[0])
            picks.append(F.max(F.struct(nearest.alias("d"), *cols)))
        row = z.agg(*picks).first()
        for centres, pick in zip(starts, row):
            centres.append([pick[c] for c in cols])
    return np.array(starts, dtype=float)


def _quantile_seeds(z: DataFrame, cols: tuple[str, ...], k: int) -> np.ndarray:
    # Cities at evenly spaced quantiles of the first feature (station count).
    qs = z.approxQuantile(cols[0], [(2 * j + 1) / (2 * k) for j in range(k)], 0.001)
    picks = [F.min(F.struct(F.abs(F.col(cols[0]) - F.lit(float(q))).alias("d"), *cols)) for q in qs]
    row = z.agg(*picks).first()
    return np.array([[row[j][c] for c in cols] for j in range(k)], dtype=float)


# Each iteration is one pass over the partitions with ``mapInPandas``: a partition
# turns its rows into one row of partial sums with vectorised numpy, and the
# driver adds up one such row per partition. The plan is tiny, so an iteration
# costs one short job rather than the planning of a large expression tree.

def _partial_sums(z: DataFrame, cols, width: int, make_sums) -> np.ndarray:
    cols = list(cols)
    schema = ", ".join(f"s{i} double" for i in range(width))

    def per_partition(batches):
        import pandas as pd

        acc = np.zeros(width)
        for pdf in batches:
            if len(pdf):
                acc += make_sums(pdf[cols].to_numpy(dtype=float))
        yield pd.DataFrame([acc], columns=[f"s{i}" for i in range(width)])

    rows = z.select(*cols).mapInPandas(per_partition, schema).collect()
    return np.sum(np.array([list(r) for r in rows], dtype=float), axis=0)


def _nearest_label(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return np.argmin(d2, axis=1)


def _kmeans(z: DataFrame, cols, starts: np.ndarray, max_iter: int = 100, tol: float = 1e-4) -> np.ndarray:
    """Lloyd's k-means from several starts at once; ``starts`` has shape (starts, k, d)."""
    r_n, k, d = starts.shape
    centres = starts.copy()
    for _ in range(max_iter):
        current = centres.copy()

        def sums(x, current=current):
            out = np.zeros((r_n, k, d + 1))
            for r in range(r_n):
                label = _nearest_label(x, current[r])
                np.add.at(out[r, :, 0], label, 1.0)
                for i in range(d):
                    np.add.at(out[r, :, 1 + i], label, x[:, i])
            return out.ravel()

        acc = _partial_sums(z, cols, r_n * k * (d + 1), sums).reshape(r_n, k, d + 1)
        new = centres.copy()
        for r in range(r_n):
            for j in range(k):
                if acc[r, j, 0] > 0:
                    new[r, j] = acc[r, j, 1:] / acc[r, j, 0]
        # Stop when no start's centres moved by more than ``tol`` in total squared shift
        # (the features are z-scores, so ``tol`` is relative to unit variance).
        shift = float(np.max(np.sum((new - centres) ** 2, axis=(1, 2))))
        centres = new
        if shift <= tol:
            break
    return centres


def _log_densities_np(x: np.ndarray, weights, means, covs, alive) -> np.ndarray:
    k, d = means.shape
    out = np.full((x.shape[0], k), -np.inf)
    for j in range(k):
        if not alive[j] or weights[j] <= 0:
            continue
        precision = np.linalg.inv(covs[j])
        logdet = np.linalg.slogdet(covs[j])[1]
        delta = x - means[j]
        quad = np.einsum("ni,ij,nj->n", delta, precision, delta)
        out[:, j] = math.log(weights[j]) - 0.5 * (d * math.log(2 * math.pi) + logdet) - 0.5 * quad
    return out


def _moments(z: DataFrame, cols, k: int, centres: np.ndarray, resp_fns) -> np.ndarray:
    """For each start, per component: sums of responsibilities and of first and
    second moments centred on ``centres[start]``, then that start's total
    log-likelihood; all starts in one pass, one row of sums per start.

    ``resp_fns[start](x)`` gives the responsibilities of a block of rows and its
    per-row log-likelihood.
    """
    d = len(cols)
    iu = np.triu_indices(d)
    width = k * (1 + d + len(iu[0])) + 1

    def sums(x):
        out = []
        for r, resp_of in enumerate(resp_fns):
            resp, lse = resp_of(x)
            for j in range(k):
                w = resp[:, j]
                delta = x - centres[r][j]
                out.append([w.sum()])
                out.append(w @ delta)
                out.append((np.einsum("n,ni,nj->ij", w, delta, delta))[iu])
            out.append([lse.sum()])
        return np.concatenate(out)

    return _partial_sums(z, cols, width * len(resp_fns), sums).reshape(len(resp_fns), width)


def _soft(weights, means, covs, alive):
    def resp_of(x):
        logs = _log_densities_np(x, weights, means, covs, alive)
        m = logs.max(axis=1, keepdims=True)
        lse = (m + np.log(np.exp(logs - m).sum(axis=1, keepdims=True)))[:, 0]
        return np.exp(logs - lse[:, None]), lse

    return resp_of


def _hard(centres):
    def resp_of(x):
        label = _nearest_label(x, centres)
        resp = np.zeros((x.shape[0], centres.shape[0]))
        resp[np.arange(x.shape[0]), label] = 1.0
        return resp, np.zeros(x.shape[0])

    return resp_of


def _m_step(row, k: int, d: int, centres: np.ndarray, reg_covar: float):
    width = 1 + d + d * (d + 1) // 2
    weights = np.zeros(k)
    means = np.zeros((k, d))
    covs = np.zeros((k, d, d))
    alive = []
    for j in range(k):
        base = j * width
        s0 = float(row[base] or 0.0)
        s1 = np.array([float(row[base + 1 + i] or 0.0) for i in range(d)])
        s2 = np.zeros((d, d))
        pos = base + 1 + d
        for a in range(d):
            for b in range(a, d):
                s2[a, b] = s2[b, a] = float(row[pos] or 0.0)
                pos += 1
        nk = s0 + 10 * _EPS
        shift = s1 / nk
        means[j] = centres[j] + shift
        covs[j] = s2 / nk - np.outer(shift, shift) + reg_covar * np.eye(d)
        weights[j] = nk
        alive.append(s0 > 1e-12)
    return weights / weights.sum(), means, covs, alive


def _log_sum_exp(logs: list[Column]) -> Column:
    m = F.greatest(*logs) if len(logs) > 1 else logs[0]
    return m + F.log(sum((F.exp(lg - m) for lg in logs), F.lit(0.0)))


def fit_mixture(
    z: DataFrame,
    cols: tuple[str, ...] = Z_COLS,
    k: int = 3,
    reg_covar: float = 1e-6,
    tol: float = 1e-3,
    max_iter: int = 100,
    n: int | None = None,
) -> MixtureFit:
    """Fit a ``k``-component full-covariance Gaussian mixture by EM over distributed partial sums.

    Three deterministic starts (farthest-first from the most central city,
    farthest-first from the most extreme one, and quantiles of the first
    feature), each refined by k-means, run side by side in the same passes; the
    fit with the highest log-likelihood wins. Uses at most as many components as
    there are distinct feature vectors. ``z`` should be materialised
    (checkpointed or cached): it is scanned once per iteration. ``n``, its row
    count, is taken when given.
    """
    # Kept in memory for the passes; a lost block is re-read from the checkpoint behind it.
    z = z.select(*cols).persist()
    try:
        return _fit(z, cols, k, reg_covar, tol, max_iter, n)
    finally:
        z.unpersist()


def _fit(z: DataFrame, cols, k: int, reg_covar: float, tol: float, max_iter: int, n: int | None) -> MixtureFit:
    n = z.count() if n is None else n
    if n == 0:
        raise ValueError("cannot fit a mixture to no rows")
    k = min(k, z.distinct().limit(k).count())
    d = len(cols)
    starts = np.concatenate([_farthest_first(z, cols, k), _quantile_seeds(z, cols, k)[None]])
    centres = _kmeans(z, cols, starts)
    r_n = len(centres)
    # First responsibilities: each start's k-means assignment, moments centred on its centres.
    rows = _moments(z, cols, k, centres, [_hard(c) for c in centres])
    params = [_m_step(rows[r], k, d, centres[r], reg_covar) for r in range(r_n)]
    prev = [-math.inf] * r_n
    done = [False] * r_n
    iters = [0] * r_n
    for _ in range(max_iter):
        rows = _moments(z, cols, k, np.stack([p[1] for p in params]), [_soft(*p) for p in params])
        for r in range(r_n):
            if done[r]:
                continue
            ll = float(rows[r][-1])
            params[r] = _m_step(rows[r], k, d, params[r][1], reg_covar)
            iters[r] += 1
            if prev[r] > -math.inf and abs(ll - prev[r]) / n < tol:
                done[r] = True
            prev[r] = ll
        if all(done):
            break
    # The last step moved the parameters once more, so the starts are compared, and the best one
    # reported, by the likelihood of what is returned. Ties go to the first.
    lls = [float(r[-1]) for r in _moments(z, cols, k, np.stack([p[1] for p in params]), [_soft(*p) for p in params])]
    best = int(np.argmax(lls))
    weights, means, covs, alive = params[best]
    return MixtureFit(weights, means, covs, float(lls[best]), n, iters[best], done[best], alive)


def _density_params(weights, means, covs, alive) -> dict[str, float]:
    # Per component j: log-constant c_j, mean m_j_i and precision entries p_j_ab
    # (a <= b, off-diagonal entries doubled) of the weighted log-density.
    k, d = means.shape
    values: dict[str, float] = {}
    for j in range(k):
        live = alive[j] and weights[j] > 0
        precision = np.linalg.inv(covs[j]) if live else np.zeros((d, d))
        logdet = np.linalg.slogdet(covs[j])[1] if live else 0.0
        values[f"c{j}"] = (math.log(weights[j]) - 0.5 * (d * math.log(2 * math.pi) + logdet)) if live else -math.inf
        for i in range(d):
            values[f"m{j}_{i}"] = float(means[j][i])
        for a in range(d):
            for b in range(a, d):
                values[f"p{j}_{a}{b}"] = float(precision[a, b]) * (1.0 if a == b else 2.0)
    return values


def _log_densities(cols, weights, means, covs, alive) -> list[Column]:
    # The weighted log-densities with the fitted parameters inlined as literals
    # (used once, for the final assignment of the returned, lazy DataFrame).
    values = _density_params(weights, means, covs, alive)
    d = len(cols)
    out = []
    for j in range(len(weights)):
        delta = [F.col(c) - F.lit(float(values[f"m{j}_{i}"])) for i, c in enumerate(cols)]
        quad = sum(
            (F.lit(float(values[f"p{j}_{a}{b}"])) * delta[a] * delta[b] for a in range(d) for b in range(a, d)),
            F.lit(0.0),
        )
        out.append(F.lit(float(values[f"c{j}"])) - F.lit(0.5) * quad)
    return out


def component_of(fit: MixtureFit, cols: tuple[str, ...] = Z_COLS) -> Column:
    """The most probable component of a row under ``fit`` (ties to the lower id)."""
    logs = _log_densities(cols, fit.weights, fit.means, fit.covariances, fit.alive)
    best = F.lit(0)
    best_l = logs[0]
    for j in range(1, len(logs)):
        better = logs[j] > best_l
        best = F.when(better, F.lit(j)).otherwise(best)
        best_l = F.when(better, logs[j]).otherwise(best_l)
    return best.cast("int")


def component_probability(fit: MixtureFit, cols: tuple[str, ...] = Z_COLS) -> Column:
    """Posterior probability of the most probable component."""
    logs = _log_densities(cols, fit.weights, fit.means, fit.covariances, fit.alive)
    return F.exp(F.greatest(*logs) - _log_sum_exp(logs)) if len(logs) > 1 else F.lit(1.0)


@dataclass
class TierFit:
    """A tiering of cities: the materialised scored features and the mixture, if one was fitted."""

    table: DataFrame
    fit: MixtureFit | None


def _standardized(features: DataFrame) -> tuple[DataFrame, int]:
    # Means and population deviations of a materialised feature table, as literals,
    # and its row count, all from one pass.
    stats = features.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(F_COLS)],
        *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(F_COLS)],
        F.count(F.lit(1)).alias("n"),
    ).first()
    out = []
    for i, (f, z) in enumerate(zip(F_COLS, Z_COLS)):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        out.append(
            F.lit(0.0).alias(z) if not s else ((F.col(f) - F.lit(float(m))) / F.lit(float(s))).alias(z)
        )
    return features.select("*", *out), int(stats["n"])


def _fit_tiers(scores: DataFrame, k: int = 3, **fit_kw) -> TierFit:
    base = reliable_checkpoint(scores)
    feats = base.select("*", *_feature_columns())
    table, n = _standardized(feats)
    if n < 3:
        return TierFit(table, None)
    return TierFit(table, fit_mixture(table, Z_COLS, k, n=n, **fit_kw))


def city_tiers(scores: DataFrame, k: int = 3, names: tuple[str, ...] = TIER_NAMES, **fit_kw) -> DataFrame:
    """Each scored city with its mixture component and readiness tier.

    Fewer than three cities are all in the top tier with no component. Populated
    components, ordered by their cities' mean station count (ties by id), take
    the tier names from the lowest up.
    """
    tf = _fit_tiers(scores, k, **fit_kw)
    cols = list(scores.columns)
    if tf.fit is None:
        return tf.table.select(*cols, F.lit(None).cast("int").alias("cluster_id"), F.lit(SMALL_INPUT_TIER).alias("tier"))
    assigned = tf.table.withColumn("cluster_id", component_of(tf.fit))
    # At most k rows: one per populated component.
    means = (
        assigned.groupBy("cluster_id").agg(F.avg("station_count").alias("m"))
        .orderBy("m", "cluster_id").collect()
    )
    tier = F.lit(None).cast("string")
    for i, r in enumerate(means):
        tier = F.when(F.col("cluster_id") == F.lit(r["cluster_id"]), F.lit(names[i])).otherwise(tier)
    return assigned.select(*cols, "cluster_id", tier.alias("tier"))


def gmm_clusters(scores: DataFrame, k: int = 3, **fit_kw) -> DataFrame:
    """Each city's standardised features, most probable component and its probability."""
    tf = _fit_tiers(scores, k, **fit_kw)
    if tf.fit is None:
        return tf.table.select("city", *Z_COLS, F.lit(None).cast("int").alias("cluster_id"),
                               F.lit(None).cast("double").alias("probability"))
    return tf.table.select("city", *Z_COLS, component_of(tf.fit).alias("cluster_id"),
                           component_probability(tf.fit).alias("probability"))


def gmm_model(scores: DataFrame, k: int = 3, **fit_kw) -> DataFrame:
    """The fitted mixture: weight, mean vector and covariance matrix of each component."""
    tf = _fit_tiers(scores, k, **fit_kw)
    spark = scores.sparkSession
    schema = "cluster_id int, weight double, mean array<double>, covariance array<array<double>>"
    if tf.fit is None:
        return spark.createDataFrame([], schema)
    fit = tf.fit
    rows = [
        (j, float(fit.weights[j]), [float(v) for v in fit.means[j]], [[float(v) for v in r] for r in fit.covariances[j]])
        for j in range(fit.k)
    ]
    return spark.createDataFrame(rows, schema)


def gmm_log_likelihood(scores: DataFrame, k: int = 3, **fit_kw) -> DataFrame:
    """Total and mean log-likelihood of the standardised features under the fitted mixture."""
    tf = _fit_tiers(scores, k, **fit_kw)
    spark = scores.sparkSession
    schema = "log_likelihood double, mean_log_likelihood double, cities long, components int, iterations int, converged boolean"
    if tf.fit is None:
        return spark.createDataFrame([], schema)
    fit = tf.fit
    return spark.createDataFrame(
        [(fit.log_likelihood, fit.log_likelihood / fit.n_samples, fit.n_samples, fit.k, fit.n_iter, fit.converged)],
        schema,
    )


def cluster_mean_stations(tiered: DataFrame) -> DataFrame:
    """Per populated tier: its number of cities and their mean (unscaled) station count."""
    return tiered.groupBy("tier").agg(
        F.count(F.lit(1)).alias("cities"), F.avg("station_count").alias("mean_station_count")
    )


def cities_in_tier(tiered: DataFrame, tier: str = "Siap") -> DataFrame:
    """The cities of one tier with their profile and infrastructure score."""
    return tiered.where(F.col("tier") == F.lit(tier)).select(
        "city", "station_count", "avg_power_kw", "ultrafast_count", "infra_score"
    )


def tier_report(tiered: DataFrame) -> DataFrame:
    """All cities by tier, ready tier first, then by name, with a 1-based position.

    Numbered by a distributed range sort on (tier order, city), so a tier holding
    most cities is still spread over many tasks.
    """
    order = F.lit(len(TIER_DISPLAY_ORDER))
    for i, name in reversed(list(enumerate(TIER_DISPLAY_ORDER))):
        order = F.when(F.col("tier") == F.lit(name), F.lit(i)).otherwise(order)
    t = tiered.select(
        order.alias("tier_order"), "tier", "city", "station_count", "avg_power_kw", "ultrafast_count", "infra_score"
    )
    return number_rows(t, [F.col("tier_order").asc(), F.col("city").asc()], "position").select(
        "position", "tier", "city", "station_count", "avg_power_kw", "ultrafast_count", "infra_score"
    )


def tier_summary(tiered: DataFrame) -> DataFrame:
    """Per tier: cities, their total stations and mean readiness."""
    return tiered.groupBy("tier").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("station_count").alias("stations"),
        F.avg("readiness_score").alias("mean_readiness"),
    )


def tier_scatter_data(tiered: DataFrame) -> DataFrame:
    """Station count against mean power per city, with its tier, for the scatter chart."""
    return tiered.select("city", "station_count", "avg_power_kw", "tier")
