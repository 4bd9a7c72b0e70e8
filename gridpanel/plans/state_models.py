"""Price models with curves of their own for each state.

The linear model gives all states the same slopes and so misses the expensive ones. Here each
state has its own slopes and curvature for every feature, held back by a penalty that is chosen
by cross-validation on the training rows. As in the linear fit, Spark sums up moments (per state
and fold) in one pass, and the driver solves one small system per state.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.constants import NUMERIC_FEATURES, SECTORS
from gridpanel.plans.model import Moments, collect_moments

PENALTIES = (0.0003, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0)
FOLDS = 5
WEIGHTS = "state string, target string, means array<double>, spreads array<double>, slopes array<double>, intercept double"


def _terms(features: Sequence[str]) -> list:
    """Each feature in units of its spread in the state, and its square."""
    z = [(F.col(f).cast("double") - F.col("means")[i]) / F.col("spreads")[i] for i, f in enumerate(features)]
    # Beyond three spreads a curve goes on as if it stood still, so it cannot run away.
    z = [F.greatest(F.lit(-3.0), F.least(F.lit(3.0), x)) for x in z]
    return [*z, *[x * x for x in z]]


def _solve(m: Moments, terms: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """(slopes, intercepts) of all targets."""
    slopes = np.linalg.solve(m.cov[:terms, :terms] + penalty * np.eye(terms), m.cov[:terms, terms:])
    return slopes, m.mean[terms:] - m.mean[:terms] @ slopes


def _squared_errors(m: Moments, terms: int, slopes: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
    """Sum of squared errors per target on the rows that the moments describe."""
    bias = m.mean[terms:] - m.mean[:terms] @ slopes - intercepts
    left = np.vstack([-slopes, np.eye(len(intercepts))])
    return m.n * (np.einsum("ij,ik,kj->j", left, m.cov, left) + bias ** 2)


def fit_state_models(train: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                     targets: Sequence[str] = SECTORS) -> DataFrame:
    """Weights per state and target, fitted on the training rows (state, date, features, targets).

    One penalty per target is chosen by the squared error over all states' left-out folds.
    """
    spark, terms = train.sparkSession, 2 * len(features)
    scales = {}
    for (state,), m in collect_moments(train, features, ["state"]).items():
        spread = np.sqrt(np.diag(m.cov))
        scales[state] = m.mean.tolist(), np.where(spread > 1e-9 * np.abs(m.mean), spread, np.inf).tolist()
    scaled = train.join(spark.createDataFrame([(s, *x) for s, x in scales.items()],
                                              "state string, means array<double>, spreads array<double>"), "state")
    named = scaled.select("state", F.pmod(F.xxhash64("state", "date"), F.lit(FOLDS)).alias("fold"),
                          *[t.alias(f"term{i}") for i, t in enumerate(_terms(features))], *targets)
    parts = collect_moments(named, [*[f"term{i}" for i in range(terms)], *targets], ["state", "fold"])
    errors = np.zeros((len(PENALTIES), len(targets)))
    for state in scales:
        folds = {fold: m for (s, fold), m in parts.items() if s == state}
        for fold, m in folds.items():
            if rest := [other for k, other in folds.items() if k != fold]:
                merged = Moments.merged(rest)
                errors += [_squared_errors(m, terms, *_solve(merged, terms, p)) for p in PENALTIES]
    best, rows = [PENALTIES[i] for i in errors.argmin(0)], []
    for state, (means, spreads) in scales.items():
        whole = Moments.merged([m for (s, _), m in parts.items() if s == state])
        for i, target in enumerate(targets):
            slopes, intercepts = _solve(whole, terms, best[i])
            rows.append((state, target, means, spreads, slopes[:, i].tolist(), float(intercepts[i])))
    return spark.createDataFrame(rows, WEIGHTS)


def with_state_predictions(rows: DataFrame, weights: DataFrame, fallback: str,
                           features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """rows(state, target, features, ...) with `predicted`; a state without weights gets the
    `fallback` column."""
    predicted = F.col("intercept")
    for i, term in enumerate(_terms(features)):
        predicted = predicted + F.col("slopes")[i] * term
    return rows.join(weights, ["state", "target"], "left").withColumn(
        "predicted", F.coalesce(predicted, fallback)).drop("means", "spreads", "slopes", "intercept")
