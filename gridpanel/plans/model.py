"""The four-target linear price model: split, features, fit, scoring and diagnostics.

Fitting is a distributed aggregation followed by a small dense solve. One
`groupBy(state)` computes, per state, the row count, the means and the population
covariance matrix of the eight numeric features and four targets (numerically stable
online moments, combined map-side). From those per-state moments the driver assembles
the centred normal equations of the full design (numeric features plus one indicator
per state) exactly, and takes the minimum-norm solution. Only a matrix of
(8 + states)^2 numbers ever reaches the driver, whatever the number of rows.

Scoring is a column expression built from the fitted weights, so predictions run
inside whole-stage code generation with no join and no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.constants import FUELS, NUMERIC_FEATURES, SECTORS
from gridpanel.functions.numeric import log10_positive, ratio, relative_error
from gridpanel.operators.aggregate import shared_histogram

DEFAULT_SEED = "42"
TEST_THRESHOLD = 1 << 30


def split_flag(seed: str = DEFAULT_SEED, state: str = "state", date: str = "date") -> Column:
    """True for test rows: the first 8 hex digits of md5(seed|state|yyyy-MM-dd) < 2^30.

    Depends only on the row's key, never on order or partitioning.
    """
    text = F.concat_ws("|", F.lit(seed), F.col(state), F.date_format(F.col(date), "yyyy-MM-dd"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long") < F.lit(TEST_THRESHOLD)


def split_assignment(price_panel: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Training or test membership of every training-table row (about 1/4 test)."""
    return price_panel.select("state", "date", split_flag(seed).alias("in_test"))


def panel_states(price_panel: DataFrame) -> list[str]:
    """Distinct states of the training table, sorted (bounded by the number of states)."""
    return sorted(r[0] for r in price_panel.select("state").distinct().collect())


def indicator_name(state: str) -> str:
    return f"state_{state}"


def feature_matrix(price_panel: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """The model inputs of each row in long form: 8 numeric features, one 0/1
    indicator per panel state (exact match, none dropped)."""
    states = list(states) if states is not None else panel_states(price_panel)
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
               for f in NUMERIC_FEATURES]
    entries += [F.struct(F.lit(indicator_name(s)).alias("feature"),
                         F.when(F.col("state") == s, 1.0).otherwise(0.0).alias("value"))
                for s in states]
    return price_panel.select("state", "date", F.inline(F.array(*entries)))


@dataclass
class PriceModel:
    """Fitted weights per target: numeric features, state indicators and intercept."""

    features: tuple[str, ...]
    states: tuple[str, ...]
    targets: tuple[str, ...]
    weights: dict[str, dict[str, float]] = field(default_factory=dict)

    def terms(self) -> list[str]:
        return [*self.features, *[indicator_name(s) for s in self.states], "intercept"]

    def prediction(self, target: str, state: Column | None = None,
                   values: dict[str, Column] | None = None) -> Column:
        """Column expression of the prediction for `target`.

        `values` maps feature names to columns (default: columns of the same name);
        the state indicator is 1 only for an exact match, and an unknown state sets
        none.
        """
        w = self.weights[target]
        values = values or {}
        state = state if state is not None else F.col("state")
        expr = F.lit(w["intercept"])
        for f in self.features:
            expr = expr + F.lit(w[f]) * values.get(f, F.col(f)).cast("double")
        pairs = []
        for s in self.states:
            pairs += [F.lit(s), F.lit(w[indicator_name(s)])]
        if pairs:
            effect = F.coalesce(F.try_element_at(F.create_map(*pairs), state), F.lit(0.0))
            expr = expr + effect
        return expr

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, term, float(self.weights[t][term])) for t in self.targets for term in self.terms()]
        return spark.createDataFrame(rows, "target string, term string, value double")

    @classmethod
    def from_frame(cls, df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> PriceModel:
        rows = df.collect()
        targets: list[str] = []
        weights: dict[str, dict[str, float]] = {}
        states: list[str] = []
        for r in rows:
            if r["target"] not in weights:
                targets.append(r["target"])
                weights[r["target"]] = {}
            weights[r["target"]][r["term"]] = r["value"]
            if r["term"].startswith("state_") and r["term"][6:] not in states:
                states.append(r["term"][6:])
        return cls(tuple(features), tuple(sorted(states)), tuple(t for t in SECTORS if t in weights)
                   + tuple(t for t in targets if t not in SECTORS), weights)


@dataclass
class Moments:
    """Row count, means and population covariances of the model's variables."""

    n: float
    mean: np.ndarray
    cov: np.ndarray

    @classmethod
    def merged(cls, parts: Sequence[Moments]) -> Moments:
        """Moments of all the parts' rows together."""
        n = sum(p.n for p in parts)
        mean = sum(p.n * p.mean for p in parts) / n
        cov = sum(p.n * (p.cov + np.outer(p.mean - mean, p.mean - mean)) for p in parts) / n
        return cls(n, mean, cov)


def collect_moments(rows: DataFrame, variables: Sequence[str], keys: Sequence[str]) -> dict[tuple, Moments]:
    """Moments per combination of `keys`, which must be few (states, or states and years)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(v).cast("double")).alias(f"m{i}") for i, v in enumerate(variables)]
    for i, a in enumerate(variables):
        for j in range(i, len(variables)):
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(variables[j]).cast("double"))
                        .alias(f"c{i}_{j}"))
    found, nv = {}, len(variables)
    for r in rows.groupBy(*keys).agg(*aggs).collect():
        cov = np.zeros((nv, nv))
        for i in range(nv):
            for j in range(i, nv):
                cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
        found[tuple(r[k] for k in keys)] = Moments(
            float(r["n"]), np.array([r[f"m{i}"] for i in range(nv)], dtype=float), cov)
    return found


def min_norm_solve(gram: np.ndarray, rhs: np.ndarray, live: np.ndarray,
                   rtol: float = 1e-11) -> np.ndarray:
    """Minimum-norm solution of gram @ w = rhs for a symmetric PSD gram matrix.

    Columns not in `live` (constant on the rows) get weight 0. The eigen-decomposition
    runs on the Jacobi-scaled matrix for accuracy; its null space is mapped back to
    the original coordinates and projected out, so the result is the minimum-norm
    answer in the original (unscaled) coordinates.
    """
    w = np.zeros((gram.shape[0], rhs.shape[1]))
    if not live.any():
        return w
    g = gram[np.ix_(live, live)]
    d = np.sqrt(np.diag(g))
    h = g / np.outer(d, d)
    lam, vec = np.linalg.eigh(h)
    keep = lam > lam.max() * rtol
    scaled_rhs = rhs[live] / d[:, None]
    u = vec[:, keep] @ ((vec[:, keep].T @ scaled_rhs) / lam[keep][:, None])
    sol = u / d[:, None]
    null = vec[:, ~keep] / d[:, None]
    if null.shape[1]:
        q, _ = np.linalg.qr(null)
        sol = sol - q @ (q.T @ sol)
    w[live] = sol
    return w


def fit_price_model(train: DataFrame, states: Sequence[str],
                    features: Sequence[str] = NUMERIC_FEATURES,
                    targets: Sequence[str] = SECTORS) -> PriceModel:
    """Ordinary least squares with intercept per target on the training rows.

    Where weights are not unique (indicators collinear with the intercept, constant
    features, states without training rows) the minimum-norm weights for centred
    features and targets are taken; intercept = mean(y) - mean(x) . w.
    """
    moments = collect_moments(train, [*features, *targets], ["state"])
    return fit_moments({state: m for (state,), m in moments.items()}, states, features, targets)


def fit_moments(by_state: dict[str, Moments], states: Sequence[str],
                features: Sequence[str] = NUMERIC_FEATURES,
                targets: Sequence[str] = SECTORS) -> PriceModel:
    """The model of `fit_price_model`, from the moments of each state's training rows."""
    nf, nt = len(features), len(targets)
    present = [s for s in states if s in by_state]
    n = sum(m.n for m in by_state.values())
    weights: dict[str, dict[str, float]] = {t: {} for t in targets}
    if n == 0:
        for t in targets:
            weights[t] = {term: 0.0 for term in [*features, *[indicator_name(s) for s in states]]}
            weights[t]["intercept"] = 0.0
        return PriceModel(tuple(features), tuple(states), tuple(targets), weights)
    whole = Moments.merged(list(by_state.values()))
    grand, scatter = whole.mean, n * whole.cov
    zs, ys = slice(0, nf), slice(nf, nf + nt)
    k = nf + len(present)
    gram = np.zeros((k, k))
    rhs = np.zeros((k, nt))
    gram[:nf, :nf] = scatter[zs, zs]
    rhs[:nf] = scatter[zs, ys]
    counts = np.array([by_state[s].n for s in present])
    for a, s in enumerate(present):
        cnt, mean = by_state[s].n, by_state[s].mean
        gram[nf + a, :nf] = gram[:nf, nf + a] = cnt * (mean[zs] - grand[zs])
        rhs[nf + a] = cnt * (mean[ys] - grand[ys])
    gram[nf:, nf:] = np.diag(counts) - np.outer(counts, counts) / n
    # A column is constant when its spread is negligible next to its level; rounding
    # in the means must not turn such a column into a (rescaled) noise feature.
    level = np.concatenate([np.abs(grand[zs]), np.ones(len(present))])
    spread = np.sqrt(np.maximum(np.diag(gram), 0.0) / n)
    live = spread > 1e-9 * np.maximum(level, 1e-300)
    w = min_norm_solve(gram, rhs, live)
    share = counts / n
    for ti, t in enumerate(targets):
        for fi, f in enumerate(features):
            weights[t][f] = float(w[fi, ti])
        for s in states:
            weights[t][indicator_name(s)] = 0.0
        for a, s in enumerate(present):
            weights[t][indicator_name(s)] = float(w[nf + a, ti])
        weights[t]["intercept"] = float(grand[nf + ti] - grand[zs] @ w[:nf, ti]
                                        - share @ w[nf:, ti])
    return PriceModel(tuple(features), tuple(states), tuple(targets), weights)


def model_coefficients(model: PriceModel, spark: SparkSession) -> DataFrame:
    """The fitted weights as (target, term, value)."""
    return model.to_frame(spark)


def predictions_long(price_panel: DataFrame, model: PriceModel,
                     seed: str = DEFAULT_SEED) -> DataFrame:
    """Actual and predicted value of every row and target, with relative errors."""
    entries = [F.struct(F.lit(t).alias("target"), F.col(t).alias("actual"),
                        model.prediction(t).alias("predicted")) for t in model.targets]
    long = price_panel.select("state", "date", split_flag(seed).alias("in_test"),
                              F.inline(F.array(*entries)))
    rel = relative_error(F.col("actual"), F.col("predicted"))
    return long.select("state", "date", "target", "actual", "predicted", "in_test",
                       rel.alias("rel_error"), log10_positive(rel).alias("log_error"))


def evaluate(predictions: DataFrame, targets: Sequence[str] = SECTORS, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy over the test rows per target, plus an 'overall' row; one such set for each
    combination of the `by` columns."""
    test = predictions.filter(F.col("in_test") & F.col("target").isin(*targets))
    err = F.col("actual") - F.col("predicted")
    per = test.groupBy(*by, "target").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("sst"))
    per = per.select(*by, "target", "test_rows", "mse", F.sqrt("mse").alias("rmse"),
                     F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))
    overall = per.groupBy(*by).agg(F.max("test_rows").alias("test_rows"),
                                   F.sqrt(F.avg("mse")).alias("rmse"), F.avg("r2").alias("r2"))
    return per.drop("mse").unionByName(overall.withColumn("target", F.lit("overall")))


def backtest(price_panel: DataFrame, first_test_year: int = 2011) -> DataFrame:
    """Accuracy on each year from `first_test_year` on of models fitted on all earlier years.

    One pass over the panel gives the moments of each state and year; every model is fitted
    from their sums. A second pass scores all test years with the weights joined to the rows.
    """
    table = price_panel.withColumn("test_year", F.year("date"))
    moments = collect_moments(table, [*NUMERIC_FEATURES, *SECTORS], ["test_year", "state"])
    years = sorted({year for year, _ in moments})
    weights = []
    for test_year in [y for y in years[1:] if y >= first_test_year]:
        parts: dict[str, list[Moments]] = {}
        for (year, state), m in moments.items():
            if year < test_year:
                parts.setdefault(state, []).append(m)
        by_state = {state: Moments.merged(p) for state, p in parts.items()}
        fitted = fit_moments(by_state, sorted(by_state))
        rows = int(sum(m.n for m in by_state.values()))
        for target, w in fitted.weights.items():
            weights.append((test_year, target, rows, w["intercept"], [w[f] for f in fitted.features],
                            {s: w[indicator_name(s)] for s in fitted.states}))
    weights = price_panel.sparkSession.createDataFrame(
        weights, "test_year int, target string, train_rows bigint, intercept double, "
                 "slopes array<double>, effects map<string,double>")
    targets = F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("actual")) for t in SECTORS]))
    predicted = F.col("intercept") + F.coalesce(F.try_element_at("effects", F.col("state")), F.lit(0.0))
    for i, f in enumerate(NUMERIC_FEATURES):
        predicted = predicted + F.col("slopes")[i] * F.col(f).cast("double")
    scored = (table.select("test_year", "state", *NUMERIC_FEATURES, targets).join(weights, ["test_year", "target"])
              .withColumns({"predicted": predicted, "in_test": F.lit(True)}))
    return evaluate(scored, by=["test_year", "train_rows"]).select(
        "test_year", "target", "train_rows", "test_rows", "rmse", "r2")


def price_elasticity(price_panel: DataFrame, model: PriceModel) -> DataFrame:
    """What more generation of each fuel does to each state's predicted prices.

    change_per_gwh is in real cents per kWh for one more GWh a month and, by the model's
    form, the same in every state. elasticity is the percent change in price per percent
    more of the fuel at the state's mean generation and mean predicted price.
    """
    means = price_panel.groupBy("state").agg(
        *[F.avg(f).alias(f) for f in FUELS], *[F.avg(model.prediction(t)).alias(t) for t in model.targets])
    entries = []
    for t in model.targets:
        for f in FUELS:
            w = model.weights[t][f]
            entries.append(F.struct(
                F.lit(t).alias("target"), F.lit(f).alias("fuel"), F.lit(1000.0 * w).alias("change_per_gwh"),
                F.col(f).alias("mean_mwh"), F.col(t).alias("mean_price"),
                ratio(F.lit(w) * F.col(f), F.col(t)).alias("elasticity")))
    return means.select("state", F.inline(F.array(*entries)))


def error_distribution(predictions: DataFrame, bins: int, test_only: bool,
                       offset: float, targets: Sequence[str] = SECTORS) -> DataFrame:
    """Histogram of log errors per target on shared equal-width bins."""
    rows = predictions.filter(F.col("log_error").isNotNull())
    if test_only:
        rows = rows.filter(F.col("in_test"))
    rows = rows.withColumn("x", F.col("log_error") + F.lit(offset))
    return shared_histogram(rows, "target", "x", bins, list(targets))


def score_scenarios(scenarios: DataFrame, model: PriceModel, digits: int = 2) -> DataFrame:
    """Predictions per target for rows holding the eight numeric inputs and a state,
    rounded half to even at `digits`."""
    return scenarios.withColumns({
        t: F.bround(model.prediction(t), digits) for t in model.targets})
