"""The price model: planted coefficients, numpy parity and accuracy metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridpanel import jobs
from gridpanel.constants import NUMERIC_FEATURES, SECTORS
from gridpanel.plans import model as M


def planted_panel(spark):
    rows = []
    for state, shift in (("A", 1.0), ("B", 5.0)):
        for i in range(12):
            x = float(i)
            rows.append((state, f"2015-{i + 1:02d}-01", x, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1000,
                         2 * x + shift, 2 * x + shift, 2 * x + shift, 2 * x + shift))
    cols = ["state", "date", *NUMERIC_FEATURES, *SECTORS]
    return spark.createDataFrame(pd.DataFrame(rows, columns=cols)).withColumn("date", F.to_date("date"))


def test_planted_coefficients(spark):
    panel = planted_panel(spark)
    fitted = M.fit_price_model(panel, ["A", "B", "C"])
    w = fitted.weights["all_sectors"]
    assert w["fossil"] == pytest.approx(2.0)
    assert w["intercept"] == pytest.approx(3.0)
    assert w["state_A"] == pytest.approx(-2.0) and w["state_B"] == pytest.approx(2.0)
    assert w["state_C"] == 0.0
    for f in ("geo", "hydro", "population"):
        assert w[f] == 0.0
    pred = panel.select(fitted.prediction("all_sectors").alias("p"), "all_sectors").toPandas()
    assert np.allclose(pred.p, pred.all_sectors)


def test_matches_numpy_min_norm(spark, medium):
    table = jobs.price_panel(spark, medium)
    flags = M.split_assignment(table).toPandas()
    data = table.toPandas().merge(flags, on=["state", "date"])
    states = sorted(data.state.unique())
    train = data[~data.in_test]
    X = np.column_stack([train[f].astype(float) for f in NUMERIC_FEATURES]
                        + [(train.state == s).astype(float) for s in states])
    Xc = X - X.mean(0)
    fitted = M.fit_price_model(table.filter(~M.split_flag()), states)
    for t in SECTORS:
        y = train[t].to_numpy(float)
        ref, *_ = np.linalg.lstsq(Xc, y - y.mean(), rcond=None)
        ours = np.array([fitted.weights[t][f] for f in NUMERIC_FEATURES]
                        + [fitted.weights[t][f"state_{s}"] for s in states])
        # Predictions agree to numpy's own accuracy (its weights solve the normal
        # equations only to about 1e-8 relative on these badly scaled columns).
        assert np.allclose(Xc @ ours, Xc @ ref, rtol=1e-6, atol=1e-6)
        assert abs(ours[len(NUMERIC_FEATURES):].sum()) < 1e-8
        # Our weights satisfy the normal equations at least as well as numpy's.
        scale = np.linalg.norm(Xc, axis=0)
        scale[scale == 0] = 1
        resid = lambda w: np.abs(Xc.T @ (y - y.mean() - Xc @ w) / scale).max()
        assert resid(ours) <= max(resid(ref), 1e-12 * np.linalg.norm(y))


def test_metrics_hand_case(spark):
    rows = [("s", "2015-01-01", "all_sectors", 1.0, 1.0, True), ("s", "2015-02-01", "all_sectors", 2.0, 2.0, True),
            ("s", "2015-03-01", "all_sectors", 3.0, 5.0, True),
            ("s", "2015-01-01", "commercial", 1.0, 2.0, True), ("s", "2015-02-01", "commercial", 2.0, 5.0, True)]
    preds = spark.createDataFrame(rows, "state string, date string, target string, actual double, predicted double, in_test boolean")
    out = {r.target: r for r in M.evaluate(preds, ["all_sectors", "commercial"]).collect()}
    assert out["all_sectors"].r2 == pytest.approx(-1.0)
    assert out["all_sectors"].rmse == pytest.approx(np.sqrt(4 / 3))
    mse = [4 / 3, (1 + 9) / 2]
    assert out["overall"].rmse == pytest.approx(np.sqrt(np.mean(mse)))


def test_relative_error_rules(spark):
    rows = [("s", "2015-01-01", 10.0, 9.0), ("s", "2015-02-01", 10.0, 10.0), ("s", "2015-03-01", 0.0, 1.0)]
    df = spark.createDataFrame(rows, "state string, date string, actual double, predicted double")
    from gridpanel.functions.numeric import log10_positive, relative_error
    out = df.select((log10_positive(relative_error("actual", "predicted")) + 2).alias("x")).collect()
    assert out[0].x == pytest.approx(1.0) and out[1].x is None and out[2].x is None


def test_model_round_trip(spark, tmp_path):
    from gridpanel.sources.model_store import load_model, save_model
    fitted = M.fit_price_model(planted_panel(spark), ["A", "B"])
    save_model(fitted, spark, str(tmp_path / "m"))
    back = load_model(spark, str(tmp_path / "m"))
    assert back.weights == fitted.weights and back.states == fitted.states


def test_error_histograms_cover_all_rows(spark, medium):
    table, fitted = jobs._fitted(spark, medium)
    preds = M.predictions_long(table, fitted)
    total = preds.filter(F.col("log_error").isNotNull()).count()
    hist = jobs.error_distribution_all(spark, medium)
    assert hist.agg(F.sum("n")).first()[0] == total
    assert hist.count() == 4 * 50
    test_hist = jobs.error_distribution_test(spark, medium).toPandas()
    assert test_hist.n.sum() == preds.filter(F.col("in_test") & F.col("log_error").isNotNull()).count()
    assert test_hist.bin.max() == 20


def test_split_is_about_a_quarter(spark, medium):
    flags = jobs.split_assignment(spark, medium).toPandas()
    assert 0.2 < flags.in_test.mean() < 0.3
