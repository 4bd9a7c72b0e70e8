"""What-if requests: parsing rules and the similar-month search against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridpanel import jobs
from gridpanel.constants import NUMERIC_FEATURES
from gridpanel.plans import scenarios as S
from gridpanel.plans.model import fit_price_model
from gridpanel.sources.tables import Tables


def parse(spark, medium, texts):
    reqs = spark.createDataFrame(list(enumerate(texts)), "request_id long, query string") \
        .withColumn("submitted_at", F.lit(None).cast("timestamp_ntz"))
    return {r.request_id: r for r in S.parse_scenarios(reqs, Tables(spark, medium).state_codes).collect()}


def test_parse_rules(spark, medium):
    # Requests typed for the test; some deliberately malformed.
    texts = ["1 2 3 4 5 6 7 8 la", "1,2,LA", "1, 2, 3, 4, 5, 6, 7, 8, tx ", "1 2 3 4 5 6 7 8 ny",
             "1e3,.5,5.,-1,+2,0,0,100,CA", "1,2,3,4,5,6,7,8,ZZ", "1,2,3,4,5,6,n/a,8,CA", None, "",
             "1,2,3,4,5,6,7,8,9,CA", "1 2 3 4 5 6 7 8 U.S."]
    out = parse(spark, medium, texts)
    assert out[0].valid and out[0].state == "LA" and out[0].population == 8.0
    assert not out[1].valid and out[1].error and out[1].fossil is None and out[1].state is None
    assert out[2].valid and out[2].state == "TX"
    assert out[3].valid and out[3].state == "NY"
    assert out[4].valid and (out[4].fossil, out[4].geo, out[4].hydro, out[4].nuclear) == (1000.0, 0.5, 5.0, -1.0)
    for i in (5, 6, 7, 8, 9, 10):
        assert not out[i].valid and out[i].error


def brute_force_similar(history: pd.DataFrame, request: dict, k: int = 5, pool: int | None = None):
    cand = history[history.state == request["state"]].copy()
    if pool is not None:
        cand["gap"] = (cand.population.astype(float) - request["population"]).abs()
        cand = cand.sort_values(["gap", "date"]).head(pool)
    feats = list(NUMERIC_FEATURES)
    values = cand[feats].astype(float)
    mean, std = values.mean(), values.std(ddof=1)
    ok = std > 0
    zc = (values - mean) / std
    zc.loc[:, ~ok] = 0.0
    zr = ((pd.Series({f: float(request[f]) for f in feats}) - mean) / std).where(ok, 0.0)
    scores = []
    for (_, row), date in zip(zc.iterrows(), cand.date):
        a, b = row.to_numpy(), zr.to_numpy(float)
        if np.ptp(a) == 0 or np.ptp(b) == 0:
            continue
        scores.append((np.corrcoef(a, b)[0, 1], date))
    scores.sort(key=lambda x: (-round(x[0], 12), x[1]))
    return scores[:k]


@pytest.mark.parametrize("pool", [None, 10])
def test_search_matches_brute_force(spark, medium, pool):
    t = Tables(spark, medium)
    parsed = S.parse_scenarios(t.scenario_requests, t.state_codes)
    panel = jobs.generation_panel(spark, medium)
    history = S.search_history(panel).toPandas()
    search = S.similar_periods if pool is None else S.similar_periods_by_population
    ours = search(parsed, panel).toPandas()
    reqs = parsed.filter("valid").toPandas().head(60)
    for _, req in reqs.iterrows():
        expected = brute_force_similar(history, req.to_dict(), pool=pool)
        got = ours[ours.request_id == req.request_id].sort_values("rank")
        assert list(got["rank"]) == list(range(1, len(expected) + 1))
        assert [d for _, d in expected] == list(got.date)
        assert np.allclose([s for s, _ in expected], got.score, atol=1e-9)


@pytest.mark.parametrize("search", [S.similar_periods, S.similar_periods_by_population])
def test_pairs_are_cut_before_they_are_sorted(spark, search):
    numbers = ", ".join(f"1D {f}" for f in NUMERIC_FEATURES)
    parsed = spark.sql(f"select 1L request_id, true valid, 'TX' state, {numbers}")
    plan = search(parsed, spark.sql(f"select 'TX' state, date'2001-01-01' date, {numbers}"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Generate inline") < plan.index("Join")


def test_history_row_scores_one_against_itself(spark, medium):
    panel = jobs.generation_panel(spark, medium)
    row = S.search_history(panel).filter((F.col("state") == "TX") & (F.col("date") == dt.date(2013, 6, 1))).first()
    values = ",".join(str(float(row[f])) for f in NUMERIC_FEATURES)
    reqs = spark.createDataFrame([(1, f"{values},TX")], "request_id long, query string")
    parsed = S.parse_scenarios(reqs, Tables(spark, medium).state_codes)
    best = S.similar_periods(parsed, panel).filter("rank = 1").first()
    assert best.score == pytest.approx(1.0) and best.date == dt.date(2013, 6, 1)


def test_report_keeps_every_request(spark, medium):
    t = Tables(spark, medium)
    parsed = S.parse_scenarios(t.scenario_requests, t.state_codes)
    table = jobs.price_panel(spark, medium)
    fitted = fit_price_model(table, sorted(r[0] for r in table.select("state").distinct().collect()))
    report = S.scenario_report(parsed, jobs.generation_panel(spark, medium), table, fitted)
    answers = report["answers"].toPandas()
    assert len(answers) == t.scenario_requests.count() and answers.request_id.is_unique
    assert answers[~answers.valid][list(("all_sectors", "commercial"))].isna().all().all()
    assert answers[answers.valid].all_sectors.notna().all()
    matched = report["matched_prices"].toPandas()
    similar = report["similar_periods"].toPandas()
    assert len(matched) <= len(similar)
    typical = report["typical_values"].toPandas()
    assert set(typical.stat) == {"mean", "std"}


def test_identical_texts_get_identical_answers(spark, medium):
    reqs = spark.createDataFrame([(1, "100,0,5,0,1,2,3,1000000,TX"), (2, "100, 0, 5, 0, 1, 2, 3, 1000000, tx")],
                                 "request_id long, query string")
    parsed = S.parse_scenarios(reqs, Tables(spark, medium).state_codes)
    table = jobs.price_panel(spark, medium)
    fitted = fit_price_model(table, sorted(r[0] for r in table.select("state").distinct().collect()))
    a, b = S.scenario_predictions(parsed, fitted).orderBy("request_id").collect()
    assert a.all_sectors == b.all_sectors and a.residential == b.residential
