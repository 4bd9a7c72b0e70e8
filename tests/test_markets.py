"""Releases, market studies and per-state models on small cases made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpanel import jobs
from gridpanel.constants import FUELS, SECTORS
from gridpanel.plans import cleaning, markets, state_models
from gridpanel.plans.model import fit_price_model, panel_states, split_flag
from tests.lines import line, records


def test_new_plant_revenue_hand_case(spark, small):
    table = jobs.price_panel(spark, small).persist()
    model = fit_price_model(table, panel_states(table))
    rows = [line(row=i, plant=i // 2, code="SUN", annual=a, year=2023) for i, a in enumerate([1.0, 2.0, 10.0, None, 20.0, 0.0, 50.0])]
    lines = cleaning.clean_generation_lines(records(spark, [*rows, line(row=9, code="NG", year=2023)]))
    found = markets.new_plant_revenue(lines, table, model).collect()
    price = table.filter("state = 'TX' and year(date) = 2023").withColumn("solar", F.col("solar") + 15.0 / 12).agg(
        F.avg(model.prediction("all_sectors"))).first()[0]
    assert [tuple(r)[:4] for r in found] == [("TX", "solar", 4, 15.0)]
    assert (found[0].price, found[0].revenue, found[0].revenue_rank) == (pytest.approx(price), pytest.approx(150 * price), 1)


def test_outlook_follows_the_trend(spark, small):
    table = jobs.price_panel(spark, small).persist()
    model = fit_price_model(table, panel_states(table))
    months = [("TX", dt.date(y, m, 1), *[{"wind": 10.0 * (y - 2013), "solar": 5.0 * (2024 - y)}.get(f) for f in FUELS])
              for y in (2014, 2016, 2023) for m in (1, 2)] + [("CA", dt.date(2020, 1, 1), *[1.0] * 7)]
    panel = spark.createDataFrame(months, "state string, date date, " + ", ".join(f"{f} double" for f in FUELS))
    census = spark.createDataFrame([("TX", 100, 200, 300), ("CA", 1, 2, 3)], "state string, pop_2000 long, pop_2010 long, pop_2020 long")
    found = {r.year: r for r in markets.price_outlook(panel, census, model).collect()}
    assert set(found) == set(range(2024, 2031)) and {r.state for r in found.values()} == {"TX"}
    assert found[2030].wind == pytest.approx(170) and found[2030].solar == 0 and found[2024].fossil == 0
    assert found[2024].population == pytest.approx(np.mean([int(10 * (4 + m / 12) + 300) for m in range(1, 13)]))


def test_state_models_beat_the_linear_one(spark, small):
    table = jobs.price_panel(spark, small).persist()
    train = table.filter(~split_flag())
    linear = fit_price_model(train, panel_states(table))
    weights = state_models.fit_state_models(train.filter("state <> 'TX'"))
    targets = F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("actual"), linear.prediction(t).alias("linear"))
                                 for t in SECTORS]))
    rows = state_models.with_state_predictions(table.filter(split_flag()).select("*", targets), weights, "linear").toPandas()
    assert (rows[rows.state == "TX"].predicted == rows[rows.state == "TX"].linear).all()
    for _, part in [*rows.groupby("target"), ("expensive", rows[rows.actual > 15])]:
        assert ((part.predicted - part.actual) ** 2).mean() < ((part.linear - part.actual) ** 2).mean()
