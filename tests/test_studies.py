"""Quarantine, plant histories, yearbook, growth study and the model comparisons."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpanel import jobs
from gridpanel.constants import FUELS, NUMERIC_FEATURES, SECTORS
from gridpanel.plans import cleaning, model, panels, quarantine, scenarios, studies, workflows
from gridpanel.sources.published import read_output
from gridpanel.sources.tables import Tables
from tests.lines import line, records


def test_quarantine_splits_lines(spark, tmp_path):
    # Deliberately corrupted lines, made up for the test.
    months = ["x", *["1"] * 10, "1,5"]
    rows = [line(row=1), line(row=1), line(row=2, code="XYZ"), line(row=2, code="XYZ"), line(row=3, code=None, months=months),
            line(row=4, months=[".", None, " 1e3 ", *["0"] * 9]), line(row=5, code="HPS", months=months),
            line(source="other.xlsx", row=1, code="HPS")]
    given = records(spark, rows)
    out = {r.source_file: r for r in quarantine.quarantine_generation_lines(given, str(tmp_path)).collect()}
    assert tuple(out["gen_2015_000.xlsx"])[1:] == (5, 2, 3, 2, 2)
    assert tuple(out["other.xlsx"])[1:] == (1, 1, 0, 0, 0)
    accepted = read_output(spark, str(tmp_path), quarantine.ACCEPTED)
    assert accepted.columns == given.columns
    assert cleaning.clean_generation_lines(accepted).count() == 2
    bad = {r.sheet_row: r.reasons for r in read_output(spark, str(tmp_path), quarantine.QUARANTINED).collect()}
    assert [len(bad[i]) for i in (2, 3, 5)] == [1, 3, 2]


def test_plant_histories_hand_case(spark):
    rows = [line(row=1, code="COL", annual=5.0, year=2010), line(row=2, code="NG", annual=5.0, year=2010),
            line(row=3, code="NG", annual=12.0, year=2012), line(row=4, code="COL", annual=-2.0, year=2012),
            line(row=5, plant=2, code="SUN", annual=None, year=2011)]
    out = {r.plant_id: tuple(r)[1:] for r in
           studies.plant_histories(cleaning.clean_generation_lines(records(spark, rows))).collect()}
    assert out[1] == (2010, 2012, 2, 20.0, 2010, 10.0, "COL", "NG", True)
    assert out[2] == (2011, 2011, 1, 0.0, 2011, 0.0, "SUN", "SUN", False)


def test_yearbook_nation_equals_per_capita_report(spark, small):
    book = jobs.state_yearbook(spark, small).toPandas()
    assert list(zip(book.state, book.year)) == sorted(zip(book.state, book.year))
    nation = book[book.state == "US"].set_index("year")
    annual = jobs.per_capita_annual(spark, small).toPandas().set_index("year").loc[nation.index]
    assert np.allclose(nation.population, annual.population)
    assert np.allclose(nation.kwh_per_person, annual.total)
    prices = jobs.clean_prices(spark, small).toPandas()
    sold = prices[(prices.sector == "all sectors") & prices.revenue.notna() & prices.sales.notna()]
    sold = sold[[d.year == 2015 for d in sold.date]]
    adj = Tables(spark, small).inflation_factors.filter("year = 2015").first().adj
    assert nation.real_price[2015] == pytest.approx(100 * sold.revenue.sum() / sold.sales.sum() / adj)


def test_growth_hand_case(spark):
    def month(state, year, fossil, wind):
        return (state, dt.date(year, 1, 1), *[{"fossil": fossil, "wind": wind}.get(f) for f in FUELS])
    monthly = spark.createDataFrame(
        [month("A", 2001, 3.0, 1.0), month("A", 2021, 1.0, 3.0), month("B", 2001, 1.0, None), month("B", 2022, 1.0, 2.0),
         month("C", 2001, 1.0, 1.0)], "state string, date date, " + ", ".join(f"{f} double" for f in FUELS))
    prices = spark.createDataFrame([("A", dt.date(2002, 1, 1), 5.0), ("A", dt.date(2002, 2, 1), None),
                                    ("A", dt.date(2020, 1, 1), 8.0)], "state string, date date, all_sectors double")
    out = {r.state: tuple(r)[1:] for r in studies.nonfossil_growth_and_price(monthly, prices).collect()}
    assert out == {"A": (0.25, 0.75, 2.0, 1, 5.0, 8.0, 3.0),
                   "B": (0.0, pytest.approx(2 / 3), 2.0, 1, None, None, None)}


def test_backtest_equals_separate_fits(spark, small):
    table = jobs.price_panel(spark, small).persist()
    out = {(r.test_year, r.target): r for r in model.backtest(table, 2020).collect()}
    assert {y for y, _ in out} == {2020, 2021, 2022, 2023}
    earlier, tested = table.filter("year(date) < 2021"), table.filter("year(date) = 2021")
    fitted = model.fit_price_model(earlier, model.panel_states(earlier))
    errors = tested.select(*[(F.col(t) - fitted.prediction(t)).alias(t) for t in SECTORS]).toPandas()
    for t in SECTORS:
        row = out[2021, t]
        assert (row.train_rows, row.test_rows) == (earlier.count(), tested.count())
        assert row.rmse == pytest.approx(np.sqrt((errors[t] ** 2).mean()), rel=1e-6)
    assert out[2021, "overall"].test_rows == len(errors)


def test_label_policies_agree_without_missing_prices(spark, small, tmp_path):
    t = Tables(spark, small)
    inputs = panels.PanelInputs(t.generation_records, t.census_population, t.retail_prices,
                                t.state_codes, t.inflation_factors)
    real = inputs.real_prices().na.drop(subset=list(SECTORS)).persist()
    inputs.real_prices = lambda: real
    rows = workflows.compare_label_policies(inputs, str(tmp_path), "7").collect()
    by_policy = {p: {r.target: tuple(r)[2:] for r in rows if r.policy == p} for p in ("observed", "zero_labels")}
    assert len(by_policy["observed"]) == 5
    for target, figures in by_policy["observed"].items():
        assert figures == pytest.approx(by_policy["zero_labels"][target], rel=1e-6)
    assert workflows.saved_training(spark, str(tmp_path)) is not None


def test_elasticity_is_the_change_of_the_mean_prediction(spark, small):
    table, fitted = jobs._fitted(spark, small)
    out = model.price_elasticity(table, fitted).filter("state = 'TX' and target = 'residential' and fuel = 'fossil'").first()
    more = {"fossil": F.col("fossil") * 1.01}
    base, scaled = table.filter("state = 'TX'").agg(F.avg(fitted.prediction("residential")),
                                                    F.avg(fitted.prediction("residential", values=more))).first()
    assert out.elasticity == pytest.approx(100 * (scaled / base - 1), rel=1e-4)


def test_search_with_a_hot_state(spark, small):
    """Most requests name one state, too much history to broadcast: same matches for all."""
    panel = jobs.generation_panel(spark, small).persist()
    first = panel.filter("state = 'TX'").na.fill(0.0).orderBy("date").first()
    requests = spark.range(3000).select(
        F.col("id").alias("request_id"), F.lit(True).alias("valid"),
        F.when(F.col("id") % 50 == 0, "CA").otherwise("TX").alias("state"),
        *[F.lit(float(first[f])).alias(f) for f in NUMERIC_FEATURES])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = scenarios.similar_periods(requests, panel, with_state=True)
        per = found.groupBy("state", "rank").agg(F.count("*").alias("n"), F.countDistinct("date").alias("dates")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {(r.state, r["rank"]): (r.n, r.dates) for r in per} == \
        {(s, k): (n, 1) for s, n in (("TX", 2940), ("CA", 60)) for k in range(1, 6)}
