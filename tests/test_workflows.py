"""Entry points that write output: replacement, partial reload, panel files."""

from __future__ import annotations


import pytest

from gridpanel.plans import cleaning, model, panels, reports, workflows
from gridpanel.sources import published
from gridpanel.sources.panel_files import load_serving_panels, read_generation_panel
from gridpanel.sources.published import read_output
from gridpanel.sources.tables import Tables
from tests.lines import line, records


def test_cleaning_replaces_and_reruns(spark, small, tmp_path):
    t = Tables(spark, small)
    out = str(tmp_path / "cleaned")
    first = {r.table_name: r.row_count for r in
             workflows.run_cleaning(t.generation_records, t.retail_prices, t.state_codes, out).collect()}
    again = {r.table_name: r.row_count for r in
             workflows.run_cleaning(t.generation_records, t.retail_prices, t.state_codes, out).collect()}
    assert first == again
    assert set(first) == {"fuel_monthly", "state_annual", "state_monthly", "prices"}
    assert read_output(spark, out, "state_monthly").count() == first["state_monthly"]
    assert first["state_monthly"] == cleaning.state_monthly(t.generation_records).count()


def test_failed_validation_replaces_nothing(spark, small, tmp_path):
    t = Tables(spark, small)
    out = str(tmp_path / "cleaned")
    workflows.run_cleaning(t.generation_records, t.retail_prices, t.state_codes, out)
    before = read_output(spark, out, "state_monthly").count()
    bad = t.generation_records.unionByName(records(spark, [line(code="XYZ")]))
    with pytest.raises(Exception, match="invalid generation line"):
        workflows.run_cleaning(bad, t.retail_prices, t.state_codes, out)
    assert read_output(spark, out, "state_monthly").count() == before


def test_reload_years_keeps_other_years(spark, small, tmp_path):
    t = Tables(spark, small)
    out = str(tmp_path / "cleaned")
    workflows.run_cleaning(t.generation_records, t.retail_prices, t.state_codes, out)
    full = read_output(spark, out, "state_monthly").toPandas()
    reloaded = workflows.reload_years(t.generation_records, out, 2010, 2012).toPandas()
    after = read_output(spark, out, "state_monthly").toPandas()
    key = ["state", "date"]
    assert len(after) == len(full)
    assert after.sort_values(key).reset_index(drop=True).equals(full.sort_values(key).reset_index(drop=True))
    assert set(d.year for d in reloaded.date) == {2010, 2011, 2012}
    again = workflows.reload_years(t.generation_records, out, 2010, 2012).count()
    assert again == len(reloaded)


def test_reload_removes_an_emptied_year(spark, small, tmp_path):
    t = Tables(spark, small)
    out = str(tmp_path / "cleaned")
    workflows.run_cleaning(t.generation_records, t.retail_prices, t.state_codes, out)
    before = {n: read_output(spark, out, n).filter(f"{workflows.YEARS[n]} <> 2016").count() for n in workflows.GENERATION_TABLES}
    without = t.generation_records.filter("report_year <> 2016")
    assert workflows.reload_years(without, out, 2016, 2016).count() == 0
    for name, rows in before.items():
        assert read_output(spark, out, name).filter(f"{workflows.YEARS[name]} = 2016").count() == 0
        assert read_output(spark, out, name).count() == rows
    assert read_output(spark, out, "prices").count() > 0


def test_reload_without_an_earlier_cleaning_runs_again(spark, small, tmp_path):
    t, out = Tables(spark, small), str(tmp_path / "cleaned")
    first = workflows.reload_years(t.generation_records, out, 2015, 2016).count()
    assert workflows.reload_years(t.generation_records, out, 2015, 2016).count() == first > 0
    assert read_output(spark, out, "state_monthly").count() == first


def test_overlapping_reloads_lose_nothing(spark, small, tmp_path, monkeypatch):
    """A run that finds another version published repeats its change on top of it."""
    t, out = Tables(spark, small), str(tmp_path / "cleaned")
    workflows.reload_years(t.generation_records, out, 2015, 2015)
    create, overlapping = workflows.change, [2017, 2018]

    def change_late(spark, root, edit):
        def late(catalog):
            if overlapping:
                workflows.reload_years(t.generation_records, out, *[overlapping.pop()] * 2)
            return edit(catalog)
        return create(spark, root, late)

    monkeypatch.setattr(workflows, "change", change_late)
    workflows.reload_years(t.generation_records, out, 2016, 2016)
    found = {r.date.year for r in read_output(spark, out, "state_monthly").select("date").distinct().collect()}
    assert found == {2015, 2016, 2017, 2018} and published.current(spark, out).number == 4


def test_output_is_seen_only_when_published(spark, tmp_path):
    root = str(tmp_path)
    published.write_tables({"t": spark.range(3)}, root)
    unfinished = published.written(spark.range(9), root, "t")
    assert read_output(spark, root, "t").count() == 3
    # As left by a run that stopped while it published.
    (tmp_path / "versions" / "0000000002").write_text("")
    assert read_output(spark, root, "t").count() == 3
    published.change(spark, root, lambda catalog: catalog.updated({"t": unfinished}))
    assert read_output(spark, root, "t").count() == 9 and published.current(spark, root).number == 3


def test_folders_of_old_versions_are_listed_for_clean_up(spark, tmp_path):
    root = str(tmp_path)
    for n in range(5):
        published.write_tables({"t": spark.range(n + 1)} | ({"kept": spark.range(7)} if n == 0 else {}), root)
    published.written(spark.range(1), root, "t")
    retired = published.retired_folders(spark, root, keep=2).collect()
    assert sorted(r.last_version for r in retired) == [1, 2, 3]
    assert {spark.read.parquet(f"{root}/{r.folder}").count() for r in retired} == {1, 2, 3}


@pytest.mark.parametrize("report", [reports.total_generation, reports.annual_by_fuel, reports.fuel_mix_by_period])
def test_reports_fail_without_census_counts(spark, small, report):
    t = Tables(spark, small)
    panel = panels.generation_panel(t.generation_records, t.census_population.filter("state <> 'TX'"))
    with pytest.raises(Exception, match="no census counts for state TX"):
        report(panel).collect()


def test_training_table_fails_without_an_inflation_factor(spark, small):
    t = Tables(spark, small)
    inputs = panels.PanelInputs(t.generation_records, t.census_population, t.retail_prices,
                                t.state_codes, t.inflation_factors.filter("year <> 2015"))
    with pytest.raises(Exception, match="no inflation factor for year 2015"):
        model.split_assignment(inputs.price_panel()).collect()


def test_training_writes_model_and_panels(spark, small, tmp_path):
    t = Tables(spark, small)
    inputs = panels.PanelInputs(t.generation_records, t.census_population, t.retail_prices,
                                t.state_codes, t.inflation_factors)
    root = str(tmp_path / "training")
    assert workflows.saved_training(spark, root) is None
    metrics = {r.target: r for r in workflows.run_training(inputs, root).collect()}
    paths = workflows.saved_training(spark, root)
    assert set(metrics) == {"all_sectors", "commercial", "industrial", "residential", "overall"}
    served = load_serving_panels(spark, paths.generation_panel, paths.price_panel)
    history = served["history"]
    expected = inputs.generation_panel().na.fill(0.0)
    assert history.count() == expected.count()
    assert history.exceptAll(expected.select(*history.columns)).count() == 0
    assert served["price_panel"].count() == inputs.price_panel().count()


def test_panel_file_with_wrong_header_fails(spark, tmp_path):
    bad = str(tmp_path / "bad.csv")
    spark.createDataFrame([("TX", "2015-01-01", 1.0)], "region string, date string, fossil double") \
        .write.option("header", True).csv(bad)
    with pytest.raises(Exception):
        read_generation_panel(spark, bad).collect()
