"""Ready-to-run jobs over a folder of input tables.

Every function takes a SparkSession and the folder holding the input tables
(`<root>/<table>.parquet`) and returns a DataFrame. Jobs that write output put it under
`output_root`, one folder per input root, where later applications find it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from gridpanel.operators.ordering import preview, sort_rows
from gridpanel.plans import (audit, cleaning, markets, panels, prices, quarantine, releases, reports, scenarios,
                             studies, workflows)
from gridpanel.plans import model as price_model
from gridpanel.sources.model_store import load_model
from gridpanel.sources.panel_files import load_serving_panels
from gridpanel.sources.published import read_output, write_tables
from gridpanel.sources.sinks import reuse
from gridpanel.sources.tables import Tables


def output_root(spark: SparkSession, root: str) -> str:
    """Output folder of the jobs reading `root`, the same for every application.

    It lies under `spark.gridpanel.outputDir`, or under the warehouse folder if that is
    not set."""
    base = spark.conf.get("spark.gridpanel.outputDir", None) or spark.conf.get("spark.sql.warehouse.dir")
    key = hashlib.sha1(os.path.abspath(root).encode("utf-8")).hexdigest()[:12]
    return os.path.join(base, "gridpanel-output", key)


def _inputs(spark: SparkSession, root: str) -> panels.PanelInputs:
    t = Tables(spark, root)
    return panels.PanelInputs(t.generation_records, t.census_population, t.retail_prices,
                              t.state_codes, t.inflation_factors)


def _panel(spark, root):
    return _inputs(spark, root).generation_panel()


def _price_panel(spark, root):
    return _inputs(spark, root).price_panel()


def _training_root(spark, root) -> str:
    return os.path.join(output_root(spark, root), "training")


def _fitted(spark, root, seed: str = price_model.DEFAULT_SEED):
    # The training table is read three times (states, moments, predictions); it has one
    # row per state and month, so it is computed once and kept.
    table = reuse(_price_panel(spark, root))
    states = price_model.panel_states(table)
    return table, price_model.fit_price_model(table.filter(~price_model.split_flag(seed)), states)


def _saved_training(spark, root) -> workflows.TrainingPaths:
    """The newest training run, training first only if there has never been one."""
    saved = workflows.saved_training(spark, _training_root(spark, root))
    if saved is None:
        workflows.run_training(_inputs(spark, root), _training_root(spark, root))
        saved = workflows.saved_training(spark, _training_root(spark, root))
    return saved


def saved_model(spark, root) -> price_model.PriceModel:
    """The price model of the newest training run."""
    return load_model(spark, _saved_training(spark, root).model)


def search_tables(spark, root) -> tuple[DataFrame, DataFrame]:
    """(history, price panel) that similar months are searched in, from the current tables."""
    panel = reuse(_panel(spark, root))
    return (scenarios.search_history(panel),
            panels.price_panel_from(panel, _inputs(spark, root).real_prices()))


# Cleaning.

def clean_generation_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed, classified generation lines of 2001-2023 (repeats once, no storage)."""
    return cleaning.clean_generation_lines(Tables(spark, root).generation_records)


def fuel_monthly(spark: SparkSession, root: str) -> DataFrame:
    """National monthly MWh per fuel category, lines without a state included."""
    return cleaning.fuel_monthly(Tables(spark, root).generation_records)


def state_annual(spark: SparkSession, root: str) -> DataFrame:
    """Annual MWh by state and category from the reported annual column."""
    return cleaning.state_annual(Tables(spark, root).generation_records)


def state_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly MWh by state and category, the base of every panel."""
    return cleaning.state_monthly(Tables(spark, root).generation_records)


def state_fuel_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of a state's reported annual generation."""
    return cleaning.state_fuel_share(Tables(spark, root).generation_records)


def annual_monthly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported annual MWh against the month sums per state, year and category."""
    return cleaning.annual_monthly_reconciliation(Tables(spark, root).generation_records)


def unattributed_generation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly MWh per category of lines without a state."""
    return cleaning.unattributed_generation(Tables(spark, root).generation_records)


def source_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-workbook audit of the raw generation lines."""
    return audit.source_file_audit(Tables(spark, root).generation_records)


def header_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Normalised name and kept flag of every raw sheet header."""
    return audit.header_normalization(Tables(spark, root).sheet_layouts)


def month_labels(spark: SparkSession, root: str) -> DataFrame:
    """Calendar month reported by each monthly generation header."""
    return audit.month_labels(Tables(spark, root).sheet_layouts)


def record_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distribution of line-level monthly MWh per fuel category."""
    return audit.record_value_quantiles(Tables(spark, root).generation_records)


def preview_generation_lines(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The raw lines loaded last, to look at new workbooks before they are cleaned."""
    return preview(Tables(spark, root).generation_records, ["loaded_at", "source_file", "sheet_row"], n,
                   [True, False, False])


def etl_results(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job, replacing its four tables; row count per table."""
    t = Tables(spark, root)
    return workflows.run_cleaning(t.generation_records, t.retail_prices, t.state_codes,
                                  os.path.join(output_root(spark, root), "cleaned"))


def reload_years(spark: SparkSession, root: str, first_year: int = 2015,
                 last_year: int = 2018) -> DataFrame:
    """Rebuild the generation tables of a year range; state_monthly rows of those years."""
    t = Tables(spark, root)
    return workflows.reload_years(t.generation_records,
                                  os.path.join(output_root(spark, root), "cleaned"),
                                  first_year, last_year)


def quarantine_generation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write loadable and faulty lines apart, the faulty ones with reasons; counts per file."""
    return quarantine.quarantine_generation_lines(
        Tables(spark, root).generation_records, os.path.join(output_root(spark, root), "quarantine"))


def plant_histories(spark: SparkSession, root: str) -> DataFrame:
    """Years, output, peak and main fuels of every plant, to find closures and conversions."""
    return studies.plant_histories(clean_generation_records(spark, root))


def publish_releases(spark: SparkSession, root: str, keep: int = 5) -> DataFrame:
    """Publish state_monthly as known at each year's end; figures and revisions per release."""
    return releases.publish_releases(Tables(spark, root).generation_records,
                                     os.path.join(output_root(spark, root), "releases"), keep)


def market_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How few operators dominate each state's generation, per year."""
    return markets.market_concentration(
        cleaning.clean_generation_lines(Tables(spark, root).generation_records, also=("operator_name",)))


# Prices.

def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """State-level nominal monthly prices with postal codes, before 2024."""
    t = Tables(spark, root)
    return prices.clean_prices(t.retail_prices, t.state_codes)


def unknown_price_areas(spark: SparkSession, root: str) -> DataFrame:
    """Price areas without a state code (regional roll-ups)."""
    t = Tables(spark, root)
    return prices.unknown_price_areas(t.retail_prices, t.state_codes)


def real_prices(spark: SparkSession, root: str) -> DataFrame:
    """Inflation-adjusted prices per state and month, one column per target sector."""
    return _inputs(spark, root).real_prices()


def price_series(spark: SparkSession, root: str, state: str = "New York") -> DataFrame:
    """Nominal price history of one state for the default sectors."""
    t = Tables(spark, root)
    return prices.price_series(prices.clean_prices(t.retail_prices, t.state_codes),
                               t.state_codes, state)


def power_balance(spark: SparkSession, root: str) -> DataFrame:
    """Generation against sales per state and year."""
    return markets.power_balance(state_monthly(spark, root), clean_prices(spark, root))


def sector_yearbook(spark: SparkSession, root: str) -> DataFrame:
    """Sales, their yearly change and the average bill per customer sector."""
    return markets.sector_yearbook(clean_prices(spark, root), Tables(spark, root).inflation_factors)


def repair_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices with missing ones recovered; the repaired training table is written."""
    repaired = reuse(markets.repaired_prices(clean_prices(spark, root), Tables(spark, root).inflation_factors))
    write_tables({"repaired_price_panel": markets.repaired_price_panel(_panel(spark, root), repaired)},
                 os.path.join(output_root(spark, root), "repaired"))
    return repaired


# Panels.

def population_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated monthly population per census state, 2001-2023."""
    return panels.population_by_month(Tables(spark, root).census_population)


def generation_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly state generation panel with population."""
    return _panel(spark, root)


def price_panel(spark: SparkSession, root: str) -> DataFrame:
    """The zero-filled training table."""
    return _price_panel(spark, root)


def load_serving_panels_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the written panel files with declared schemas; zero-filled history."""
    saved = _saved_training(spark, root)
    served = load_serving_panels(spark, saved.generation_panel, saved.price_panel)
    # Reads every value, so that a price file that does not fit fails here.
    served["price_panel"].write.format("noop").mode("overwrite").save()
    return served["history"]


# Reports.

def total_generation(spark, root):
    """National all-fuel MWh per month."""
    return reports.total_generation(_panel(spark, root))


def annual_by_fuel(spark, root):
    """National MWh per year and fuel."""
    return reports.annual_by_fuel(_panel(spark, root))


def monthly_by_fuel(spark, root):
    """National MWh per month and fuel, long form."""
    return reports.monthly_by_fuel(_panel(spark, root))


def seasonality_zscore(spark, root):
    """Calendar-month totals after 2010, standardized per fuel."""
    return reports.seasonality_zscore(_panel(spark, root))


def seasonality_of_peak(spark, root):
    """Calendar-month totals after 2010 over each fuel's peak month."""
    return reports.seasonality_of_peak(_panel(spark, root))


def per_capita_monthly(spark, root):
    """National MWh per person per month; total in kWh."""
    return reports.per_capita_monthly(_panel(spark, root))


def per_capita_annual(spark, root):
    """Yearly sum of monthly kWh per person, mean population."""
    return reports.per_capita_annual(reports.per_capita_monthly(_panel(spark, root)))


def fuel_mix_by_period(spark, root):
    """Fuel mix per state and five-year period."""
    return reports.fuel_mix_by_period(_panel(spark, root))


def fuel_mix_change(spark, root):
    """Change of each state's fuel mix between 2000 and 2020."""
    return reports.fuel_mix_change(reports.fuel_mix_by_period(_panel(spark, root)))


def dashboard_series(spark, root):
    """Per-fuel series of every state-month; the seasonal profile is written beside it."""
    tables = reports.dashboard(reuse(_panel(spark, root)))
    write_tables({"seasonality_of_peak": tables["seasonality_of_peak"]},
                 os.path.join(output_root(spark, root), "dashboard"))
    return tables["series"]


def national_fuel_share_annual(spark, root):
    """Each fuel's share of national annual generation."""
    return reports.national_fuel_share_annual(reports.annual_by_fuel(_panel(spark, root)))


def price_decade_means(spark, root):
    """Mean real price per decade, state and sector."""
    return reports.price_decade_means(_price_panel(spark, root))


def price_decade_ranks(spark, root):
    """Dense rank of states by decade-mean real price."""
    return reports.price_decade_ranks(reports.price_decade_means(_price_panel(spark, root)))


def price_rank_extremes_all_sectors(spark, root):
    """Cheapest and dearest states by all-sector decade-mean price."""
    ranks = reports.price_decade_ranks(reports.price_decade_means(_price_panel(spark, root)))
    return reports.price_rank_extremes(ranks, "all_sectors")


def price_rank_extremes_residential(spark, root):
    """Cheapest and dearest states by residential decade-mean price."""
    ranks = reports.price_decade_ranks(reports.price_decade_means(_price_panel(spark, root)))
    return reports.price_rank_extremes(ranks, "residential")


def price_rank_table(spark, root):
    """Rank of each state and sector in each decade side by side, and its change."""
    ranks = reports.price_decade_ranks(reports.price_decade_means(_price_panel(spark, root)))
    return reports.price_rank_table(ranks)


def describe_price_panel(spark, root):
    """Summary statistics of the joined table before zero fill."""
    return reports.describe_price_panel(_inputs(spark, root).joined())


def correlation_matrix(spark, root):
    """Absolute Pearson correlations of the joined table before zero fill."""
    return reports.correlation_matrix(_inputs(spark, root).joined())


def typical_values(spark, root):
    """Per-state typical monthly generation and population."""
    return reports.state_typical_values(_panel(spark, root))


def state_yearbook(spark, root):
    """Generation, population and real price per state and year, written sorted."""
    t, out = Tables(spark, root), os.path.join(output_root(spark, root), "yearbook")
    book = studies.state_yearbook(_panel(spark, root), prices.clean_prices(t.retail_prices, t.state_codes),
                                  t.inflation_factors)
    write_tables({"state_yearbook": sort_rows(book, ["state", "year"])}, out)
    return read_output(spark, out, "state_yearbook")


def nonfossil_growth_and_price(spark, root):
    """Growth of non-fossil generation since the early 2000s beside the change in price."""
    return studies.nonfossil_growth_and_price(state_monthly(spark, root), real_prices(spark, root))


# Model.

def split_assignment(spark, root):
    """Reproducible train/test membership of every training-table row."""
    return price_model.split_assignment(_price_panel(spark, root))


def feature_matrix(spark, root):
    """Model inputs of every training-table row in long form."""
    return price_model.feature_matrix(reuse(_price_panel(spark, root)))


def train_price_model(spark, root):
    """Fit and save the price model and panels; hold-out accuracy per target."""
    return workflows.run_training(_inputs(spark, root), _training_root(spark, root))


def train_on_observed_prices(spark, root):
    """Fit and save models without rows that lack a price; accuracy beside zero labels."""
    return workflows.compare_label_policies(
        _inputs(spark, root), os.path.join(output_root(spark, root), "training-observed"))


def train_nonlinear_price_model(spark, root):
    """Fit and save curved price models per state; test predictions beside the linear ones."""
    table, fitted = _fitted(spark, root)
    return workflows.train_state_models(table, fitted, os.path.join(output_root(spark, root), "training-by-state"))


def price_outlook(spark, root):
    """Generation, population and prices until 2030 if the last ten years' trends continue."""
    _, fitted = _fitted(spark, root)
    return markets.price_outlook(_panel(spark, root), Tables(spark, root).census_population, fitted)


def new_plant_revenue(spark, root, year: int = 2023):
    """Revenue of one more typical plant per state and non-fossil fuel."""
    table, fitted = _fitted(spark, root)
    return markets.new_plant_revenue(clean_generation_records(spark, root), table, fitted, year)


def price_model_backtest(spark, root, first_test_year: int = 2011):
    """Accuracy on each year of models fitted on all years before it."""
    return price_model.backtest(reuse(_price_panel(spark, root)), first_test_year)


def state_price_elasticity(spark, root):
    """Effect of more generation of each fuel on each state's predicted prices."""
    table, fitted = _fitted(spark, root)
    return price_model.price_elasticity(table, fitted)


def model_coefficients(spark, root):
    """Fitted weights per target and term."""
    _, fitted = _fitted(spark, root)
    return price_model.model_coefficients(fitted, spark)


def panel_predictions(spark, root):
    """Actual and predicted prices of every training-table row and target."""
    table, fitted = _fitted(spark, root)
    return price_model.predictions_long(table, fitted)


def error_distribution_test(spark, root):
    """Histogram of percent errors on test rows, 20 shared log bins."""
    table, fitted = _fitted(spark, root)
    return price_model.error_distribution(price_model.predictions_long(table, fitted),
                                          bins=20, test_only=True, offset=2.0)


def error_distribution_all(spark, root):
    """Histogram of relative errors on all rows, 50 shared log bins."""
    table, fitted = _fitted(spark, root)
    return price_model.error_distribution(price_model.predictions_long(table, fitted),
                                          bins=50, test_only=False, offset=0.0)


def what_if_from_history(spark, root, month: dt.date = dt.date(2013, 6, 1),
                         factor: float = 1.25):
    """Predicted prices of each state's month against the same month with scaled generation."""
    table, fitted = _fitted(spark, root)
    return scenarios.what_if_from_history(table, fitted, month, factor)


# What-if requests.

def parse_scenarios(spark, root):
    """Parsed what-if requests, malformed ones flagged."""
    t = Tables(spark, root)
    return scenarios.parse_scenarios(t.scenario_requests, t.state_codes)


def scenario_answer_errors(spark, root):
    """Invalid what-if requests counted by kind of error and state typed."""
    t = Tables(spark, root)
    return scenarios.scenario_answer_errors(t.scenario_requests, t.state_codes)


def scenario_predictions(spark, root):
    """Predicted prices of every valid request from the saved model."""
    t = Tables(spark, root)
    fitted = saved_model(spark, root)
    return scenarios.scenario_predictions(
        scenarios.parse_scenarios(t.scenario_requests, t.state_codes), fitted)


def similar_periods(spark, root):
    """Five best-correlated historical months per valid request."""
    t = Tables(spark, root)
    history, price_panel = search_tables(spark, root)
    return scenarios.similar_periods(
        scenarios.parse_scenarios(t.scenario_requests, t.state_codes), history)


def similar_periods_by_population(spark, root):
    """Five best-correlated months among the ten nearest in population."""
    t = Tables(spark, root)
    history, price_panel = search_tables(spark, root)
    return scenarios.similar_periods_by_population(
        scenarios.parse_scenarios(t.scenario_requests, t.state_codes), history)


def scenario_matched_prices(spark, root):
    """Observed values and prices of each request's matched months."""
    t = Tables(spark, root)
    history, price_panel = search_tables(spark, root)
    parsed = scenarios.parse_scenarios(t.scenario_requests, t.state_codes)
    matches = scenarios.similar_periods(parsed, history, with_state=True)
    return scenarios.scenario_matched_prices(matches, price_panel)


def scenario_typical_values(spark, root):
    """Typical values of the state of each valid request."""
    t = Tables(spark, root)
    history, price_panel = search_tables(spark, root)
    return scenarios.scenario_typical_values(
        scenarios.parse_scenarios(t.scenario_requests, t.state_codes), history)


def scenario_report(spark, root):
    """Answer every request with the saved model; side tables written per request."""
    t = Tables(spark, root)
    history, price_panel = search_tables(spark, root)
    return workflows.run_scenario_report(t.scenario_requests, t.state_codes, saved_model(spark, root),
                                         history, price_panel,
                                         os.path.join(output_root(spark, root), "scenario_report"))
