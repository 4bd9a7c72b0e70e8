"""The three entry points that write output: cleaning, training and what-if scoring.

Each one publishes its output as a unit (see `gridpanel.sources.published`), so a
rerun, also after a stop part-way, leaves the same tables.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.constants import FIRST_YEAR, FUELS, LAST_YEAR, NUMERIC_FEATURES, SECTORS
from gridpanel.operators.reshape import append_by_name
from gridpanel.plans import cleaning, model as price_model, panels, prices, scenarios, state_models
from gridpanel.sources.model_store import save_model
from gridpanel.sources.panel_files import write_panel_csv
from gridpanel.sources.published import (Table, change, current, new_folder, read_output, write_tables,
                                          written)
from gridpanel.sources.sinks import materialize

# Names of the written tables.
FUEL_MONTHLY = "fuel_monthly"
STATE_ANNUAL = "state_annual"
STATE_MONTHLY = "state_monthly"
PRICES = "prices"
GENERATION_TABLES = (FUEL_MONTHLY, STATE_ANNUAL, STATE_MONTHLY)

# Generation tables are stored in parts by year, so that a range of years can be replaced.
YEARS = {FUEL_MONTHLY: "year(date)", STATE_ANNUAL: "year", STATE_MONTHLY: "year(date)"}


def _generation_tables(records: DataFrame, first_year: int, last_year: int) -> dict[str, DataFrame]:
    lines = cleaning.clean_generation_lines(records, first_year, last_year)
    totals = materialize(cleaning.category_totals(lines))
    return {
        FUEL_MONTHLY: cleaning.fuel_monthly_from_totals(totals),
        STATE_ANNUAL: cleaning.state_annual_from_totals(totals),
        STATE_MONTHLY: cleaning.state_monthly_from_totals(totals),
    }


def run_cleaning(records: DataFrame, retail: DataFrame, codes: DataFrame, out_root: str,
                 first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Build fuel_monthly, state_annual, state_monthly and prices and replace them under
    `out_root`. Returns (table_name, row_count) per written table.

    Every line is validated while the shared aggregate is computed, before any table
    is replaced.
    """
    tables = _generation_tables(records, first_year, last_year)
    tables[PRICES] = prices.clean_prices(retail, codes)
    counts = write_tables(tables, out_root, YEARS)
    spark = records.sparkSession
    return spark.createDataFrame([(name, int(counts[name])) for name in tables],
                                 "table_name string, row_count bigint")


def reload_years(records: DataFrame, out_root: str, first_year: int, last_year: int) -> DataFrame:
    """Rebuild the generation tables for report years first_year..last_year only.

    A new version of the tables is published with the chosen years as computed, also where
    they are empty now. All other years stay as they are, also those that an overlapping run
    publishes meanwhile. Returns the new state_monthly rows of the chosen years.
    """
    if not (FIRST_YEAR <= first_year <= last_year <= LAST_YEAR):
        raise ValueError(f"years must lie within {FIRST_YEAR}..{LAST_YEAR}")
    tables = _generation_tables(records, first_year, last_year)
    new = {name: written(rows, out_root, name, YEARS[name]) for name, rows in tables.items()}
    chosen = lambda year: first_year <= int(year) <= last_year
    change(records.sparkSession, out_root, lambda catalog: catalog.updated(
        {name: catalog.tables.get(name, table).with_parts(table, chosen) for name, table in new.items()}))
    return tables[STATE_MONTHLY]


class TrainingPaths:
    """Where training writes the model and the two panel files."""

    def __init__(self, root: str):
        self.root = root
        self.model = os.path.join(root, "price_model")
        self.generation_panel = os.path.join(root, "generation_panel.csv")
        self.price_panel = os.path.join(root, "price_panel.csv")


MODEL = "training"


def saved_training(spark: SparkSession, root: str) -> TrainingPaths | None:
    """Files of the newest complete training run under `root`, None if there is none."""
    run = current(spark, root).tables.get(MODEL)
    return TrainingPaths(os.path.join(root, run.parts[""])) if run else None


def _publish_training(spark: SparkSession, root: str, folder: str) -> None:
    change(spark, root, lambda catalog: catalog.updated({MODEL: Table("", {"": folder})}))


def run_training(inputs: panels.PanelInputs, root: str,
                 seed: str = price_model.DEFAULT_SEED) -> DataFrame:
    """Build the training table, fit the four price models on the training split, save
    the model and both panels under `root` as one version, and return hold-out accuracy
    per target."""
    panel = materialize(inputs.generation_panel())
    table = materialize(panels.price_panel_from(panel, inputs.real_prices()))
    states = price_model.panel_states(table)
    train = table.filter(~price_model.split_flag(seed))
    fitted = price_model.fit_price_model(train, states)
    folder = new_folder()
    paths = TrainingPaths(os.path.join(root, folder))
    save_model(fitted, table.sparkSession, paths.model)
    write_panel_csv(panel, paths.generation_panel)
    write_panel_csv(table, paths.price_panel)
    _publish_training(table.sparkSession, root, folder)
    return price_model.evaluate(price_model.predictions_long(table, fitted, seed))


def compare_label_policies(inputs: panels.PanelInputs, root: str,
                           seed: str = price_model.DEFAULT_SEED) -> DataFrame:
    """Fit the price models without the rows that lack a price, save them under `root`, and
    compare them with models that read a missing price as 0.

    Policy 'observed' is fitted on the training rows with all four prices, 'zero_labels' on
    all training rows. Both are judged on the test rows with all four prices.
    """
    complete = reduce(and_, [F.col(s).isNotNull() for s in SECTORS])
    joined = inputs.joined().withColumn("complete", complete)
    table = materialize(panels.zero_filled(joined, [*FUELS, *SECTORS]))
    spark, states = table.sparkSession, price_model.panel_states(table)
    train = table.filter(~price_model.split_flag(seed))
    results = []
    for policy, rows in (("observed", train.filter("complete")), ("zero_labels", train)):
        fitted = price_model.fit_price_model(rows, states)
        if policy == "observed":
            folder = new_folder()
            save_model(fitted, spark, TrainingPaths(os.path.join(root, folder)).model)
            _publish_training(spark, root, folder)
        scores = price_model.evaluate(price_model.predictions_long(table.filter("complete"), fitted, seed))
        results.append(scores.select(F.lit(policy).alias("policy"), "target",
                                     F.lit(rows.count()).cast("long").alias("train_rows"), "test_rows", "rmse", "r2"))
    return append_by_name(results)


STATE_MODELS = "state_price_models"


def train_state_models(table: DataFrame, linear: price_model.PriceModel, out_root: str,
                       seed: str = price_model.DEFAULT_SEED) -> DataFrame:
    """Fit curved price models per state on the training rows, save them under `out_root`, and
    set their predictions for the test rows beside those of the linear model."""
    weights = state_models.fit_state_models(table.filter(~price_model.split_flag(seed)))
    write_tables({STATE_MODELS: weights.coalesce(1)}, out_root)
    entries = [F.struct(F.lit(t).alias("target"), F.col(t).alias("actual"), linear.prediction(t).alias("linear_predicted"))
               for t in linear.targets]
    test = table.filter(price_model.split_flag(seed)).select("state", "date", *NUMERIC_FEATURES, F.inline(F.array(*entries)))
    saved = read_output(table.sparkSession, out_root, STATE_MODELS)
    return state_models.with_state_predictions(test, saved, "linear_predicted").select(
        "state", "date", "target", "actual", "linear_predicted", "predicted")


def run_scenario_report(requests: DataFrame, codes: DataFrame, model: price_model.PriceModel,
                        history: DataFrame, price_panel: DataFrame, out_root: str) -> DataFrame:
    """Answer a batch of what-if requests with a fitted model and the current panels.

    Writes similar_periods, matched_prices and typical_values keyed by request_id
    under `out_root` and returns one answer row per request.
    """
    parsed = scenarios.parse_scenarios(requests, codes)
    matches = scenarios.similar_periods(parsed, history, with_state=True).persist()
    write_tables(scenarios.side_tables(parsed, matches, history, price_panel), out_root)
    matches.unpersist()
    return scenarios.scenario_answers(parsed, model)
