"""Each job against its DuckDB reference statement over the same tables (sf0.01)."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from gridpanel import jobs
from gridpanel.plans import cleaning_sql as C
from gridpanel.plans import markets_sql as M
from gridpanel.plans import panels_sql as P

TABLES = ("generation_records", "retail_prices", "state_codes", "inflation_factors",
          "census_population", "sheet_layouts", "scenario_requests")

CASES = {
    "clean_generation_records": (jobs.clean_generation_records, C.CLEAN_GENERATION_RECORDS_SQL),
    "fuel_monthly": (jobs.fuel_monthly, C.FUEL_MONTHLY_SQL),
    "state_annual": (jobs.state_annual, C.STATE_ANNUAL_SQL),
    "state_monthly": (jobs.state_monthly, C.STATE_MONTHLY_SQL),
    "state_fuel_share": (jobs.state_fuel_share, C.STATE_FUEL_SHARE_SQL),
    "annual_monthly_reconciliation": (jobs.annual_monthly_reconciliation, C.ANNUAL_MONTHLY_RECONCILIATION_SQL),
    "unattributed_generation": (jobs.unattributed_generation, C.UNATTRIBUTED_GENERATION_SQL),
    "source_file_audit": (jobs.source_file_audit, C.SOURCE_FILE_AUDIT_SQL),
    "header_normalization": (jobs.header_normalization, C.HEADER_NORMALIZATION_SQL),
    "clean_prices": (jobs.clean_prices, P.CLEAN_PRICES_SQL),
    "unknown_price_areas": (jobs.unknown_price_areas, P.UNKNOWN_PRICE_AREAS_SQL),
    "real_prices": (jobs.real_prices, P.REAL_PRICES_SQL),
    "price_series": (jobs.price_series, P.PRICE_SERIES_SQL),
    "population_by_month": (jobs.population_by_month, P.POPULATION_BY_MONTH_SQL),
    "generation_panel": (jobs.generation_panel, P.GENERATION_PANEL_SQL),
    "price_panel": (jobs.price_panel, P.PRICE_PANEL_SQL),
    "total_generation": (jobs.total_generation, P.TOTAL_GENERATION_SQL),
    "annual_by_fuel": (jobs.annual_by_fuel, P.ANNUAL_BY_FUEL_SQL),
    "monthly_by_fuel": (jobs.monthly_by_fuel, P.MONTHLY_BY_FUEL_SQL),
    "seasonality_zscore": (jobs.seasonality_zscore, P.SEASONALITY_ZSCORE_SQL),
    "seasonality_of_peak": (jobs.seasonality_of_peak, P.SEASONALITY_OF_PEAK_SQL),
    "per_capita_monthly": (jobs.per_capita_monthly, P.PER_CAPITA_MONTHLY_SQL),
    "per_capita_annual": (jobs.per_capita_annual, P.PER_CAPITA_ANNUAL_SQL),
    "fuel_mix_by_period": (jobs.fuel_mix_by_period, P.FUEL_MIX_BY_PERIOD_SQL),
    "fuel_mix_change": (jobs.fuel_mix_change, P.FUEL_MIX_CHANGE_SQL),
    "dashboard_series": (jobs.dashboard_series, P.DASHBOARD_SERIES_SQL),
    "national_fuel_share_annual": (jobs.national_fuel_share_annual, P.NATIONAL_FUEL_SHARE_ANNUAL_SQL),
    "price_decade_means": (jobs.price_decade_means, P.PRICE_DECADE_MEANS_SQL),
    "price_decade_ranks": (jobs.price_decade_ranks, P.PRICE_DECADE_RANKS_SQL),
    "price_rank_extremes_all_sectors": (jobs.price_rank_extremes_all_sectors, P.PRICE_RANK_EXTREMES_ALL_SECTORS_SQL),
    "price_rank_extremes_residential": (jobs.price_rank_extremes_residential, P.PRICE_RANK_EXTREMES_RESIDENTIAL_SQL),
    "describe_price_panel": (jobs.describe_price_panel, P.DESCRIBE_PRICE_PANEL_SQL),
    "typical_values": (jobs.typical_values, P.TYPICAL_VALUES_SQL),
    "market_concentration": (jobs.market_concentration, M.MARKET_CONCENTRATION_SQL),
    "power_balance": (jobs.power_balance, M.POWER_BALANCE_SQL),
    "sector_yearbook": (jobs.sector_yearbook, M.SECTOR_YEARBOOK_SQL),
    "repair_prices": (jobs.repair_prices, M.REPAIR_PRICES_SQL),
    "publish_releases": (jobs.publish_releases, M.PUBLISH_RELEASES_SQL),
    "split_assignment": (jobs.split_assignment, P.SPLIT_ASSIGNMENT_SQL),
}


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(medium, t)}.parquet')")
    yield con
    con.close()


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_frames_match(ours: pd.DataFrame, ref: pd.DataFrame):
    ref = ref[list(ours.columns)]
    assert len(ours) == len(ref)
    a, b = _sorted(ours.round(6)), _sorted(ref.round(6))
    for c in ours.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            ok = np.isclose(x.astype(float), y.astype(float), rtol=1e-9, atol=1e-6, equal_nan=True)
        else:
            ok = (x.astype(str) == y.astype(str)).to_numpy()
        assert ok.all(), f"column {c} differs in {(~ok).sum()} rows"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, medium, duck, name):
    job, sql = CASES[name]
    assert_frames_match(job(spark, medium).toPandas(), duck.execute(sql).df())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_scenarios_matches_reference_sql(spark, data_dir, folder):
    from gridpanel.plans.scenarios_sql import PARSE_SCENARIOS_SQL
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in ("scenario_requests", "state_codes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    ref = con.execute(PARSE_SCENARIOS_SQL).df()
    ours = jobs.parse_scenarios(spark, root).toPandas()
    ours["error"] = ours["error"].notna()
    ref["error"] = ref["error"].notna()
    assert_frames_match(ours, ref)
