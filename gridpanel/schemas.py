"""Declared schemas of the inputs, for readers that cannot infer them (streams, CSV)."""

from __future__ import annotations

from gridpanel.constants import MONTH_COLUMNS

GENERATION_RECORDS_SCHEMA = ", ".join([
    "plant_id bigint", "plant_name string", "operator_name string", "plant_state string",
    "prime_mover string", "reported_fuel_code string", "aer_fuel_code string",
    *[f"{m} string" for m in MONTH_COLUMNS],
    "net_generation_mwh double", "report_year int", "source_file string", "sheet_row int",
    "loaded_at timestamp_ntz"])

SCENARIO_REQUESTS_SCHEMA = "request_id bigint, submitted_at timestamp_ntz, query string"
