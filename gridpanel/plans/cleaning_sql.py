"""Reference SQL (DuckDB dialect) for the cleaning jobs, over tables registered under
their input names. Tests compare the Spark jobs with these statements."""

from __future__ import annotations

from gridpanel.constants import FUEL_CODES, FUELS, MONTH_COLUMNS


def _category_case() -> str:
    branches = " ".join(
        "WHEN aer_fuel_code IN ({}) THEN '{}'".format(", ".join(f"'{c}'" for c in codes), cat)
        for cat, codes in FUEL_CODES.items())
    return f"CASE {branches} ELSE error('unknown fuel code') END"


def _month_value(m: str) -> str:
    return (f"CASE WHEN {m} IS NULL THEN NULL WHEN {m} = '.' THEN 0.0 "
            f"ELSE CAST(trim({m}) AS DOUBLE) END AS {m}")


CLEAN_LINES_SQL = f"""
SELECT DISTINCT source_file, sheet_row, plant_id, plant_state AS state, aer_fuel_code,
       {_category_case()} AS fuel_category, report_year,
       {", ".join(_month_value(m) for m in MONTH_COLUMNS)},
       CAST(net_generation_mwh AS DOUBLE) AS net_generation_mwh
FROM generation_records
WHERE report_year BETWEEN 2001 AND 2023 AND aer_fuel_code IS DISTINCT FROM 'HPS'
"""

_MONTHS_LONG = " UNION ALL ".join(
    f"SELECT fuel_category, state, make_date(report_year, {i}, 1) AS date, {m} AS v FROM clean"
    for i, m in enumerate(MONTH_COLUMNS, start=1))

CLEAN_GENERATION_RECORDS_SQL = CLEAN_LINES_SQL

FUEL_MONTHLY_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}), long AS ({_MONTHS_LONG})
SELECT fuel_category, date, coalesce(sum(v), 0.0) AS units_mwh
FROM long GROUP BY fuel_category, date
"""

UNATTRIBUTED_GENERATION_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}), long AS ({_MONTHS_LONG})
SELECT fuel_category, date, coalesce(sum(v), 0.0) AS units_mwh
FROM long WHERE state IS NULL GROUP BY fuel_category, date
"""

STATE_ANNUAL_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
cat AS (SELECT state, report_year AS year, fuel_category,
               coalesce(sum(net_generation_mwh), 0.0) AS v
        FROM clean WHERE state IS NOT NULL GROUP BY ALL)
SELECT state, CAST(year AS INTEGER) AS year,
       {", ".join(f"max(CASE WHEN fuel_category = '{f}' THEN v END) AS {f}" for f in FUELS)}
FROM cat GROUP BY state, year
"""

STATE_MONTHLY_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
long AS ({_MONTHS_LONG}),
cat AS (SELECT state, date, fuel_category, coalesce(sum(v), 0.0) AS v
        FROM long WHERE state IS NOT NULL GROUP BY ALL)
SELECT state, date,
       {", ".join(f"max(CASE WHEN fuel_category = '{f}' THEN v END) AS {f}" for f in FUELS)}
FROM cat GROUP BY state, date
"""

STATE_FUEL_SHARE_SQL = f"""
WITH annual AS ({STATE_ANNUAL_SQL}),
t AS (SELECT *, {" + ".join(f"coalesce({f}, 0)" for f in FUELS)} AS total,
             {" OR ".join(f"{f} IS NOT NULL" for f in FUELS)} AS any_value
      FROM annual)
SELECT state, year,
       {", ".join(f"CASE WHEN any_value AND total <> 0 THEN {f} / total END AS {f}" for f in FUELS)}
FROM t
"""

ANNUAL_MONTHLY_RECONCILIATION_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
g AS (SELECT state, CAST(report_year AS INTEGER) AS year, fuel_category,
             coalesce(sum(net_generation_mwh), 0.0) AS annual_mwh,
             {" + ".join(f"coalesce(sum({m}), 0.0)" for m in MONTH_COLUMNS)} AS monthly_mwh
      FROM clean WHERE state IS NOT NULL GROUP BY ALL)
SELECT state, year, fuel_category, annual_mwh, monthly_mwh, annual_mwh - monthly_mwh AS difference
FROM g
"""

SOURCE_FILE_AUDIT_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT sheet_row) AS distinct_rows,
       count(*) - count(DISTINCT sheet_row) AS repeated_rows,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       count(DISTINCT report_year) AS report_years,
       count(DISTINCT CASE WHEN plant_state IS NULL THEN sheet_row END) AS null_state_lines,
       count(DISTINCT CASE WHEN aer_fuel_code = 'HPS' THEN sheet_row END) AS storage_lines
FROM generation_records GROUP BY source_file
"""

HEADER_NORMALIZATION_SQL = """
WITH n AS (
  SELECT report_year, position, raw_header,
         trim(replace(lower(raw_header), chr(10), ' ')) AS n0
  FROM sheet_layouts),
r AS (SELECT *, CASE WHEN n0 = 'plant state' THEN 'state' ELSE n0 END AS n1 FROM n)
SELECT report_year, position, raw_header,
       CASE WHEN contains(n1, 'netgen') AND NOT contains(n1, '_')
            THEN regexp_replace(n1, ' +', '_', 'g') ELSE n1 END AS column_name,
       (regexp_matches(column_name, '^net.*gen') OR contains(column_name, 'aer fuel type code')
        OR contains(column_name, 'state')) AS kept
FROM r
"""
