"""Reference SQL (DuckDB dialect) for the price cleaning, the panels and the reports,
over tables registered under their input names. Tests compare the Spark jobs with
these statements."""

from __future__ import annotations

from gridpanel.constants import FUELS, SECTORS
from gridpanel.plans.cleaning_sql import STATE_MONTHLY_SQL

_FUEL_LIST = ", ".join(FUELS)
_ZERO_FUELS = ", ".join(f"coalesce({f}, 0.0) AS {f}" for f in FUELS)
_ROW_TOTAL = " + ".join(f"coalesce({f}, 0.0)" for f in FUELS)

CLEAN_PRICES_SQL = """
SELECT c.shorthand AS state, make_date(p.year, p.month, 1) AS date, p.sectorName AS sector,
       p.customers, p.price, p.revenue, p.sales
FROM retail_prices p JOIN state_codes c ON p.stateDescription = c.State
WHERE p.year < 2024
"""

UNKNOWN_PRICE_AREAS_SQL = """
SELECT DISTINCT stateDescription AS area FROM retail_prices
WHERE stateDescription NOT IN (SELECT State FROM state_codes)
"""

REAL_PRICES_SQL = f"""
WITH p AS ({CLEAN_PRICES_SQL}),
r AS (SELECT p.state, p.date, replace(p.sector, ' ', '_') AS sector, p.price / i.adj AS v
      FROM p JOIN inflation_factors i ON year(p.date) = i.year
      WHERE p.price > 0 AND p.sector IN ('all sectors', 'commercial', 'industrial', 'residential'))
SELECT state, date, {", ".join(f"max(CASE WHEN sector = '{s}' THEN v END) AS {s}" for s in SECTORS)}
FROM r GROUP BY state, date
"""

PRICE_SERIES_SQL = f"""
WITH p AS ({CLEAN_PRICES_SQL})
SELECT date, sector, price FROM p
WHERE state = (SELECT shorthand FROM state_codes WHERE State = 'New York' OR shorthand = 'New York')
  AND sector IN ('commercial', 'residential', 'industrial', 'transportation')
"""

_POPULATION = """CAST(trunc(CASE WHEN t <= 2010
      THEN (pop_2010 - pop_2000) / 10 * (t - 2000) + pop_2000
      ELSE (pop_2020 - pop_2010) / 10 * (t - 2010) + pop_2010 END) AS BIGINT)"""

POPULATION_BY_MONTH_SQL = f"""
WITH m AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2001-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) g(d)),
x AS (SELECT c.*, m.date, year(m.date) + month(m.date) / 12 AS t FROM census_population c, m)
SELECT state, date, {_POPULATION} AS population FROM x
"""

GENERATION_PANEL_SQL = f"""
WITH sm AS ({STATE_MONTHLY_SQL}),
x AS (SELECT sm.*, c.pop_2000, c.pop_2010, c.pop_2020, year(sm.date) + month(sm.date) / 12 AS t
      FROM sm JOIN census_population c ON sm.state = c.state)
SELECT state, date, {_FUEL_LIST}, {_POPULATION} AS population FROM x
"""

JOINED_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL}), r AS ({REAL_PRICES_SQL})
SELECT g.*, {", ".join(f"r.{s}" for s in SECTORS)} FROM g JOIN r USING (state, date)
"""

PRICE_PANEL_SQL = f"""
WITH j AS ({JOINED_SQL})
SELECT state, date, {_ZERO_FUELS}, population,
       {", ".join(f"coalesce({s}, 0.0) AS {s}" for s in SECTORS)}
FROM j
"""

TOTAL_GENERATION_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL})
SELECT date, sum({_ROW_TOTAL}) AS total_mwh FROM g GROUP BY date
"""

ANNUAL_BY_FUEL_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL})
SELECT CAST(year(date) AS INTEGER) AS year, {", ".join(f"coalesce(sum({f}), 0.0) AS {f}" for f in FUELS)}
FROM g GROUP BY 1
"""

MONTHLY_BY_FUEL_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL}),
s AS (SELECT date, {", ".join(f"coalesce(sum({f}), 0.0) AS {f}" for f in FUELS)} FROM g GROUP BY date)
SELECT date, energy_type, value FROM s UNPIVOT INCLUDE NULLS (value FOR energy_type IN ({_FUEL_LIST}))
"""

_MONTH_SUMS = f"""
SELECT CAST(month(date) AS INTEGER) AS month, {", ".join(f"sum(coalesce({f}, 0.0)) AS {f}" for f in FUELS)}
FROM g WHERE year(date) > 2010 GROUP BY 1
"""

SEASONALITY_ZSCORE_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL}), s AS ({_MONTH_SUMS})
SELECT month, {", ".join(f"CASE WHEN stddev_samp({f}) OVER () > 0 THEN ({f} - avg({f}) OVER ()) / stddev_samp({f}) OVER () END AS {f}" for f in FUELS)}
FROM s
"""

SEASONALITY_OF_PEAK_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL}), s AS ({_MONTH_SUMS})
SELECT month, {", ".join(f"CASE WHEN max({f}) OVER () <> 0 THEN {f} / max({f}) OVER () END AS {f}" for f in FUELS)}
FROM s
"""

PER_CAPITA_MONTHLY_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL}),
s AS (SELECT date, {", ".join(f"coalesce(sum({f}), 0.0) AS {f}" for f in FUELS)},
             sum(population) AS population FROM g GROUP BY date)
SELECT date, {", ".join(f"CASE WHEN population <> 0 THEN {f} / population END AS {f}" for f in FUELS)},
       CAST(population AS BIGINT) AS population,
       CASE WHEN population <> 0 THEN ({" + ".join(f"{f} / population" for f in FUELS)}) * 1000 END AS total
FROM s
"""

PER_CAPITA_ANNUAL_SQL = f"""
WITH m AS ({PER_CAPITA_MONTHLY_SQL})
SELECT CAST(year(date) AS INTEGER) AS year, avg(CAST(population AS DOUBLE)) AS population,
       coalesce(sum(total), 0.0) AS total
FROM m GROUP BY 1
"""

FUEL_MIX_BY_PERIOD_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL}),
f AS (SELECT state, CAST(year(date) - year(date) % 5 AS INTEGER) AS period, {_ZERO_FUELS},
             {_ROW_TOTAL} AS total FROM g),
m AS (SELECT period, state, {", ".join(f"avg({f}) AS {f}" for f in FUELS)}, avg(total) AS total
      FROM f GROUP BY period, state)
SELECT period, state, {", ".join(f"CASE WHEN total <> 0 THEN {f} / total END AS {f}" for f in FUELS)}
FROM m
"""

FUEL_MIX_CHANGE_SQL = f"""
WITH m AS ({FUEL_MIX_BY_PERIOD_SQL}),
c AS (SELECT * FROM m WHERE period IN (2000, 2020)),
l AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (share FOR fuel IN ({_FUEL_LIST}))),
a AS (SELECT * FROM l WHERE period = 2000), b AS (SELECT * FROM l WHERE period = 2020)
SELECT a.state, a.fuel, a.share AS share_first, b.share AS share_last, b.share - a.share AS change
FROM a JOIN b ON a.state = b.state AND a.fuel = b.fuel
"""

DASHBOARD_SERIES_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL}),
z AS (SELECT state, date, {_ZERO_FUELS} FROM g),
l AS (SELECT * FROM z UNPIVOT INCLUDE NULLS (mwh FOR fuel IN ({_FUEL_LIST})))
SELECT fuel, state, date, mwh FROM l
"""

NATIONAL_FUEL_SHARE_ANNUAL_SQL = f"""
WITH a AS ({ANNUAL_BY_FUEL_SQL}),
t AS (SELECT *, {_ROW_TOTAL} AS total FROM a),
l AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (mwh FOR fuel IN ({_FUEL_LIST})))
SELECT year, fuel, CASE WHEN total <> 0 THEN mwh / total END AS share FROM l
"""

PRICE_DECADE_MEANS_SQL = f"""
WITH p AS ({PRICE_PANEL_SQL}),
m AS (SELECT CAST(year(date) - year(date) % 10 AS INTEGER) AS decade, state,
             {", ".join(f"avg({s}) AS {s}" for s in SECTORS)} FROM p GROUP BY 1, 2)
SELECT decade, state, sector, mean_price
FROM m UNPIVOT INCLUDE NULLS (mean_price FOR sector IN ({", ".join(SECTORS)}))
"""

PRICE_DECADE_RANKS_SQL = f"""
WITH m AS ({PRICE_DECADE_MEANS_SQL})
SELECT decade, state, sector, mean_price,
       CAST(dense_rank() OVER (PARTITION BY decade, sector ORDER BY mean_price) AS INTEGER) AS rank
FROM m
"""


def _rank_extremes_sql(sector: str) -> str:
    return f"""
WITH r AS ({PRICE_DECADE_RANKS_SQL}),
s AS (SELECT * FROM r WHERE sector = '{sector}' AND decade IN (2000, 2010, 2020))
SELECT state, decade, rank FROM s
WHERE state IN (SELECT state FROM s WHERE rank <= 3 OR rank >= 48)
"""


PRICE_RANK_EXTREMES_ALL_SECTORS_SQL = _rank_extremes_sql("all_sectors")
PRICE_RANK_EXTREMES_RESIDENTIAL_SQL = _rank_extremes_sql("residential")

_MEASURES = (*FUELS, "population", *SECTORS)

DESCRIBE_PRICE_PANEL_SQL = f"""
WITH j AS ({JOINED_SQL}),
d AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _MEASURES)} FROM j),
l AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(_MEASURES)})))
SELECT column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM l GROUP BY column_name
"""

TYPICAL_VALUES_SQL = f"""
WITH g AS ({GENERATION_PANEL_SQL}),
z AS (SELECT state, {_ZERO_FUELS}, CAST(population AS DOUBLE) AS population FROM g),
s AS (SELECT state, count(*) AS n,
             {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in (*FUELS, "population"))}
      FROM z GROUP BY state)
SELECT state, 'mean' AS stat,
       {", ".join(f"CAST(round_even(trunc(m_{c}), -3) AS BIGINT) AS {c}" for c in (*FUELS, "population"))}
FROM s
UNION ALL
SELECT state, 'std' AS stat,
       {", ".join(f"CASE WHEN n >= 2 THEN CAST(round_even(trunc(s_{c}), -3) AS BIGINT) END AS {c}" for c in (*FUELS, "population"))}
FROM s
"""

SPLIT_ASSIGNMENT_SQL = f"""
WITH p AS ({PRICE_PANEL_SQL})
SELECT state, date,
       CAST(('0x' || substr(md5('42|' || state || '|' || strftime(date, '%Y-%m-%d')), 1, 8)) AS BIGINT)
         < 1073741824 AS in_test
FROM p
"""
