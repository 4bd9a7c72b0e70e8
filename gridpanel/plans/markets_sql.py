"""Reference SQL (DuckDB dialect) for the market studies, price repair and releases, over
tables registered under their input names. Tests compare the Spark jobs with these
statements."""

from __future__ import annotations

from gridpanel.constants import FUELS, MONTH_COLUMNS
from gridpanel.plans.cleaning_sql import CLEAN_GENERATION_RECORDS_SQL, STATE_MONTHLY_SQL
from gridpanel.plans.panels_sql import CLEAN_PRICES_SQL

_TOTAL = " + ".join(f"coalesce({f}, 0)" for f in FUELS)
_MONTHS = " + ".join(f"coalesce({m}, 0)" for m in MONTH_COLUMNS)
_LINES = f"""lines AS (SELECT c.*, o.operator_name, year(o.loaded_at) AS loaded FROM ({CLEAN_GENERATION_RECORDS_SQL}) c
       JOIN (SELECT DISTINCT source_file, sheet_row, operator_name, loaded_at FROM generation_records) o
       USING (source_file, sheet_row))"""

MARKET_CONCENTRATION_SQL = f"""
WITH {_LINES},
o AS (SELECT state, report_year AS year, operator_name, sum(net_generation_mwh) AS mwh FROM lines
      WHERE state IS NOT NULL AND operator_name IS NOT NULL GROUP BY ALL HAVING sum(net_generation_mwh) > 0),
s AS (SELECT *, mwh / sum(mwh) OVER (PARTITION BY state, year) AS share,
             row_number() OVER (PARTITION BY state, year ORDER BY mwh DESC, encode(operator_name)) AS place FROM o)
SELECT state, year, count(*) AS operators, sum(mwh) AS generation_mwh,
       max(CASE WHEN place = 1 THEN operator_name END) AS largest_operator,
       max(share) AS largest_share, sum(share * share) AS concentration
FROM s GROUP BY state, year
"""

POWER_BALANCE_SQL = f"""
WITH m AS (SELECT g.state, year(g.date) AS year, {_TOTAL} AS mwh, p.sales
           FROM ({STATE_MONTHLY_SQL}) g JOIN ({CLEAN_PRICES_SQL}) p ON g.state = p.state AND g.date = p.date
           WHERE p.sector = 'all sectors' AND p.sales IS NOT NULL)
SELECT state, year, count(*) AS months, sum(mwh) AS generation_mwh, sum(sales) AS sales_mwh,
       sum(mwh) - sum(sales) AS surplus_mwh, sum(mwh) / nullif(sum(sales), 0) AS coverage,
       count(*) FILTER (mwh < sales) AS deficit_months
FROM m GROUP BY state, year
"""

SECTOR_YEARBOOK_SQL = f"""
WITH p AS (SELECT * FROM ({CLEAN_PRICES_SQL}) WHERE sector <> 'all sectors'),
r AS (SELECT * FROM p UNION ALL SELECT * REPLACE ('US' AS state) FROM p),
y AS (SELECT state, year(date) AS year, sector, coalesce(sum(sales), 0) AS sales_mwh,
             1000 * sum(revenue) FILTER (revenue IS NOT NULL AND customers IS NOT NULL)
             / nullif(sum(customers) FILTER (revenue IS NOT NULL AND customers IS NOT NULL), 0) AS bill
      FROM r GROUP BY ALL),
t AS (SELECT state, year, sum(sales_mwh) AS total FROM y GROUP BY ALL)
SELECT y.state, y.year, y.sector, y.sales_mwh, y.sales_mwh - b.sales_mwh AS change_mwh,
       (y.sales_mwh - b.sales_mwh) / nullif(t.total, 0) AS contribution, y.bill / i.adj AS monthly_bill
FROM y JOIN inflation_factors i ON i.year = y.year
LEFT JOIN y b ON b.state = y.state AND b.sector = y.sector AND b.year = y.year - 1
LEFT JOIN t ON t.state = y.state AND t.year = y.year - 1
"""

REPAIR_PRICES_SQL = f"""
WITH p AS (SELECT state, date, sector,
                  CASE WHEN price > 0 THEN 'given' WHEN revenue > 0 AND sales > 0 THEN 'recovered' ELSE 'missing' END AS source,
                  CASE WHEN price > 0 THEN price WHEN revenue > 0 AND sales > 0 THEN 100 * revenue / sales END AS price
           FROM ({CLEAN_PRICES_SQL}) WHERE sector IN ('all sectors', 'commercial', 'industrial', 'residential'))
SELECT p.*, p.price / i.adj AS real_price FROM p JOIN inflation_factors i ON i.year = year(p.date)
"""

PUBLISH_RELEASES_SQL = f"""
WITH {_LINES},
r AS (SELECT DISTINCT loaded AS release FROM lines ORDER BY release DESC LIMIT 5),
t AS (SELECT state, report_year AS year, loaded, sum({_MONTHS}) AS mwh FROM lines WHERE state IS NOT NULL GROUP BY ALL)
SELECT release, state, year, sum(mwh) AS generation_mwh,
       CASE WHEN min(loaded) < release THEN coalesce(sum(mwh) FILTER (loaded = release), 0) END AS revision_mwh
FROM r JOIN t ON t.loaded <= r.release GROUP BY release, state, year
"""
