"""Cleaning of the monthly retail price sheet and inflation adjustment.

The price sheet and the lookups are small and of fixed size. Joins carry no hint: Spark
broadcasts a lookup when its measured size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.constants import PRICE_END_YEAR, SECTOR_NAMES
from gridpanel.functions.dates import month_start
from gridpanel.operators.lookups import deflate, recode, unknown_keys
from gridpanel.operators.reshape import pivot_unique

CLEAN_PRICE_COLUMNS = ("state", "date", "sector", "customers", "price", "revenue", "sales")

DEFAULT_SERIES_SECTORS = ("commercial", "residential", "industrial", "transportation")


def clean_prices(retail: DataFrame, codes: DataFrame, end_year: int = PRICE_END_YEAR) -> DataFrame:
    """State-level monthly prices with postal codes and month-start dates.

    Keeps rows whose area equals a state name exactly (regional roll-ups and the
    national total go) and whose year is below end_year. Prices stay nominal.
    """
    kept = recode(retail.filter(F.col("year") < end_year), "stateDescription", codes, "State", "shorthand",
                  out="state", keep_unmatched=False)
    return kept.select("state", month_start("year", "month").alias("date"), F.col("sectorName").alias("sector"),
                       "customers", "price", "revenue", "sales")


def unknown_price_areas(retail: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct price areas without a state code, compared as exact text."""
    return (unknown_keys(retail, "stateDescription", codes, "State")
            .select(F.col("stateDescription").alias("area")))


def real_prices(prices: DataFrame, inflation: DataFrame,
                sectors: dict[str, str] = SECTOR_NAMES) -> DataFrame:
    """Real prices (2010 cents/kWh), one column per target sector, per state and month.

    Only positive prices of the target sectors are kept; a year without an inflation
    factor fails the job. NULL where a state-month has no kept price for a sector.
    """
    kept = prices.filter((F.col("price") > 0) & F.col("sector").isin(*sectors))
    real = deflate(kept, inflation, F.year("date"), "price", "real_price")
    return pivot_unique(real, ["state", "date"], "sector", "real_price",
                        levels=list(sectors), names=list(sectors.values()))


def price_series(prices: DataFrame, codes: DataFrame, state: str = "New York",
                 sectors: Sequence[str] = DEFAULT_SERIES_SECTORS) -> DataFrame:
    """Nominal price history of one state, given by postal code or full name.

    The name is resolved through the code table as exact text; an unknown state gives
    no rows.
    """
    lookup = codes.select("State", "shorthand")
    wanted = lookup.filter((F.col("shorthand") == state) | (F.col("State") == state)) \
                   .select(F.col("shorthand").alias("state"))
    return (prices.filter(F.col("sector").isin(*sectors))
            .join(wanted, "state", "left_semi")
            .select("date", "sector", "price"))
