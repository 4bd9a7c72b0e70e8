"""The monthly state panels: generation with population, and the training table.

The panels have one row per state and month, so their size is bounded by the number
of states times months however many raw lines feed them. Joins between panels go
through adaptive execution, which broadcasts a side from its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.constants import CENSUS_YEARS, FUELS, SECTORS
from gridpanel.functions.dates import fractional_year
from gridpanel.operators.guards import fail_when
from gridpanel.operators.lookups import interpolate_knots
from gridpanel.plans import cleaning, prices

GENERATION_PANEL_COLUMNS = ("state", "date", *FUELS, "population")
PRICE_PANEL_COLUMNS = (*GENERATION_PANEL_COLUMNS, *SECTORS)

CENSUS_COLUMNS = tuple(f"pop_{y}" for y in CENSUS_YEARS)


def census_population_at(date: Column, census_columns=CENSUS_COLUMNS,
                         census_years=CENSUS_YEARS) -> Column:
    """Linear population through the census counts at t = year + month / 12.

    The first segment serves t <= the middle census year, the last one everything
    later; both extend beyond the outer counts. Truncated toward zero.
    """
    t = fractional_year(date)
    knots = [(year, F.col(c)) for year, c in zip(census_years, census_columns)]
    return interpolate_knots(t, knots).cast("long")


def population_by_month(census: DataFrame, first_year: int = 2001,
                        last_year: int = 2023) -> DataFrame:
    """Population per census state and month from first_year-01 to last_year-12."""
    months = F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
                        F.make_date(F.lit(last_year), F.lit(12), F.lit(1)),
                        F.expr("INTERVAL 1 MONTH"))
    return (census.select("state", *CENSUS_COLUMNS, F.explode(months).alias("date"))
            .select("state", "date", census_population_at(F.col("date")).alias("population")))


def with_population(state_monthly: DataFrame, census: DataFrame) -> DataFrame:
    """state_monthly rows with the interpolated population of their state and month.

    A state without census counts fails the job.
    """
    lookup = census.select(F.col("state").alias("__cstate"), *CENSUS_COLUMNS)
    joined = state_monthly.join(lookup, F.col("state") == F.col("__cstate"), "left")
    missing = F.when(F.col("__cstate").isNull(),
                     F.concat(F.lit("no census counts for state "), F.coalesce("state", F.lit("?"))))
    return fail_when(joined, missing).select(
        "state", "date", *FUELS, census_population_at(F.col("date")).alias("population"))


def generation_panel(records: DataFrame, census: DataFrame, **years) -> DataFrame:
    """The monthly state generation panel with population; fuel NULLs kept."""
    return with_population(cleaning.state_monthly(records, **years), census)


def join_prices(panel: DataFrame, real: DataFrame) -> DataFrame:
    """Inner join of the generation panel and real prices on state and month."""
    return panel.join(real, ["state", "date"], "inner").select(*PRICE_PANEL_COLUMNS)


def zero_filled(df: DataFrame, columns) -> DataFrame:
    """Every NULL in `columns` set to 0."""
    return df.na.fill(0.0, list(columns))


def price_panel_from(panel: DataFrame, real: DataFrame) -> DataFrame:
    """The training table: panel joined to real prices with missing values set to 0."""
    return zero_filled(join_prices(panel, real), [*FUELS, *SECTORS])


class PanelInputs:
    """The raw inputs of the panels, so that jobs share one definition of each step."""

    def __init__(self, records: DataFrame, census: DataFrame, retail: DataFrame,
                 codes: DataFrame, inflation: DataFrame):
        self.records, self.census = records, census
        self.retail, self.codes, self.inflation = retail, codes, inflation

    def generation_panel(self) -> DataFrame:
        return generation_panel(self.records, self.census)

    def real_prices(self) -> DataFrame:
        return prices.real_prices(prices.clean_prices(self.retail, self.codes), self.inflation)

    def joined(self) -> DataFrame:
        """Generation and price panel before missing values are filled."""
        return join_prices(self.generation_panel(), self.real_prices())

    def price_panel(self) -> DataFrame:
        return price_panel_from(self.generation_panel(), self.real_prices())

