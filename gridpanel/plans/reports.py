"""Trend, seasonality, per-capita, fuel-mix and price-ranking reports on the panels.

Every report starts from a panel (one row per state and month), aggregates it with
partial aggregation and only then reshapes, so the rows that move between tasks are
already grouped. Windows are partitioned by fuel, sector or decade, never global.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.constants import FUELS, NUMERIC_FEATURES, SECTORS
from gridpanel.functions.dates import year_bucket
from gridpanel.functions.numeric import ratio, row_total, sum_or_zero
from gridpanel.operators.aggregate import (abs_correlation_matrix, describe_columns,
                                           sum_by, typical_values)
from gridpanel.operators.reshape import melt, pivot_unique
from gridpanel.operators.windows import dense_rank_within, rank_extremes, scale_to_max, standardize
from gridpanel.plans.panels import zero_filled

PANEL_MEASURES = (*FUELS, "population", *SECTORS)


def total_generation(panel: DataFrame) -> DataFrame:
    """National all-fuel MWh per month (NULL fuels count as 0)."""
    return panel.groupBy("date").agg(F.sum(row_total(FUELS)).alias("total_mwh"))


def annual_by_fuel(panel: DataFrame) -> DataFrame:
    """National MWh per calendar year and fuel."""
    return sum_by(panel.withColumn("year", F.year("date")), ["year"], FUELS)


def monthly_by_fuel(panel: DataFrame) -> DataFrame:
    """National MWh per month and fuel in long form, seven rows per month."""
    return melt(sum_by(panel, ["date"], FUELS), ["date"], FUELS, "energy_type", "value")


def _month_sums(panel: DataFrame, after_year: int) -> DataFrame:
    """Per calendar month and fuel: MWh summed over states and years after `after_year`."""
    recent = zero_filled(panel.filter(F.year("date") > after_year), FUELS)
    return sum_by(recent.withColumn("month", F.month("date")), ["month"], FUELS)


def _per_fuel_scaled(sums: DataFrame, scale) -> DataFrame:
    """Each fuel scaled over the months by a window operator (`standardize`, `scale_to_max`)."""
    scaled = scale(melt(sums, ["month"], FUELS, "fuel", "v"), ["fuel"], ["v"])
    return scaled.groupBy("month").agg(*[
        F.max(F.when(F.col("fuel") == f, F.col("v"))).alias(f) for f in FUELS])


def seasonality_zscore(panel: DataFrame, after_year: int = 2010) -> DataFrame:
    """Calendar-month totals after `after_year`, standardized per fuel over the months.

    Sample standard deviation; a fuel whose std is 0 or undefined gets NULLs.
    """
    return _per_fuel_scaled(_month_sums(panel, after_year), standardize)


def seasonality_of_peak(panel: DataFrame, after_year: int = 2010) -> DataFrame:
    """Calendar-month totals after `after_year` divided by the fuel's peak month."""
    return _per_fuel_scaled(_month_sums(panel, after_year), scale_to_max)


def per_capita_monthly(panel: DataFrame) -> DataFrame:
    """National MWh per person per month; `total` is all fuels in kWh per person."""
    sums = panel.groupBy("date").agg(*[sum_or_zero(f).alias(f) for f in FUELS],
                                     F.sum("population").alias("population"))
    per_person = {f: ratio(F.col(f), F.col("population")) for f in FUELS}
    total = None
    for f in FUELS:
        total = per_person[f] if total is None else total + per_person[f]
    return sums.select("date", *[per_person[f].alias(f) for f in FUELS],
                       F.col("population").cast("long").alias("population"),
                       (total * F.lit(1000)).alias("total"))


def per_capita_annual(per_capita: DataFrame) -> DataFrame:
    """Per year: mean monthly population and the sum of monthly kWh per person."""
    return per_capita.groupBy(F.year("date").alias("year")).agg(
        F.avg(F.col("population").cast("double")).alias("population"),
        sum_or_zero("total").alias("total"))


def fuel_mix_by_period(panel: DataFrame, width: int = 5) -> DataFrame:
    """Per state and period: mean monthly MWh of each fuel over the mean monthly total."""
    filled = zero_filled(panel, FUELS).withColumn("total", row_total(FUELS))
    means = filled.groupBy(year_bucket(F.year("date"), width).alias("period"), "state").agg(
        *[F.avg(f).alias(f) for f in FUELS], F.avg("total").alias("total"))
    return means.select("period", "state", *[ratio(F.col(f), F.col("total")).alias(f)
                                             for f in FUELS])


def fuel_mix_change(mix: DataFrame, first_period: int = 2000, last_period: int = 2020) -> DataFrame:
    """Change of each fuel's share between two periods, for states with both."""
    long = melt(mix.filter(F.col("period").isin(first_period, last_period)),
                ["period", "state"], FUELS, "fuel", "share")
    pairs = long.groupBy("state", "fuel").agg(
        F.max(F.when(F.col("period") == first_period, F.col("share"))).alias("share_first"),
        F.max(F.when(F.col("period") == last_period, F.col("share"))).alias("share_last"),
        F.max(F.when(F.col("period") == first_period, 1).otherwise(0)).alias("has_first"),
        F.max(F.when(F.col("period") == last_period, 1).otherwise(0)).alias("has_last"))
    return (pairs.filter((F.col("has_first") == 1) & (F.col("has_last") == 1))
            .select("state", "fuel", "share_first", "share_last",
                    (F.col("share_last") - F.col("share_first")).alias("change")))


def dashboard_series(panel: DataFrame) -> DataFrame:
    """Per-fuel series of every state-month with NULL fuels as 0, not aggregated."""
    long = melt(zero_filled(panel, FUELS), ["state", "date"], FUELS, "fuel", "mwh")
    return long.select("fuel", "state", "date", "mwh")


def dashboard(panel: DataFrame, after_year: int = 2010) -> dict[str, DataFrame]:
    """Both dashboard tables: the per-fuel series and the peak-scaled season profile."""
    return {"series": dashboard_series(panel),
            "seasonality_of_peak": seasonality_of_peak(panel, after_year)}


def national_fuel_share_annual(annual: DataFrame) -> DataFrame:
    """Each fuel's share of the year's national total (the seven fuels)."""
    with_total = annual.withColumn("__total", row_total(FUELS))
    long = melt(with_total, ["year", "__total"], FUELS, "fuel", "mwh")
    return long.select("year", "fuel", ratio(F.col("mwh"), F.col("__total")).alias("share"))


def price_decade_means(price_panel: DataFrame, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """Mean real price per decade, state and sector over the zero-filled training table."""
    means = price_panel.groupBy(year_bucket(F.year("date"), 10).alias("decade"), "state").agg(
        *[F.avg(s).alias(s) for s in sectors])
    return melt(means, ["decade", "state"], list(sectors), "sector", "mean_price")


def price_decade_ranks(decade_means: DataFrame) -> DataFrame:
    """Dense rank of each state by decade-mean price within decade and sector."""
    ranked = dense_rank_within(decade_means, ["decade", "sector"], "mean_price", "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def price_rank_extremes(ranks: DataFrame, sector: str = "all_sectors",
                        decades: Sequence[int] = (2000, 2010, 2020),
                        low: int = 3, high: int = 48) -> DataFrame:
    """States ranked <= low or >= high in any chosen decade, with their ranks there."""
    chosen = ranks.filter((F.col("sector") == sector) & F.col("decade").isin(*decades)
                          & F.col("rank").isNotNull())
    return rank_extremes(chosen, "state", "rank", low, high).select("state", "decade", "rank")


def price_rank_table(ranks: DataFrame, decades: Sequence[int] = (2000, 2010, 2020)) -> DataFrame:
    """One row per state and sector with its rank in each decade (`rank_<decade>`) and
    rank_change from the first to the last; positive: dearer compared with the others."""
    names = [f"rank_{d}" for d in decades]
    wide = pivot_unique(ranks, ["state", "sector"], "decade", "rank", list(decades), names)
    return wide.withColumn("rank_change", F.col(names[-1]) - F.col(names[0]))


def describe_price_panel(joined: DataFrame) -> DataFrame:
    """Summary statistics of each measure of the joined table before zero fill."""
    return describe_columns(joined, PANEL_MEASURES)


def correlation_matrix(joined: DataFrame) -> DataFrame:
    """|Pearson correlation| of every ordered pair of measures before zero fill."""
    return abs_correlation_matrix(joined, PANEL_MEASURES)


def state_typical_values(panel: DataFrame) -> DataFrame:
    """Per state: mean and std of each fuel and population, truncated, to thousands."""
    return typical_values(zero_filled(panel, FUELS), "state", NUMERIC_FEATURES)
