"""Studies that combine the cleaned tables: plant histories, the yearbook, and non-fossil
growth beside prices.

Lines are summed before anything else, so what moves between tasks later is bounded by
plants, states and years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.constants import FUELS
from gridpanel.functions.dates import year_bucket
from gridpanel.functions.numeric import ratio, row_total, sum_or_zero
from gridpanel.operators.lookups import deflate

NONFOSSIL = tuple(f for f in FUELS if f != "fossil")
NATION = "US"


def plant_histories(lines: DataFrame) -> DataFrame:
    """Per plant of the clean lines: years reported, output, peak year, and the fuel code
    with the largest output in its first and last year.

    `converted` marks plants whose two codes differ. Ties go to the earlier year and to the
    alphabetically first code.
    """
    by_code = lines.groupBy("plant_id", "report_year", "aer_fuel_code").agg(
        sum_or_zero("net_generation_mwh").alias("mwh"))
    by_year = by_code.groupBy("plant_id", "report_year").agg(
        F.sum("mwh").alias("mwh"),
        F.min(F.struct(-F.col("mwh"), "aer_fuel_code"))["aer_fuel_code"].alias("code"))
    year = F.col("report_year")
    plants = by_year.groupBy("plant_id").agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.count("*").alias("reported_years"), F.sum("mwh").alias("total_mwh"),
        F.min(F.struct((-F.col("mwh")).alias("below"), year.alias("year")))["year"].alias("peak_year"),
        F.max("mwh").alias("peak_mwh"),
        F.min_by("code", year).alias("first_code"), F.max_by("code", year).alias("last_code"))
    return plants.withColumn("converted", F.col("first_code") != F.col("last_code"))


def yearly_price(prices: DataFrame) -> DataFrame:
    """Revenue per kWh sold to all sectors, in nominal cents, per state and year and for the
    nation."""
    sold = prices.filter((F.col("sector") == "all sectors") & F.col("revenue").isNotNull() & F.col("sales").isNotNull())
    return (sold.select(F.explode(F.array("state", F.lit(NATION))).alias("state"), F.year("date").alias("year"),
                        "revenue", "sales")
            .groupBy("state", "year").agg(ratio(100 * F.sum("revenue"), F.sum("sales")).alias("price")))


def state_yearbook(panel: DataFrame, prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Generation, non-fossil share, population, use per person and real price of every
    state and year, and of the nation (state 'US').

    Use per person adds up the months; months without population are left out. A year without
    an inflation factor fails the job.
    """
    months = panel.select(F.explode(F.array("state", F.lit(NATION))).alias("state"), "date",
                          row_total(FUELS).alias("mwh"), row_total(NONFOSSIL).alias("nonfossil"), "population")
    monthly = months.groupBy("state", "date").agg(*[F.sum(c).alias(c) for c in ("mwh", "nonfossil", "population")])
    yearly = monthly.groupBy("state", F.year("date").alias("year")).agg(
        F.sum("mwh").alias("generation_mwh"),
        ratio(F.sum("nonfossil"), F.sum("mwh")).alias("nonfossil_share"),
        F.avg("population").alias("population"),
        sum_or_zero(ratio(1000 * F.col("mwh"), F.col("population"))).alias("kwh_per_person"))
    priced = yearly.join(yearly_price(prices), ["state", "year"], "left")
    return deflate(priced, inflation, F.col("year"), "price", "real_price").drop("price")


def nonfossil_growth_and_price(state_monthly: DataFrame, real_prices: DataFrame,
                               first_period: int = 2000, last_period: int = 2020) -> DataFrame:
    """Growth of non-fossil generation between two five-year periods, ranked, beside the
    change of the mean all-sector real price; states with rows in both periods.

    Missing prices are skipped. The final ranking sees one row per state.
    """
    period = year_bucket(F.year("date"), 5)

    def in_both(name: str, value: str) -> list:
        return [F.max(F.when(F.col("period") == p, F.col(value))).alias(f"{name}_{end}")
                for p, end in ((first_period, "first"), (last_period, "last"))]

    means = state_monthly.groupBy("state", period.alias("period")).agg(
        F.avg(row_total(NONFOSSIL)).alias("nonfossil"), F.avg(row_total(FUELS)).alias("total"))
    growth = (means.withColumn("share", ratio("nonfossil", "total"))
              .groupBy("state").agg(*in_both("share", "share"), *in_both("mwh", "nonfossil"))
              .filter(F.col("mwh_first").isNotNull() & F.col("mwh_last").isNotNull())
              .withColumn("mwh_change", F.col("mwh_last") - F.col("mwh_first")))
    paid = (real_prices.groupBy("state", period.alias("period")).agg(F.avg("all_sectors").alias("price"))
            .groupBy("state").agg(*in_both("price", "price")))
    rank = F.dense_rank().over(Window.orderBy(F.col("mwh_change").desc()))
    return growth.join(paid, "state", "left").select(
        "state", "share_first", "share_last", "mwh_change", rank.alias("growth_rank"),
        "price_first", "price_last", (F.col("price_last") - F.col("price_first")).alias("price_change"))
