"""Market studies: who dominates generation, which states depend on others, what customers
use and pay, and where a new plant would earn most.

Lines and price rows are summed first; everything after that is bounded by states, years,
sectors and operators or plants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.constants import FUELS, SECTOR_NAMES
from gridpanel.functions.numeric import ratio, row_total, sum_or_zero
from gridpanel.operators.lookups import deflate
from gridpanel.operators.reshape import pivot_unique
from gridpanel.plans.model import PriceModel
from gridpanel.plans.panels import population_by_month, price_panel_from

NATION = "US"


def market_concentration(lines: DataFrame) -> DataFrame:
    """How few operators produce a state's electricity, per state and year.

    lines: clean lines with operator_name. Operators without positive output do not count.
    concentration is the sum of squared shares: 1 for a single operator.
    """
    named = lines.filter(F.col("state").isNotNull() & F.col("operator_name").isNotNull())
    output = (named.groupBy("state", F.col("report_year").alias("year"), "operator_name")
              .agg(F.sum("net_generation_mwh").alias("mwh")).filter(F.col("mwh") > 0))
    found = output.groupBy("state", "year").agg(
        F.count("*").alias("operators"), F.sum("mwh").alias("generation_mwh"),
        F.min(F.struct((-F.col("mwh")).alias("below"), "operator_name")).alias("largest"),
        F.sum(F.col("mwh") * F.col("mwh")).alias("squares"))
    total = F.col("generation_mwh")
    return found.select("state", "year", "operators", "generation_mwh",
                        F.col("largest.operator_name").alias("largest_operator"),
                        (-F.col("largest.below") / total).alias("largest_share"),
                        (F.col("squares") / total / total).alias("concentration"))


def power_balance(state_monthly: DataFrame, prices: DataFrame) -> DataFrame:
    """Generation against sales per state and year, over the months that have both.

    surplus_mwh above 0 can be delivered to other states; deficit_months counts the months in
    which generation was below sales.
    """
    sold = prices.filter((F.col("sector") == "all sectors") & F.col("sales").isNotNull()).select("state", "date", "sales")
    months = state_monthly.join(sold, ["state", "date"]).withColumn("mwh", row_total(FUELS))
    made, used = F.sum("mwh"), F.sum("sales")
    return months.groupBy("state", F.year("date").alias("year")).agg(
        F.count("*").alias("months"), made.alias("generation_mwh"), used.alias("sales_mwh"),
        (made - used).alias("surplus_mwh"), ratio(made, used).alias("coverage"),
        F.count_if(F.col("mwh") < F.col("sales")).alias("deficit_months"))


def sector_yearbook(prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Sales, their change and the average monthly bill per state, year and customer sector,
    with rows of state 'US' for the nation.

    contribution is the change over the state's sales of the year before, in all its sectors.
    monthly_bill is in real dollars per customer, over rows that give revenue and customers. A
    year without an inflation factor fails the job.
    """
    billed = F.col("revenue").isNotNull() & F.col("customers").isNotNull()
    rows = prices.filter(F.col("sector") != "all sectors").select(
        F.explode(F.array("state", F.lit(NATION))).alias("state"), F.year("date").alias("year"), "sector", "sales",
        F.when(billed, F.col("revenue")).alias("revenue"), F.when(billed, F.col("customers")).alias("customers"))
    yearly = rows.groupBy("state", "year", "sector").agg(
        sum_or_zero("sales").alias("sales_mwh"), ratio(1000 * F.sum("revenue"), F.sum("customers")).alias("bill"))
    yearly = yearly.withColumn("total", F.sum("sales_mwh").over(Window.partitionBy("state", "year")))
    before = F.lag(F.struct("year", "sales_mwh", "total")).over(Window.partitionBy("state", "sector").orderBy("year"))
    compared = yearly.withColumn("before", before).withColumn(
        "before", F.when(F.col("before.year") == F.col("year") - 1, F.col("before"))).withColumn(
        "change_mwh", F.col("sales_mwh") - F.col("before.sales_mwh"))
    return deflate(compared, inflation, F.col("year"), "bill", "monthly_bill").select(
        "state", "year", "sector", "sales_mwh", "change_mwh",
        ratio("change_mwh", "before.total").alias("contribution"), "monthly_bill")


def repaired_prices(prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Prices of the target sectors, missing ones recovered from revenue and sales.

    source is 'given', 'recovered' or 'missing'. price is nominal, real_price inflation-
    adjusted. A year without an inflation factor fails the job.
    """
    given = F.col("price") > 0
    recovered = (F.col("revenue") > 0) & (F.col("sales") > 0)
    rows = prices.filter(F.col("sector").isin(*SECTOR_NAMES)).select(
        "state", "date", "sector",
        F.when(given, "given").when(recovered, "recovered").otherwise("missing").alias("source"),
        F.when(given, F.col("price")).when(recovered, 100 * F.col("revenue") / F.col("sales")).alias("price"))
    return deflate(rows, inflation, F.year("date"), "price", "real_price")


def repaired_price_panel(panel: DataFrame, repaired: DataFrame) -> DataFrame:
    """The training table with repaired prices, only state-months that have all four."""
    real = pivot_unique(repaired, ["state", "date"], "sector", "real_price",
                        levels=list(SECTOR_NAMES), names=list(SECTOR_NAMES.values()))
    return price_panel_from(panel, real.na.drop(subset=list(SECTOR_NAMES.values())))


def price_outlook(panel: DataFrame, census: DataFrame, model: PriceModel,
                  trend: tuple[int, int] = (2014, 2023), outlook: tuple[int, int] = (2024, 2030)) -> DataFrame:
    """Generation, population and real prices of the model's states if trends continue.

    Each fuel follows the straight line through its yearly means of the trend years, not below
    0; states need two such years. Both ranges include their last year.
    """
    yearly = (panel.na.fill(0.0, list(FUELS)).groupBy("state", F.year("date").alias("x"))
              .agg(*[F.avg(f).alias(f) for f in FUELS]).filter(F.col("x").between(*trend)))
    lines = yearly.filter(F.col("state").isin(*model.states)).groupBy("state").agg(
        F.count("*").alias("years"), F.avg("x").alias("middle"),
        *[F.struct(F.avg(f).alias("mean"), (F.covar_pop("x", f) / F.var_pop("x")).alias("slope")).alias(f) for f in FUELS])
    people = population_by_month(census, *outlook).groupBy("state", F.year("date").alias("year")).agg(
        F.avg("population").alias("population"))
    ahead = lines.filter(F.col("years") >= 2).join(people, "state")
    value = lambda f: F.greatest(F.lit(0.0), F.col(f)["mean"] + F.col(f)["slope"] * (F.col("year") - F.col("middle")))
    return ahead.select("state", "year", *[value(f).alias(f) for f in FUELS], "population").select(
        "*", *[model.prediction(t).alias(t) for t in model.targets])


def new_plant_revenue(lines: DataFrame, price_panel: DataFrame, model: PriceModel, year: int = 2023,
                      fuels: Sequence[str] = tuple(f for f in FUELS if f != "fossil")) -> DataFrame:
    """Yearly revenue of one more plant of median output per state and fuel, ranked by fuel.

    The plant is valued at the all-sector price that the model predicts once it runs. Only
    states with panel rows in that year are rated. In real dollars.
    """
    made = lines.filter((F.col("report_year") == year) & F.col("state").isNotNull() & F.col("fuel_category").isin(*fuels))
    plants = (made.groupBy("state", F.col("fuel_category").alias("fuel"), "plant_id")
              .agg(sum_or_zero("net_generation_mwh").alias("mwh")).groupBy("state", "fuel")
              .agg(F.count("*").alias("plants"), F.median("mwh").alias("plant_mwh")))
    more = {f: F.col(f) + F.when(F.col("fuel") == f, F.col("plant_mwh") / 12).otherwise(0.0) for f in fuels}
    priced = (price_panel.filter(F.year("date") == year).join(plants, "state")
              .groupBy("state", "fuel", "plants", "plant_mwh")
              .agg(F.avg(model.prediction("all_sectors", values=more)).alias("price"))
              .withColumn("revenue", 10 * F.col("plant_mwh") * F.col("price")))
    rank = F.dense_rank().over(Window.partitionBy("fuel").orderBy(F.desc("revenue")))
    return priced.withColumn("revenue_rank", rank)
