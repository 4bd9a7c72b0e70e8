"""Lookups against small dimension tables: codes, inflation factors, census counts.

Joins carry no broadcast hint: Spark broadcasts a dimension table when its measured size
is below `spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.numeric import ratio
from gridpanel.operators.guards import fail_when

def categorize(code: str | Column, mapping: Mapping[str, Sequence[str]]) -> Column:
    """Category of a code by exact match, NULL for an unknown or NULL code."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for category, codes in mapping.items():
        cond = c.isin(*codes)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr


def keep_known(df: DataFrame, dim: DataFrame, on: str, dim_key: str) -> DataFrame:
    """Rows of df whose `on` value equals some `dim_key` value exactly (semi-join)."""
    keys = dim.select(F.col(dim_key).alias(on)).distinct()
    return df.join(keys, on=on, how="left_semi")


def unknown_keys(df: DataFrame, on: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct `on` values of df that equal no `dim_key` value (anti-join)."""
    keys = dim.select(F.col(dim_key).alias(on))
    return df.select(on).distinct().join(keys, on=on, how="left_anti")


def recode(df: DataFrame, column: str, dim: DataFrame, dim_key: str, dim_value: str,
           out: str | None = None, keep_unmatched: bool = True) -> DataFrame:
    """Replace `column` by the matching `dim_value`; unmatched values pass through.

    With keep_unmatched=False the lookup is an inner join and unmatched rows go.
    """
    out = out or column
    lookup = dim.select(F.col(dim_key).alias("__key"),
                                          F.col(dim_value).alias("__value"))
    joined = df.join(lookup, F.col(column) == F.col("__key"),
                     "left" if keep_unmatched else "inner")
    value = F.coalesce(F.col("__value"), F.col(column)) if keep_unmatched else F.col("__value")
    return joined.withColumn(out, value).drop("__key", "__value")


def deflate(df: DataFrame, factors: DataFrame, year: Column, price: str, out: str,
            factor_year: str = "year", factor: str = "adj") -> DataFrame:
    """Real price = price / factor of the price's year; a missing year fails the job."""
    lookup = factors.select(F.col(factor_year).alias("__fy"),
                                              F.col(factor).alias("__adj"))
    joined = df.withColumn("__y", year).join(lookup, F.col("__y") == F.col("__fy"), "left")
    missing = F.when(F.col("__fy").isNull(),
                     F.concat(F.lit("no inflation factor for year "), F.coalesce(F.col("__y").cast("string"), F.lit("?"))))
    return fail_when(joined, missing).withColumn(out, ratio(F.col(price), F.col("__adj"))).drop("__y", "__fy", "__adj")


def interpolate_knots(t: Column, knots: Sequence[tuple[float, Column]]) -> Column:
    """Piecewise-linear value at t through (x, y) knots, extended on both ends.

    Segment i covers (x[i-1], x[i]]; the first segment also covers everything below
    and the last everything above. The value is computed as
    (y1 - y0) / (x1 - x0) * (t - x0) + y0 in double precision, in that order.
    """
    if len(knots) < 2:
        raise ValueError("interpolation needs at least two knots")
    segments = list(zip(knots[:-1], knots[1:]))
    expr = None
    for i, ((x0, y0), (x1, y1)) in enumerate(segments):
        slope = (y1 - y0).cast("double") / F.lit(float(x1 - x0))
        value = slope * (t - F.lit(float(x0))) + y0.cast("double")
        if i == len(segments) - 1:
            expr = value if expr is None else expr.otherwise(value)
        else:
            cond = t <= F.lit(float(x1))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
