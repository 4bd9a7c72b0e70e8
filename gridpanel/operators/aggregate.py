"""Grouped statistics: sums, summaries, correlation matrices and histograms.

All of these are declarative aggregates, so Spark runs them as a partial aggregate on
each task followed by a small final merge; a key holding a large share of the rows
is combined on the map side before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.numeric import sum_or_zero, truncate_round


def sum_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum many columns by keys; NULLs are skipped and an all-NULL group sums to 0."""
    return df.groupBy(*keys).agg(*[sum_or_zero(c).alias(c) for c in columns])


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column.

    Quartiles interpolate linearly between order statistics at q * (count - 1).
    Statistics are over the column's non-NULL values; the std is NULL below two
    values and the others are NULL without any value. One row per column.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in columns])))
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("v").alias("max"),
    )
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0).cast("long")).alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
        "max")


def typical_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per-key mean and sample std of each column, truncated then rounded to thousands.

    One row per key and stat ('mean', 'std'); std is NULL for a single-row key.
    """
    aggs = []
    for c in columns:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"mean__{c}"))
        aggs.append(F.stddev_samp(F.col(c).cast("double")).alias(f"std__{c}"))
    aggs.append(F.count(F.lit(1)).alias("__n"))
    stats = df.groupBy(key).agg(*aggs)
    rows = []
    for stat in ("mean", "std"):
        fields = [F.lit(stat).alias("stat")]
        for c in columns:
            v = F.col(f"{stat}__{c}")
            if stat == "std":
                v = F.when(F.col("__n") >= 2, v)
            fields.append(truncate_round(v, -3).alias(c))
        rows.append(F.struct(*fields))
    return stats.select(key, F.inline(F.array(*rows)))


def abs_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """|Pearson correlation| of every ordered column pair over rows where both exist.

    NULL where fewer than two such rows exist or either column is constant on them.
    Each row is expanded into one (pair, x, y) row per unordered pair, so one grouped
    aggregate with four functions covers every pair; the result is mirrored.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs])))
    both = long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = both.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("c"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    denom = F.sqrt(F.col("vx") * F.col("vy"))
    value = F.when((F.col("n") >= 2) & (denom > 0), F.least(F.abs(F.col("c") / denom), F.lit(1.0)))
    upper = stats.select("col_a", "col_b", value.alias("abs_corr"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a, b in pairs], "col_a string, col_b string")
    full = grid.join(upper, ["col_a", "col_b"], "left")
    mirrored = full.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "abs_corr")
    return full.unionByName(mirrored)


def shared_histogram(df: DataFrame, group: str, value: str, bins: int,
                     groups: Sequence[str]) -> DataFrame:
    """Equal-width counts per group on edges shared by all groups.

    Edges span the pooled min and max; bin b holds lo <= x < hi and the last bin also
    holds the max. Every (group, bin) row is returned, empty bins with n = 0. When
    the range is empty (min = max) there is one bin with lo = hi = min; without any
    value there are no rows.
    """
    values = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x")) \
               .filter(F.col("x").isNotNull())
    lo_hi = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if lo_hi is None or lo_hi["lo"] is None:
        return df.sparkSession.createDataFrame(
            [], f"{group} string, bin int, lo double, hi double, n bigint")
    lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])
    n_bins = bins if hi > lo else 1
    width = (hi - lo) / bins if hi > lo else 0.0
    if hi > lo:
        guess = F.least(F.greatest(
            F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)),
            F.lit(n_bins))
        # Settle rounding at the edges with the same lo + (b - 1) * width formula
        # the bin table uses.
        edge_lo = F.lit(lo) + (guess - 1).cast("double") * F.lit(width)
        edge_hi = F.lit(lo) + guess.cast("double") * F.lit(width)
        b = (F.when((F.col("x") < edge_lo) & (guess > 1), guess - 1)
             .when((F.col("x") >= edge_hi) & (guess < n_bins), guess + 1)
             .otherwise(guess))
    else:
        b = F.lit(1)
    counts = values.groupBy(F.col("g").alias(group), b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    frame = spark.createDataFrame(
        [(g, i, lo + (i - 1) * width, lo + i * width if hi > lo else lo)
         for g in groups for i in range(1, n_bins + 1)],
        f"{group} string, bin int, lo double, hi double")
    return (frame.join(counts, [group, "bin"], "left")
            .select(group, "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
