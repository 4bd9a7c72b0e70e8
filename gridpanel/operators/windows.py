"""Whole-partition window operators: shares, z-scores, peak scaling and ranks.

Every window here is partitioned by a key, never over the whole table, so each task
holds one key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.functions.numeric import ratio


def share_of_total(df: DataFrame, partition: Sequence[str], value: str, out: str) -> DataFrame:
    """value / sum(value) over the partition; NULL when that sum is 0."""
    w = Window.partitionBy(*partition)
    return df.withColumn(out, ratio(F.col(value), F.sum(value).over(w)))


def standardize(df: DataFrame, partition: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(x - mean) / sample std per partition; NULL where the std is 0 or undefined."""
    w = Window.partitionBy(*partition)
    return df.withColumns({
        c: F.try_divide(F.col(c) - F.avg(c).over(w),
                        F.when(F.stddev_samp(c).over(w) > 0, F.stddev_samp(c).over(w)))
        for c in columns})


def scale_to_max(df: DataFrame, partition: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """x / max(x) per partition; NULL where that max is 0."""
    w = Window.partitionBy(*partition)
    return df.withColumns({c: ratio(F.col(c), F.max(c).over(w)) for c in columns})


def dense_rank_within(df: DataFrame, partition: Sequence[str], value: str, out: str) -> DataFrame:
    """Ascending dense rank of `value` within each partition; NULL values stay unranked."""
    w = Window.partitionBy(*partition, F.col(value).isNull()).orderBy(F.col(value).asc())
    return df.withColumn(out, F.when(F.col(value).isNotNull(), F.dense_rank().over(w)))


def rank_extremes(df: DataFrame, entity: str, rank: str, low: int, high: int) -> DataFrame:
    """Rows of every entity ranked <= low or >= high in at least one of its rows."""
    w = Window.partitionBy(entity)
    hit = (F.col(rank) <= low) | (F.col(rank) >= high)
    flagged = df.withColumn("__hit", F.max(F.when(hit, 1).otherwise(0)).over(w))
    return flagged.filter(F.col("__hit") == 1).drop("__hit")


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence, k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows of each partition in `order`, numbered 1..k in `rank_col`.

    Spark plans this as a per-task group limit before the final window, so at most
    k rows per partition key leave each task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
