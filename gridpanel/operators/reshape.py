"""Moving months, fuels and sectors between columns and rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.operators.guards import fail_when


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         var_name: str, value_name: str) -> DataFrame:
    """Wide to long; missing values are kept as NULL rows."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


def pivot_unique(df: DataFrame, index: Sequence[str], column: str, value: str,
                 levels: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide without aggregating: one column per level, NULL where absent.

    Levels are declared, so building the plan runs no job and the column order does
    not depend on the data. Two rows for one cell fail the job.
    """
    names = list(names or levels)
    values, repeated = [], []
    for i, (level, name) in enumerate(zip(levels, names)):
        hit = F.col(column) == F.lit(level)
        values.append(F.max(F.when(hit, F.col(value))).alias(name))
        repeated.append(F.when(F.count_if(hit) > 1, F.lit(name)))
    wide = df.groupBy(*index).agg(*values, F.coalesce(*repeated).alias("__repeated"))
    message = F.when(F.col("__repeated").isNotNull(), F.concat(
        F.lit("duplicate value for "), F.col("__repeated"), F.lit(" at "),
        F.concat_ws("/", *[F.col(k).cast("string") for k in index])))
    return fail_when(wide, message).drop("__repeated")


def append_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all by column name; a column absent from a frame becomes NULL."""
    if not frames:
        raise ValueError("nothing to append")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def swap_axes(df: DataFrame, row_key: str, column_key: str, value: str,
              column_levels: Sequence, prefix: str = "") -> DataFrame:
    """Turn (column_key, row_key, value) rows into one row per row_key with one
    column per column level (e.g. a state's rank in each decade); NULL where absent.
    The levels are declared, so the output columns do not depend on the data."""
    return pivot_unique(df, [row_key], column_key, value, list(column_levels),
                        [f"{prefix}{level}" for level in column_levels])
