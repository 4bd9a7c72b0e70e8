"""Validation that fails a job from inside the plan.

A guard is an expression, so it runs on the executors next to the data it checks and
never needs a separate pass. Spark only evaluates what a plan reads, so guards are
attached as filters (never pruned) or inside values the output keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_when(df: DataFrame, message: Column) -> DataFrame:
    """Fail the job on the first row where `message` is not NULL; keep all rows.

    `message` is a string column that is NULL for good rows and describes the problem
    otherwise.
    """
    return df.filter(F.when(message.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def value_or_fail(value: Column, bad: Column, message: Column) -> Column:
    """`value`, or a job failure with `message` where `bad` is true."""
    return F.when(bad, F.raise_error(message)).otherwise(value)


def first_message(*pairs: tuple[Column, Column]) -> Column:
    """The message of the first (condition, message) pair whose condition holds."""
    expr = None
    for cond, msg in pairs:
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr if expr is not None else F.lit(None).cast("string")
