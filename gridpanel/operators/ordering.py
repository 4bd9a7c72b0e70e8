"""Ordering of final results. Sorting is a global operation, so it is applied to
report outputs only, never to intermediate tables that are joined or aggregated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[str], descending: Sequence[bool] | None = None) -> DataFrame:
    """Rows ordered by keys (ascending unless flagged), missing values last."""
    descending = list(descending or [False] * len(keys))
    order = [F.col(k).desc_nulls_last() if d else F.col(k).asc_nulls_last()
             for k, d in zip(keys, descending)]
    return df.orderBy(*order)


def preview(df: DataFrame, keys: Sequence[str], n: int = 5, descending: Sequence[bool] | None = None) -> DataFrame:
    """The first n rows in key order (a top-n, planned without a full sort)."""
    return sort_rows(df, keys, descending).limit(n)
