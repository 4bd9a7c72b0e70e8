"""Row-wise similarity expressions across a fixed list of feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _mean(cols: Sequence[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / F.lit(len(cols))


def row_correlation(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Pearson correlation between the values a[0..n) and b[0..n) of one row.

    NULL when either side is constant across its n values (no correlation defined).
    """
    if len(a) != len(b) or len(a) < 2:
        raise ValueError("row_correlation needs two equally long lists of at least two columns")
    ma, mb = _mean(a), _mean(b)
    da = [x - ma for x in a]
    db = [y - mb for y in b]
    cross = da[0] * db[0]
    ssa = da[0] * da[0]
    ssb = db[0] * db[0]
    for x, y in zip(da[1:], db[1:]):
        cross = cross + x * y
        ssa = ssa + x * x
        ssb = ssb + y * y
    return F.when((ssa > 0) & (ssb > 0), cross / F.sqrt(ssa * ssb))


def with_unit_profile(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    """Add `prefix0..prefixN-1`: the row's values centred on their mean and scaled to
    unit length, or all NULL when the row is constant.

    The dot product of two unit profiles is their Pearson correlation, so a search can
    normalise each side once and score pairs with n multiplications. Each step is its
    own projection, which keeps the generated code linear in the number of columns.
    """
    if len(columns) < 2:
        raise ValueError("a unit profile needs at least two columns")
    mean = _mean([F.col(c) for c in columns])
    out = df.withColumn(f"{prefix}__mean", mean)
    out = out.withColumns({f"{prefix}__d{i}": F.col(c) - F.col(f"{prefix}__mean")
                           for i, c in enumerate(columns)})
    ss = None
    for i in range(len(columns)):
        term = F.col(f"{prefix}__d{i}") * F.col(f"{prefix}__d{i}")
        ss = term if ss is None else ss + term
    out = out.withColumn(f"{prefix}__ss", ss)
    norm = F.sqrt(F.col(f"{prefix}__ss"))
    out = out.withColumns({f"{prefix}{i}": F.when(F.col(f"{prefix}__ss") > 0,
                                                   F.col(f"{prefix}__d{i}") / norm)
                           for i in range(len(columns))})
    return out.drop(f"{prefix}__mean", f"{prefix}__ss",
                    *[f"{prefix}__d{i}" for i in range(len(columns))])


def dot(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of the pairwise products of two equally long column lists."""
    if len(a) != len(b) or not a:
        raise ValueError("dot needs two equally long, non-empty column lists")
    total = a[0] * b[0]
    for x, y in zip(a[1:], b[1:]):
        total = total + x * y
    return total
