"""Numeric column expressions with the missing-value rules of the panel jobs.

Division never raises: a zero or missing denominator gives NULL. Sums across columns
count a missing value as 0.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Decimal text that may carry surrounding blanks, as typed into a workbook cell.
PADDED_DECIMAL = r"^\s*" + DECIMAL_PATTERN + r"\s*$"

# The workbook text for "nothing reported".
PLACEHOLDER = "."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def placeholder_or_decimal(c: str | Column) -> Column:
    """True when the text is NULL, the `.` placeholder or a decimal number, which may have
    white space around it."""
    c = _col(c)
    return c.isNull() | (c == PLACEHOLDER) | c.rlike(PADDED_DECIMAL)


def placeholder_number(c: str | Column) -> Column:
    """Workbook text to double: `.` is 0, NULL stays NULL, numbers are read as is.

    Call it only on text that passed `placeholder_or_decimal`.
    """
    c = _col(c)
    return F.when(c == PLACEHOLDER, 0.0).otherwise(c.try_cast("double"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def row_total(columns: Iterable[str | Column]) -> Column:
    """Sum across columns with missing values counted as 0."""
    total = None
    for c in columns:
        term = F.coalesce(_col(c).cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def sum_or_zero(c: str | Column) -> Column:
    """Aggregate sum that skips NULLs and gives 0 for a group without any value."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def truncate_round(c: str | Column, digits: int) -> Column:
    """Truncate toward zero to an integer, then round half to even at `digits`.

    With digits=-3 this rounds to thousands: 2500 gives 2000, 3500 gives 4000.
    """
    return F.bround(_col(c).cast("long"), digits).cast("long")


def relative_error(actual: str | Column, predicted: str | Column) -> Column:
    """|actual - predicted| / actual, NULL when actual is 0 or NULL."""
    a, p = _col(actual), _col(predicted)
    return F.try_divide(F.abs(a - p), a)


def log10_positive(c: str | Column) -> Column:
    """log10 of a positive value; NULL for 0, negatives and NULL."""
    c = _col(c)
    return F.when(c > 0, F.log10(c))
