"""Calendar expressions: month starts, month labels, fractional years and buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpanel.constants import MONTH_ABBREVIATIONS, MONTH_NAMES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of the month as a DATE."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def month_number(label: str | Column) -> Column:
    """Month number of an English month name or three-letter abbreviation, any case.

    Each value is decided on its own, so one column may mix both styles. Returns NULL
    for anything else.
    """
    lowered = F.lower(F.trim(_col(label)))
    expr = None
    for number, (abbr, name) in enumerate(zip(MONTH_ABBREVIATIONS, MONTH_NAMES), start=1):
        cond = lowered.isin(abbr, name)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def fractional_year(date: str | Column) -> Column:
    """year + month / 12 as a double, so December equals the next whole year."""
    d = _col(date)
    return F.year(d) + F.month(d) / F.lit(12)


def year_bucket(year: str | Column, width: int) -> Column:
    """Floor a year to a multiple of `width` (5-year periods, decades)."""
    y = _col(year)
    return (y - F.pmod(y, F.lit(width))).cast("int")
