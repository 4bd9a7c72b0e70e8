"""Cleaning of the plant-level generation lines into the monthly state tables.

Plan shape: one scan of the raw lines (year filter and pumped-storage filter pushed
into Parquet), validation and parsing on the map side, one shuffle of the typed columns in
use to count exact repeats once, then one small aggregate on
(state, year, category) that every output is derived from. That aggregate has at most
states x years x 7 rows whatever the input size, so the reshaping after it is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.constants import (FIRST_YEAR, FUEL_CODES, FUELS, LAST_YEAR,
                                 MONTH_COLUMNS, STORAGE_CODE)
from gridpanel.functions.dates import month_start
from gridpanel.functions.numeric import (placeholder_number, placeholder_or_decimal,
                                         ratio, row_total, sum_or_zero)
from gridpanel.operators.lookups import categorize

CLEAN_LINE_COLUMNS = ("source_file", "sheet_row", "plant_id", "state", "aer_fuel_code",
                      "fuel_category", "report_year", *MONTH_COLUMNS, "net_generation_mwh")

def _line_check(fuel_codes, first_year: int, last_year: int) -> Column:
    """True for a line that can be cleaned; raises for one that cannot.

    Lines outside the year range and pumped-storage lines always pass, so the check
    does not depend on the order in which Spark evaluates filters.
    """
    code = F.col("aer_fuel_code")
    skipped = (~F.col("report_year").between(first_year, last_year)) | code.eqNullSafe(STORAGE_CODE)
    code_ok = categorize(code, fuel_codes).isNotNull()
    months_ok = [placeholder_or_decimal(m) for m in MONTH_COLUMNS]
    ok = code_ok
    for m_ok in months_ok:
        ok = ok & m_ok
    problems = F.concat_ws("; ", F.when(~code_ok, F.concat(F.lit("unknown fuel code "),
                                                           F.coalesce(code, F.lit("NULL")))),
                           *[F.when(~m_ok, F.concat(F.lit(f"{m} is not a number: '"), F.col(m), F.lit("'")))
                             for m, m_ok in zip(MONTH_COLUMNS, months_ok)])
    message = F.concat(F.lit("invalid generation line "), F.col("source_file"), F.lit(" row "),
                       F.col("sheet_row").cast("string"), F.lit(": "), problems)
    return F.when(skipped | ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def typed_generation_lines(records: DataFrame, first_year: int = FIRST_YEAR,
                           last_year: int = LAST_YEAR, fuel_codes=FUEL_CODES,
                           also: Sequence[str] = ()) -> DataFrame:
    """Validated, typed and classified raw lines of report years first_year..last_year,
    repeats not yet removed. Works on batch and streaming input alike. `also` names further
    input columns to keep.

    Pumped-storage lines are dropped; an unknown or NULL fuel code, or month text that
    is neither `.` nor a decimal number, fails the job. `.` reads as 0 and NULL stays
    NULL.
    """
    selected = records.filter(
        F.col("report_year").between(first_year, last_year)
        & ~F.col("aer_fuel_code").eqNullSafe(STORAGE_CODE))
    checked = selected.filter(_line_check(fuel_codes, first_year, last_year))
    return checked.select(
        "source_file", "sheet_row", "plant_id",
        F.col("plant_state").alias("state"), "aer_fuel_code",
        categorize("aer_fuel_code", fuel_codes).alias("fuel_category"),
        "report_year",
        *[placeholder_number(m).alias(m) for m in MONTH_COLUMNS],
        F.col("net_generation_mwh").cast("double").alias("net_generation_mwh"), *also)


def clean_generation_lines(records: DataFrame, first_year: int = FIRST_YEAR,
                           last_year: int = LAST_YEAR, fuel_codes=FUEL_CODES,
                           also: Sequence[str] = ()) -> DataFrame:
    """The clean lines: `typed_generation_lines` with each exact repeat (same
    source_file and sheet_row) counted once.

    Copies agree in every column, so any of them will do. Lines are validated and typed where
    they are read; the hash aggregate then folds copies before the one shuffle, and numbers
    that the caller does not use are pruned from it.
    """
    typed = typed_generation_lines(records, first_year, last_year, fuel_codes, also)
    numbers = ("plant_id", "report_year", *MONTH_COLUMNS, "net_generation_mwh")
    return typed.groupBy("source_file", "sheet_row", "state", "aer_fuel_code", *also).agg(
        *[F.first(c).alias(c) for c in numbers]).withColumn(
        "fuel_category", categorize("aer_fuel_code", fuel_codes)).select(*CLEAN_LINE_COLUMNS, *also)


def category_totals(lines: DataFrame, *also: str) -> DataFrame:
    """Sums per (state, report_year, fuel_category, *also), the state possibly NULL.

    Columns: the keys, `lines` (line count), one sum per month column and
    `annual_mwh` (reported annual column); sums skip NULLs and are 0 without values.
    """
    return lines.groupBy("state", "report_year", "fuel_category", *also).agg(
        F.count(F.lit(1)).alias("lines"),
        *[sum_or_zero(m).alias(m) for m in MONTH_COLUMNS],
        sum_or_zero("net_generation_mwh").alias("annual_mwh"))


def _months_long(totals: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and month of the report year, with the month's value."""
    return totals.select(*keys, F.inline(F.array(*[
        F.struct(month_start(F.col("report_year"), F.lit(i)).alias("date"),
                 F.col(m).alias("units_mwh"))
        for i, m in enumerate(MONTH_COLUMNS, start=1)])))


def fuel_monthly_from_totals(totals: DataFrame) -> DataFrame:
    """National monthly MWh per category, lines without a state included."""
    national = totals.groupBy("fuel_category", "report_year").agg(
        *[F.sum(m).alias(m) for m in MONTH_COLUMNS])
    return _months_long(national, ["fuel_category"]).select("fuel_category", "date", "units_mwh")


def unattributed_from_totals(totals: DataFrame) -> DataFrame:
    """Monthly MWh per category of the lines without a state."""
    return (_months_long(totals.filter(F.col("state").isNull()), ["fuel_category"])
            .select("fuel_category", "date", "units_mwh"))


def state_annual_from_totals(totals: DataFrame) -> DataFrame:
    """Annual MWh per state and category from the reported annual column."""
    known = totals.filter(F.col("state").isNotNull())
    return known.groupBy("state", F.col("report_year").alias("year")).agg(*[
        F.max(F.when(F.col("fuel_category") == f, F.col("annual_mwh"))).alias(f)
        for f in FUELS])


def state_monthly_from_totals(totals: DataFrame, *also: str) -> DataFrame:
    """Monthly MWh per state (and the `also` columns) with one column per category; NULL
    where absent."""
    long = _months_long(totals.filter(F.col("state").isNotNull()), [*also, "state", "fuel_category"])
    return long.groupBy(*also, "state", "date").agg(*[
        F.max(F.when(F.col("fuel_category") == f, F.col("units_mwh"))).alias(f) for f in FUELS])


def reconciliation_from_totals(totals: DataFrame) -> DataFrame:
    """Reported annual MWh against the sum of months per state, year and category."""
    known = totals.filter(F.col("state").isNotNull())
    monthly = row_total(MONTH_COLUMNS)
    return known.select(
        "state", F.col("report_year").alias("year"), "fuel_category",
        F.col("annual_mwh"), monthly.alias("monthly_mwh"),
        (F.col("annual_mwh") - monthly).alias("difference"))


def fuel_share(state_annual: DataFrame) -> DataFrame:
    """Each category's share of the state's annual total (sum of non-NULL categories)."""
    total = row_total(FUELS)
    any_value = None
    for f in FUELS:
        cond = F.col(f).isNotNull()
        any_value = cond if any_value is None else any_value | cond
    return state_annual.select("state", "year", *[
        ratio(F.col(f), F.when(any_value, total)).alias(f) for f in FUELS])


# Jobs over the raw lines.

def fuel_monthly(records: DataFrame, **years) -> DataFrame:
    return fuel_monthly_from_totals(category_totals(clean_generation_lines(records, **years)))


def state_annual(records: DataFrame, **years) -> DataFrame:
    return state_annual_from_totals(category_totals(clean_generation_lines(records, **years)))


def state_monthly(records: DataFrame, **years) -> DataFrame:
    return state_monthly_from_totals(category_totals(clean_generation_lines(records, **years)))


def state_fuel_share(records: DataFrame, **years) -> DataFrame:
    return fuel_share(state_annual(records, **years))


def annual_monthly_reconciliation(records: DataFrame, **years) -> DataFrame:
    return reconciliation_from_totals(category_totals(clean_generation_lines(records, **years)))


def unattributed_generation(records: DataFrame, **years) -> DataFrame:
    return unattributed_from_totals(category_totals(clean_generation_lines(records, **years)))
