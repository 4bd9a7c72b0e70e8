"""Splitting raw generation lines into loadable and quarantined ones.

The cleaning job stops at the first bad line. Run this job first where the workbooks may
hold some: clean the accepted lines, and send the quarantined ones back with their reasons.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.constants import FUEL_CODES, MONTH_COLUMNS, STORAGE_CODE
from gridpanel.functions.numeric import placeholder_or_decimal
from gridpanel.operators.lookups import categorize
from gridpanel.sources.published import read_output, write_tables

ACCEPTED = "accepted_lines"
QUARANTINED = "quarantined_lines"
LINE_KEY = ["source_file", "sheet_row"]


def _bad_code() -> Column:
    code = F.col("aer_fuel_code")
    return categorize(code, FUEL_CODES).isNull() & ~code.eqNullSafe(STORAGE_CODE)


def _bad_month() -> Column:
    return reduce(or_, [~placeholder_or_decimal(m) for m in MONTH_COLUMNS])


def _reasons() -> Column:
    """One text per fault of the line."""
    code = F.when(_bad_code(), F.concat(F.lit("unknown fuel code "), F.coalesce("aer_fuel_code", F.lit("NULL"))))
    months = [F.when(~placeholder_or_decimal(m), F.concat(F.lit(f"{m} is not a number: '"), F.col(m), F.lit("'")))
              for m in MONTH_COLUMNS]
    return F.array_compact(F.array(code, *months))


def accepted_lines(records: DataFrame) -> DataFrame:
    """Lines that the cleaning job can load, once each, with their columns unchanged."""
    return records.filter(~(_bad_code() | _bad_month())).dropDuplicates(LINE_KEY)


def quarantined_lines(records: DataFrame) -> DataFrame:
    """Lines with a fault, once each, with bad_code, bad_month and every reason.

    Copies of a line agree in every column, so faults are found before repeats are
    removed, and only faulty lines are shuffled.
    """
    return (records.filter(_bad_code() | _bad_month()).dropDuplicates(LINE_KEY)
            .withColumns({"bad_code": _bad_code(), "bad_month": _bad_month(), "reasons": _reasons()}))


def quarantine_generation_lines(records: DataFrame, out_root: str) -> DataFrame:
    """Write both kinds of lines as one version under `out_root`; counts per source file."""
    write_tables({ACCEPTED: accepted_lines(records), QUARANTINED: quarantined_lines(records)}, out_root)
    spark = records.sparkSession
    good = read_output(spark, out_root, ACCEPTED).select(
        "source_file", F.lit(False).alias("bad_code"), F.lit(False).alias("bad_month"))
    bad = read_output(spark, out_root, QUARANTINED).select("source_file", "bad_code", "bad_month")
    faulty = F.col("bad_code") | F.col("bad_month")
    return good.unionByName(bad).groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.count_if(~faulty).alias("accepted_lines"),
        F.count_if(faulty).alias("quarantined_lines"),
        F.count_if("bad_code").alias("bad_code_lines"),
        F.count_if("bad_month").alias("bad_month_lines"))
