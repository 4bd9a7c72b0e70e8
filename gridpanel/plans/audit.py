"""Profiling of the raw inputs: per-workbook audit, sheet headers, value distributions.

The audit first folds every (file, row) line into one row, with its copy count, on
the map side where possible, then aggregates per file; a file holding a large share
of all lines is therefore never collected into one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.constants import MONTH_COLUMNS, STORAGE_CODE
from gridpanel.functions.dates import month_number
from gridpanel.functions.text import is_kept_header, normalize_header
from gridpanel.operators.guards import fail_when, value_or_fail
from gridpanel.plans.cleaning import clean_generation_lines


def source_file_audit(records: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, repeats, load times, years, NULL-state and
    pumped-storage lines. File names compare as exact text; all years are included."""
    per_line = records.groupBy("source_file", "sheet_row").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.min("report_year").alias("report_year"),
        F.max(F.col("plant_state").isNull().cast("int")).alias("null_state"),
        F.max(F.col("aer_fuel_code").eqNullSafe(STORAGE_CODE).cast("int")).alias("storage"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
        F.count_distinct("report_year").alias("report_years"),
        F.sum("null_state").alias("null_state_lines"),
        F.sum("storage").alias("storage_lines"))
    return per_file.select(
        "source_file", F.col("rows").cast("long").alias("rows"), "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        "first_loaded", "last_loaded", "report_years",
        F.col("null_state_lines").cast("long").alias("null_state_lines"),
        F.col("storage_lines").cast("long").alias("storage_lines"))


def header_normalization(layouts: DataFrame) -> DataFrame:
    """Normalised name of every raw sheet header and whether the ingest keeps it.

    Two kept headers of one report year with the same name fail the job.
    """
    named = layouts.select("report_year", "position", "raw_header",
                           normalize_header("raw_header").alias("column_name"))
    named = named.withColumn("kept", is_kept_header("column_name"))
    w = Window.partitionBy("report_year", "column_name", "kept")
    clashes = F.when(F.col("kept"), F.count(F.lit(1)).over(w)).otherwise(F.lit(1))
    checked = named.withColumn("__n", clashes)
    checked = fail_when(checked, F.when(
        F.col("__n") > 1,
        F.concat(F.lit("two kept headers named '"), F.col("column_name"),
                 F.lit("' in report year "), F.col("report_year").cast("string"))))
    return checked.drop("__n")


def month_labels(layouts: DataFrame) -> DataFrame:
    """Calendar month of each kept monthly generation header of each report year.

    The label after the last `_` names the month as an abbreviation or a full name,
    decided per header; anything else fails the job.
    """
    headers = header_normalization(layouts).filter(
        F.col("kept") & F.col("column_name").startswith("netgen_"))
    label = F.substring_index(F.col("column_name"), "_", -1)
    number = month_number(label)
    month = value_or_fail(number, number.isNull(),
                          F.concat(F.lit("unknown month label '"), label,
                                   F.lit("' in report year "), F.col("report_year").cast("string")))
    return headers.select("report_year", "column_name",
                          F.make_date(F.col("report_year"), month, F.lit(1)).alias("date"))


def record_value_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Distribution of monthly line values per fuel category over the whole history.

    n, min and max are exact; the quantiles come from mergeable sketches
    (rank error at most n / accuracy), so a category with a large share of the lines
    costs no more than any other.
    """
    lines = clean_generation_lines(records)
    values = lines.select("fuel_category", F.explode(F.array(*MONTH_COLUMNS)).alias("v")) \
                  .filter(F.col("v").isNotNull())
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    stats = values.groupBy("fuel_category").agg(
        F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile_approx("v", qs, accuracy).alias("q"))
    return stats.select("fuel_category", "n", "min",
                        *[F.col("q")[i].alias(name) for i, name in
                          enumerate(["p01", "p25", "p50", "p75", "p99"])],
                        "max")
