"""Reading the input tables of the panel jobs.

Each input is one Parquet dataset under a root folder, named after the table. Reads
are lazy and declare nothing beyond the path, so Catalyst pushes filters and column
pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

GENERATION_RECORDS = "generation_records"
RETAIL_PRICES = "retail_prices"
STATE_CODES = "state_codes"
INFLATION_FACTORS = "inflation_factors"
CENSUS_POPULATION = "census_population"
SHEET_LAYOUTS = "sheet_layouts"
SCENARIO_REQUESTS = "scenario_requests"


def table_path(root: str, name: str) -> str:
    """Path of table `name` under `root` (`<root>/<name>.parquet`)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read input table `name` from `root`."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The input tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
