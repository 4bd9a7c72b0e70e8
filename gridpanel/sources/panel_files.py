"""The panel files shared by training and scoring: UTF-8 CSV with a header row.

They are read back with declared schemas: a header that does not match the schema, or
a value that does not parse, fails the read instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.constants import FUELS, SECTORS

GENERATION_PANEL_SCHEMA = ("state string, date date, "
                           + ", ".join(f"{f} double" for f in FUELS) + ", population bigint")
PRICE_PANEL_SCHEMA = (GENERATION_PANEL_SCHEMA + ", "
                      + ", ".join(f"{s} double" for s in SECTORS))


def write_panel_csv(df: DataFrame, path: str) -> None:
    """Write a panel as UTF-8 CSV with a header, replacing earlier output at `path`."""
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_panel_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a panel file with a declared schema; mismatching headers or values fail."""
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("enforceSchema", False).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_generation_panel(spark: SparkSession, path: str) -> DataFrame:
    return read_panel_csv(spark, path, GENERATION_PANEL_SCHEMA)


def read_price_panel(spark: SparkSession, path: str) -> DataFrame:
    return read_panel_csv(spark, path, PRICE_PANEL_SCHEMA)


def load_serving_panels(spark: SparkSession, generation_path: str,
                        price_path: str) -> dict[str, DataFrame]:
    """Start-up of the scoring service: both panels, the generation history zero-filled.

    Returns {'history': generation panel with NULL fuels as 0,
             'price_panel': the price panel unchanged}.
    """
    history = read_generation_panel(spark, generation_path).na.fill(0.0, list(FUELS))
    prices = read_price_panel(spark, price_path)
    return {"history": history.select("state", "date", *FUELS, F.col("population")),
            "price_panel": prices}
