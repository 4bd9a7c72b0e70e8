"""Saving and loading the fitted price model as a small Parquet table of weights."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gridpanel.plans.model import PriceModel


def save_model(model: PriceModel, spark: SparkSession, path: str) -> None:
    """Write the weights (target, term, value), replacing an earlier model at `path`."""
    model.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> PriceModel:
    """Read the weights written by `save_model`."""
    return PriceModel.from_frame(spark.read.parquet(path))
