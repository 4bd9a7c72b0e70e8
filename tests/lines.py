"""Builder of raw generation lines for tests (all values invented)."""

from __future__ import annotations

import datetime as dt

from gridpanel.schemas import GENERATION_RECORDS_SCHEMA


def line(source="gen_2015_000.xlsx", row=6, plant=1, state="TX", code="NG", months=None,
         annual=None, year=2015, loaded=dt.datetime(2016, 3, 1)):
    months = months if months is not None else ["10"] * 12
    return (plant, "Plant", "Operator", state, "ST", code, code, *months, annual, year,
            source, row, loaded)


def records(spark, rows):
    return spark.createDataFrame(rows, GENERATION_RECORDS_SCHEMA)


__all__ = ["line", "records"]
