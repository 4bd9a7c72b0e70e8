"""The generation ingest: stops, replays and re-delivered lines."""

from __future__ import annotations

import os

from gridpanel.constants import MONTH_COLUMNS
from gridpanel.plans import cleaning
from gridpanel.sources.published import current
from gridpanel.sources.tables import Tables
from gridpanel.streaming import generation as stream


def test_replay_after_a_stop_gives_the_batch_result(spark, small, tmp_path):
    given = Tables(spark, small).generation_records
    landing, tables, checkpoint = (str(tmp_path / n) for n in ("landing", "tables", "checkpoint"))

    def ingest():
        stream.start_generation_ingest(spark, landing, tables, checkpoint, available_now=True).awaitTermination()

    parts = [given.filter("sheet_row % 3 = 0"), given.filter("sheet_row % 3 = 1"),
             given.filter("sheet_row % 3 < 1 or sheet_row % 3 = 2")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        ingest()
    # As after a stop between publishing and the commit of the last micro-batch.
    last = max(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    version = current(spark, tables).number
    ingest()
    assert current(spark, tables).number == version > 1
    key = ["state", "date"]
    got = stream.read_state_monthly(spark, tables).toPandas().sort_values(key).reset_index(drop=True)
    expected = cleaning.state_monthly(given).toPandas().sort_values(key).reset_index(drop=True)
    assert len(got) == len(expected) and (got[key] == expected[key]).all().all()
    values = [c for c in got.columns if c not in key]
    assert ((got[values] - expected[values]).abs().fillna(0) < 1e-3).all().all()
    assert (got[values].isna() == expected[values].isna()).all().all()


def test_the_writing_task_does_not_join_all_partitions(spark, tmp_path, monkeypatch):
    months = ", ".join(f"1D {m}" for m in MONTH_COLUMNS)
    totals = spark.sql(f"select 'TX' state, 2001 report_year, 'wind' fuel_category, {months}")
    plans, write = [], stream.written
    monkeypatch.setattr(stream, "written", lambda rows, *where: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or write(rows, *where))
    for batch in range(2):
        stream.StateMonthlySink(str(tmp_path), "lines")(totals, batch)
    assert stream.read_state_monthly(spark, str(tmp_path)).count() == 12
    assert len(plans) == 2 and all(p.startswith("Repartition 1, true") for p in plans)
