"""Continuous ingest of generation lines into the monthly state table.

Plan: a file stream of raw lines -> the batch validation and typing -> stateful
`dropDuplicates(source_file, sheet_row)` (no watermark: a copy may arrive years
later, so every key is kept in the state store, on disk) -> a streaming aggregation per
(state, report_year, fuel_category) in update mode. Each micro-batch therefore
carries the *current full totals* of the groups it touched, never deltas.

The sink updates the stored state_monthly table: it rewrites only the years that the
micro-batch touched and publishes them together with the micro-batch's number, so a replay
after a stop changes nothing, and together with the checkpointed offsets and state each line
counts exactly once. A validation failure raises inside the micro-batch and stops the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpanel.constants import FIRST_YEAR, FUELS, LAST_YEAR, MONTH_COLUMNS
from gridpanel.plans.cleaning import state_monthly_from_totals, typed_generation_lines
from gridpanel.schemas import GENERATION_RECORDS_SCHEMA
from gridpanel.sources.published import Catalog, change, read_output, read_table_parts, written

STATE_MONTHLY = "state_monthly"
GROUP = ("state", "report_year", "fuel_category")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StateMonthlySink:
    """foreachBatch sink that replaces the state-months whose totals changed.

    query names the stream, so that its micro-batch numbers are told from those of others.
    """

    def __init__(self, table_root: str, query: str):
        self.table_root, self.query = table_root, query

    def __call__(self, totals: DataFrame, batch_id: int) -> None:
        spark = totals.sparkSession
        changed = state_monthly_from_totals(totals).persist()
        years = [str(r.year) for r in changed.select(F.year("date").alias("year")).distinct().collect()]

        def edit(catalog: Catalog) -> Catalog:
            if not years or catalog.marks.get(self.query, -1) >= batch_id:
                return catalog
            table, rows = catalog.tables.get(STATE_MONTHLY), changed
            if table:
                # A total that is missing here did not change.
                stored = read_table_parts(spark, self.table_root, table, years).alias("s")
                rows = changed.alias("c").join(stored, ["state", "date"], "full").select(
                    "state", "date", *[F.coalesce(f"c.{f}", f"s.{f}").alias(f) for f in FUELS])
            # At most one row per state and month of these years, so one task writes them. The
            # shuffle keeps the join out of it: joining every partition there holds them all.
            new = written(rows.repartition(1), self.table_root, STATE_MONTHLY, "year(date)")
            merged = table.with_parts(new, years.__contains__) if table else new
            return catalog.updated({STATE_MONTHLY: merged}, **{self.query: batch_id})

        change(spark, self.table_root, edit)
        changed.unpersist()


def generation_updates(lines: DataFrame, first_year: int = FIRST_YEAR,
                       last_year: int = LAST_YEAR) -> DataFrame:
    """Streaming totals per (state, report_year, fuel_category) over distinct lines."""
    typed = typed_generation_lines(lines, first_year, last_year)
    distinct = typed.dropDuplicates(["source_file", "sheet_row"])
    return distinct.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MONTH_COLUMNS],
        F.coalesce(F.sum("net_generation_mwh"), F.lit(0.0)).alias("annual_mwh"))


def start_generation_ingest(spark: SparkSession, source_dir: str, table_root: str,
                            checkpoint: str, available_now: bool = False,
                            processing_time: str = "1 minute",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest of raw line files arriving under `source_dir`.

    `checkpoint` holds offsets and state; restart with the same folder to resume.
    With available_now=True the query processes what has arrived and stops.
    """
    reader = spark.readStream.schema(GENERATION_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    writer = (generation_updates(lines).writeStream.outputMode("update")
              .foreachBatch(StateMonthlySink(table_root, checkpoint))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    # A query keeps the settings it was started with, so the session gets its own back.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_state_monthly(spark: SparkSession, table_root: str) -> DataFrame:
    """The state_monthly table as of the last finished micro-batch of the ingest."""
    return read_output(spark, table_root, STATE_MONTHLY)
