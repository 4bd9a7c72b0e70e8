"""Continuous answering of what-if requests as they are submitted.

Each micro-batch of new requests is parsed, scored with the saved model and searched
against the saved panels exactly as the bulk report does. Every output table is
partitioned by micro-batch id and a micro-batch overwrites only its own partition, so
a micro-batch replayed after a restart replaces its earlier rows instead of adding
to them: no request is lost (offsets are checkpointed) or answered twice. There is no
stateful operator, so late and out-of-order requests need no watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpanel.plans import scenarios
from gridpanel.plans.model import PriceModel
from gridpanel.schemas import SCENARIO_REQUESTS_SCHEMA
from gridpanel.sources.sinks import reuse

ANSWERS = "answers"


class ScenarioSink:
    """foreachBatch sink writing the answers and side tables of one micro-batch."""

    def __init__(self, codes: DataFrame, history: DataFrame, price_panel: DataFrame,
                 model: PriceModel, out_root: str):
        self.codes, self.history, self.price_panel = codes, history, price_panel
        self.model, self.out_root = model, out_root
        self.profiles = tuple(reuse(df) for df in scenarios.search_profiles(history))

    def __call__(self, requests: DataFrame, batch_id: int) -> None:
        parsed = scenarios.parse_scenarios(requests, self.codes).persist()
        matches = scenarios.similar_periods(parsed, self.history, with_state=True, profiles=self.profiles).persist()
        outputs = {ANSWERS: scenarios.scenario_answers(parsed, self.model),
                   **scenarios.side_tables(parsed, matches, self.history, self.price_panel)}
        for name, df in outputs.items():
            (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(os.path.join(self.out_root, name)))
        matches.unpersist()
        parsed.unpersist()


def start_scenario_scoring(spark: SparkSession, source_dir: str, codes: DataFrame,
                           history: DataFrame, price_panel: DataFrame, model: PriceModel,
                           out_root: str, checkpoint: str, available_now: bool = False,
                           processing_time: str = "10 seconds",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start answering request files arriving under `source_dir`."""
    reader = spark.readStream.schema(SCENARIO_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source_dir)
    writer = (requests.writeStream.foreachBatch(
        ScenarioSink(codes, history, price_panel, model, out_root))
        .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def read_answers(spark: SparkSession, out_root: str, name: str = ANSWERS) -> DataFrame:
    """An output table of the scoring stream, without its batch partition column."""
    return spark.read.parquet(os.path.join(out_root, name)).drop("batch_id")
