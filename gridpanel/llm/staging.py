"""Tables written once and read several times within one job.

They go to a new folder under the session's checkpoint folder (`spark.checkpoint.dir`),
which all executors share, so a lost executor costs no recomputation and every later pass
sees the same rows in the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gridpanel.sources.sinks import require_checkpoint_dir

SLICE_BYTES = 8 << 20


def new_folder(spark: SparkSession) -> str:
    """Path of a folder that does not exist yet, under the session's checkpoint folder."""
    return f"{require_checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"


def staged(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """Write df as Parquet to a new shared folder and return the written table."""
    path = new_folder(df.sparkSession)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about `limit` bytes of text or one row.

    Memory that Arrow keeps after a batch is given back, as other workers share the executor's.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > limit:
                yield batch.slice(start, i - start)
                pa.default_memory_pool().release_unused()
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)
            pa.default_memory_pool().release_unused()
