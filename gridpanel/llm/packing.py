"""Packing documents into fixed-length token sequences by concatenation and cutting.

All documents form one long run of token ids, cut every `length` ids. Positions in that run
come from a two-pass prefix sum: the first pass encodes the documents and counts ids within
each partition, the second adds the ids of all earlier partitions. Only one total per
partition passes through the driver. A task of the second pass writes the sequences that it
holds whole; of those that cross its borders it writes boundary records, which one small
shuffle joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.staging import staged, text_slices
from gridpanel.llm.tokenizing import encoder

PIECE = ["doc_id", "start", "length", "doc_tokens", "offset"]
RUNS = ("sequence_id long, offset long, n_ids long, ids binary, "
        f"pieces array<struct<{', '.join(f'{c}: bigint' for c in PIECE)}>>")


def encoded_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """doc_id, part, start (ids before it in the part), n_ids, ids (4 bytes each)."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids = [x + end for x in encoder(vocabulary).encode(batch["text"])]
            n = np.array([len(x) // 4 for x in ids], np.int64)
            starts = total + np.cumsum(n) - n
            total += int(n.sum())
            yield pa.record_batch([batch["doc_id"], pa.array(np.full(len(n), part, np.int32)),
                                   pa.array(starts), pa.array(n), pa.array(ids, pa.binary())],
                                  names=["doc_id", "part", "start", "n_ids", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, part int, start long, n_ids long, ids binary")


def _runs(run: DataFrame, before: dict[int, int], length: int) -> DataFrame:
    """The ids of encoded documents cut at every `length`-th place of the whole run.

    A row is a whole sequence or the part of one that a task holds (a boundary record),
    with the pieces of documents in it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        first = end = 0  # places of the open sequence's part in the whole run
        held, pieces = [], []

        def close() -> None:
            nonlocal first, held, pieces
            if held:
                out.append((first // length, first % length, end - first, b"".join(held), pieces))
            first, held, pieces = end, [], []

        for batch in text_slices(batches, "ids"):
            for doc, part, start, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                at = before[part] + start
                if at != end:
                    close()
                    first = end = at
                while end < at + n:
                    done, offset = end - at, end % length
                    take = min(n - done, length - offset)
                    held.append(ids[4 * done:4 * (done + take)])
                    pieces.append((doc, done, take, n, offset))
                    end += take
                    if end % length == 0:
                        close()
            yield _records(out)
            out.clear()
        close()
        yield _records(out)

    return run.mapInArrow(cut, RUNS)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 5
    flat = list(zip(*(p for pieces in columns[4] for p in pieces))) or [[]] * len(PIECE)
    ends = np.cumsum([0, *map(len, columns[4])])
    pieces = pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()),
        pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in flat], names=PIECE))
    return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary()), pieces],
                           names=["sequence_id", "offset", "n_ids", "ids", "pieces"])


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1,
                   pad_id: int = 0) -> DataFrame:
    """Pack every document of docs(doc_id, text) into sequences of `length` ids.

    One row per sequence: sequence_id, n_ids, ids (little-endian unsigned 32-bit integers)
    and pieces, the documents in it: doc_id, start (the document's ids before it), length,
    doc_tokens and offset (in the sequence). Only the last sequence can hold fewer than
    `length` ids; it is padded. A NULL or empty text is the end id alone; repeated rows and
    rows with a NULL doc_id are packed like all others; an empty table gives no rows; other
    columns are ignored. Fails if a part of a sequence is missing. Needs a checkpoint folder.
    """
    run = staged(encoded_documents(docs, vocabulary, end_id))
    totals = run.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    ends = np.cumsum([0, *[r.n for r in totals]]).tolist()
    return join_runs(staged(_runs(run, dict(zip([r.part for r in totals], ends)), length)), ends[-1], length, pad_id)


def join_runs(runs: DataFrame, total: int, length: int, pad_id: int = 0) -> DataFrame:
    """Whole sequences of a run of `total` ids; boundary records are joined, the others pass."""
    n_ids = F.when(F.col("sequence_id") == total // length, total % length).otherwise(length)
    pad = np.array([pad_id], "<u4").tobytes().hex()
    border = (runs.filter(F.col("n_ids") < length).groupBy("sequence_id")
              .agg(F.sum("n_ids").alias("n_ids"),
                   F.array_sort(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("runs"))
              .select("sequence_id",
                      F.when(F.col("n_ids") == n_ids, F.col("n_ids")).otherwise(F.raise_error(F.concat(
                          F.lit("boundary records are missing in sequence "), "sequence_id"))).alias("n_ids"),
                      F.concat(F.aggregate("runs", F.lit(b""), lambda a, r: F.concat(a, r["ids"])),
                               F.unhex(F.repeat(F.lit(pad), (length - F.col("n_ids")).cast("int")))).alias("ids"),
                      F.flatten("runs.pieces").alias("pieces")))
    return runs.filter(F.col("n_ids") == length).select(border.columns).unionByName(border)


def document_pieces(sequences: DataFrame, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document in packed sequences, with its place and ids_crc32, read
    from the sequence's ids there; keep_ids adds the ids themselves."""

    def described(piece: Column) -> Column:
        ids = F.substring("ids", (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int"))
        return F.struct(*[piece[c].alias(c) for c in ("doc_id", "start", "length")], F.crc32(ids).alias("ids_crc32"),
                        piece["doc_tokens"].alias("doc_tokens"), F.col("sequence_id").alias("sequence_id"),
                        piece["offset"].alias("offset"), *[ids.alias("ids")] * keep_ids)

    return sequences.select(F.inline(F.transform("pieces", described)))
