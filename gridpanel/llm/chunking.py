"""Exact copies of documents, found through recipes of content-defined chunks.

A text, without its white space, is cut where a rolling hash of its last bytes has a given
form, so equal passages give equal chunks wherever they stand. A document's recipe is the
list of its chunks' identifiers. Identifiers are digests, and they are verified: all chunks
are reduced to the distinct (identifier, content) pairs, and if an identifier stands for two
contents, longer identifiers are used. Documents are then equal exactly if their recipes
are, so long texts are compared without being moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.groups import with_totals
from gridpanel.llm.staging import staged, text_slices

_BLANK = bytes([9, 10, 11, 12, 13, 32])
_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)
WINDOW = 32


def chunk_ends(data: bytes, mean: int = 1024, most: int = 8192) -> list[int]:
    """End of every chunk of data: after each byte where the gear hash of the last 32 bytes
    is small, and at the latest after `most` bytes. Empty data has no chunks."""
    if len(data) <= WINDOW:
        return [len(data)] if data else []
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):
        h[shift:] = h[shift:] + (h[:-shift] << np.uint32(shift))
    ends, last = [], 0
    for cut in [*(np.flatnonzero(h[:-1] < (1 << 32) // mean) + 1).tolist(), len(data)]:
        while cut - last > most:
            last += most
            ends.append(last)
        if cut - last >= mean // 4 or cut == len(data):
            ends.append(cut)
            last = cut
    return ends


def _chunks(text: str | None, size: int) -> tuple[bytes, list[tuple[bytes, bytes]]]:
    data = (text or "").encode("utf-8", "surrogatepass").translate(None, _BLANK)
    ends = chunk_ends(data)
    pieces = [data[a:b] for a, b in zip([0, *ends], ends)]
    return data, [(hashlib.blake2b(p, digest_size=size).digest(), p) for p in pieces]


def recipes(docs: DataFrame, size: int = 16) -> DataFrame:
    """doc_id, n_chars (of the original text), text_sha256 (of the text without white
    space) and recipe (its chunks' identifiers of `size` bytes, joined)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            found = [_chunks(t, size) for t in texts]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([len(t or "") for t in texts], pa.int64()),
                 pa.array([hashlib.sha256(data).hexdigest() for data, _ in found]),
                 pa.array([b"".join(k for k, _ in c) for _, c in found], pa.binary())],
                names=["doc_id", "n_chars", "text_sha256", "recipe"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_chars long, text_sha256 string, recipe binary")


def _ambiguous(docs: DataFrame, size: int) -> bool:
    """Whether an identifier of `size` bytes stands for two different chunks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            pairs = {pair for t in batch["text"].to_pylist() for pair in _chunks(t, size)[1]}
            keys, pieces = zip(*pairs) if pairs else ((), ())
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(pieces, pa.binary())],
                                  names=["key", "piece"])

    return bool(docs.select("text").mapInArrow(read, "key binary, piece binary").distinct()
                .groupBy("key").count().filter("count > 1").take(1))


def verified_recipes(docs: DataFrame, size: int = 16) -> DataFrame:
    """Recipes whose identifiers each stand for one chunk content in all of docs."""
    while _ambiguous(docs, size):
        size *= 2
        if size > 64:
            raise ValueError("two chunks share a 512-bit digest")
    return recipes(docs, size)


def exact_copies(docs: DataFrame, size: int = 16) -> DataFrame:
    """Group the rows of docs(doc_id, text) by their text without white space.

    Returns for every row doc_id, keep_id (the row that stays: most characters in the
    original text, then smallest doc_id), group_size, kept and text_sha256. NULL text counts
    as empty, and texts of white space alone equal the empty text. A NULL doc_id takes part
    and comes last among equals; rows that repeat both text and doc_id are marked alike.
    Other columns are ignored. Needs a checkpoint folder.
    """
    rows = staged(verified_recipes(docs, size).withColumn("recipe", F.sha2("recipe", 512)))
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")
    keep = F.col("best.doc_id")
    return with_totals(rows, "recipe", "doc_id", best=(F.min, best), group_size=(F.sum, F.lit(1))).select(
        "doc_id", keep.alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs that stay, with all their columns; a NULL doc_id always stays."""
    dropped = exact_copies(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
