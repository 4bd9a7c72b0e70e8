"""Token files that can be searched without unpacking: one wavelet matrix per shard.

A wavelet matrix stores the ids of a shard as one bit plane per binary digit, most
significant first; each plane orders the ids by the digits above it (zeros before ones).
With counts of the ones before every 64-bit word, a plane answers rank queries in constant
time, so a shard gives single tokens, counts of a token in any range and the places where a
token occurs straight from its planes. A file holds shards as rows of Parquet, so Spark
writes and commits them like any table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.staging import text_slices
from gridpanel.llm.tokenizing import encoder

SHARD = ("part int, shard int, start long, n_tokens long, doc_ids array<bigint>, "
         "doc_tokens binary, planes binary")
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class WaveletMatrix:
    """Rank, select and access over a sequence of unsigned integers.

    Planes are padded to whole 64-bit words. Positions past the end, and values that need
    more digits than the shard has, occur nowhere.
    """

    def __init__(self, n: int, planes: np.ndarray):
        self.n, self.planes, self.bits = n, planes, len(planes)
        words = _ONES[planes].reshape(self.bits, -1, 8).sum(2, dtype=np.int64)
        self.before = np.zeros((self.bits, words.shape[1] + 1), np.int64)
        np.cumsum(words, axis=1, out=self.before[:, 1:])
        self.zeros = n - self.before[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        order = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = np.zeros((digits, -(-len(ids) // 64) * 8), np.uint8)
        for level in range(digits):
            ones = (order >> (digits - 1 - level)) & 1 != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, :len(packed)] = packed
            order = order.take(np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)]))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return self.n.to_bytes(8, "little") + bytes([self.bits]) + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        """Open a stored shard; the planes stay views of `data`."""
        return cls(int.from_bytes(data[:8], "little"),
                   np.frombuffer(data, np.uint8, offset=9).reshape(data[8], -1))

    def _ones_before(self, level: int, at: int) -> int:
        word, rest = divmod(at, 64)
        bits = int.from_bytes(self.planes[level, 8 * word:8 * word + 8].tobytes(), "little")
        return int(self.before[level, word]) + (bits & ((1 << rest) - 1)).bit_count()

    def access(self, at: int) -> int:
        """The value at a position."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level in range(self.bits):
            ones = self._ones_before(level, at)
            bit = self._ones_before(level, at + 1) - ones
            at = int(self.zeros[level]) + ones if bit else at - ones
            value = 2 * value + bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of value before `end` lie below the last plane."""
        start, end = 0, max(0, min(end, self.n))
        if value < 0 or value >> self.bits:
            return 0, 0
        for level in range(self.bits):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            if value >> (self.bits - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, value: int, end: int) -> int:
        """How often value occurs before position `end`."""
        start, stop = self._range(value, end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of value; -1 if there are fewer."""
        start, stop = self._range(value, self.n)
        if not 0 <= k < stop - start:
            return -1
        at = start + k
        for level in reversed(range(self.bits)):
            one = at >= self.zeros[level]
            wanted = at - int(self.zeros[level]) if one else at
            low, high = 0, self.n
            while low < high:
                mid = (low + high) // 2
                ones = self._ones_before(level, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > wanted else (mid + 1, high)
            at = low
        return at

    def places(self, value: int, block: int = 1 << 16) -> np.ndarray:
        """Positions of all occurrences of value, selected `block` at a time."""
        start, stop = self._range(value, self.n)
        found = [np.zeros(0, np.int64)]
        for first in range(start, stop, block):
            at = np.arange(first, min(first + block, stop))
            for level in reversed(range(self.bits)):
                one = value >> (self.bits - 1 - level) & 1
                before = self.before[level]
                if one:
                    at = at - self.zeros[level]
                else:
                    before = 64 * np.arange(len(before)) - before
                word = np.searchsorted(before, at, side="right") - 1
                same = np.unpackbits(self.planes[level].reshape(-1, 8)[word], axis=1, bitorder="little") == one
                rank = np.cumsum(same, axis=1, dtype=np.uint8)
                at = 64 * word + np.argmax(rank > (at - before[word])[:, None], axis=1)
            found.append(at)
        return np.concatenate(found)

    def decode(self) -> np.ndarray:
        """All values in order, by undoing the planes from the last to the first."""
        order = np.zeros(self.n, np.uint32 if self.bits > 16 else np.uint16)
        for level in reversed(range(self.bits)):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            zeros, above = int(self.zeros[level]), np.empty_like(order)
            above[np.flatnonzero(~ones)] = order[:zeros]
            above[np.flatnonzero(ones)] = order[zeros:] | order.dtype.type(1 << (self.bits - 1 - level))
            order = above
        return order


def token_shards(docs: DataFrame, vocabulary: str, end_id: int = 2,
                 shard_tokens: int = 1 << 18) -> DataFrame:
    """Shards of the ids of docs(doc_id, text), each text followed by end_id.

    Parts and the shards in them follow ascending doc_id (NULL first, ties in any order);
    start counts the ids before a shard in its part. NULL text counts as empty, other
    columns are ignored, an empty table gives no shards. A shard closes at the first
    document end past shard_tokens, so one text is never split.
    """
    end = np.array([end_id], "<u4").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, start, doc_ids, held, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            lengths = np.array([len(x) // 4 for x in held], "<u4").tobytes()
            return pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([start]),
                 pa.array([size]), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([lengths], pa.binary()), pa.array([WaveletMatrix.build(ids).to_bytes()], pa.binary())],
                names=[c.split()[0] for c in SHARD.split(", ")])

        for batch in text_slices(batches, limit=16 << 20):
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder(vocabulary).encode(batch["text"])):
                doc_ids.append(doc)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield close()
                    shard, start, doc_ids, held, size = shard + 1, start + size, [], [], 0
        if held:
            yield close()

    return (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id").mapInArrow(build, SHARD))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2) -> None:
    """Write the shards of docs to a new folder; an existing one is left and fails the call."""
    token_shards(docs, vocabulary, end_id).write.option("compression", "zstd").parquet(path)


def _part_starts(shards: DataFrame) -> dict[int, int]:
    """How many ids lie before each part."""
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    return dict(zip([r.part for r in totals], np.cumsum([0, *[r.n for r in totals]]).tolist()))


def find_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """Where token ids occur in written token files, read from the planes without decoding.

    One row per shard and distinct id that occurs in it: part, shard, token, n and positions,
    which count the ids before each occurrence as `start` of `read_documents` does.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    before, wanted = _part_starts(shards), sorted(set(tokens))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, shard, start, planes = (batch[c][row].as_py() for c in ("part", "shard", "start", "planes"))
                matrix = WaveletMatrix.from_bytes(planes)
                for token in wanted:
                    places = matrix.places(token)
                    if len(places):
                        yield pa.record_batch(
                            [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([token], pa.int64()),
                             pa.array([len(places)], pa.int64()),
                             pa.array([places + before[part] + start], pa.list_(pa.int64()))],
                            names=["part", "shard", "token", "n", "positions"])

    return shards.select("part", "shard", "start", "planes").mapInArrow(
        search, "part int, shard int, token long, n long, positions array<bigint>")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: doc_id, start (ids of all earlier documents),
    n_tokens and ids_crc32 (of the ids as little-endian unsigned 32-bit integers)."""
    shards = spark.read.schema(SHARD).parquet(path)
    before = _part_starts(shards)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, start, docs_in, lengths, planes = (
                    batch[c][row].as_py() for c in ("part", "start", "doc_ids", "doc_tokens", "planes"))
                ids = WaveletMatrix.from_bytes(planes).decode().astype("<u4")
                n = np.frombuffer(lengths, "<u4").astype(np.int64)
                ends = np.cumsum(n)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - n, ends)]
                yield pa.record_batch([pa.array(docs_in, pa.int64()), pa.array(before[part] + start + ends - n),
                                       pa.array(n), pa.array(crc, pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.select("part", "start", "doc_ids", "doc_tokens", "planes").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
