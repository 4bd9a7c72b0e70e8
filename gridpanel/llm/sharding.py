"""Shards of nearly equal size through a fixed number of virtual slots.

A document's id is hashed into one of a few thousand slots, for good. A map says which shard
each slot belongs to. It is made from the bytes measured per slot, and stored in versions:
rebalancing, or another number of shards, edits the newest map by moving as few slots as it
takes, so most documents stay where they are.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

SLOTS = 4096
MAP = "version long, shards int, slot int, shard int"


@dataclass(frozen=True)
class SlotMap:
    """The shard of every slot, and how many shards there are."""

    owner: tuple[int, ...]
    shards: int
    version: int = 0

    def shard(self, slot: Column) -> Column:
        return F.get(F.lit(list(self.owner)), slot)

    def sizes(self, slot_bytes: Sequence[int]) -> list[int]:
        """Bytes per shard."""
        out = [0] * self.shards
        for shard, size in zip(self.owner, slot_bytes):
            out[shard] += size
        return out

    def edited(self, slot_bytes: Sequence[int], shards: int | None = None, slack: float = 0.01) -> SlotMap:
        """The next version, for the slots' present bytes and possibly another number of shards.

        Slots of removed shards go to the smallest shards, largest slot first. Then slots move
        from the largest shard to the smallest (if there are new shards, to those only), the
        one that evens them out best each time, until the largest is at most `slack` over the
        mean or no move helps.
        """
        shards = shards or self.shards
        owner = list(self.owner)
        kept = SlotMap(tuple(s if s < shards else shards for s in owner), shards + 1).sizes(slot_bytes)[:shards]
        smallest = [(size, shard) for shard, size in enumerate(kept)]
        heapq.heapify(smallest)
        for slot in sorted((i for i, s in enumerate(owner) if s >= shards), key=lambda i: (-slot_bytes[i], i)):
            size, owner[slot] = heapq.heappop(smallest)
            heapq.heappush(smallest, (size + slot_bytes[slot], owner[slot]))
        size = SlotMap(tuple(owner), shards).sizes(slot_bytes)
        takers = range(self.shards, shards) or range(shards)
        members = [[] for _ in range(shards)]
        for slot, shard in enumerate(owner):
            members[shard].append(slot)
        while max(size) > (1 + slack) * sum(size) / shards:
            large, small = size.index(max(size)), min(takers, key=size.__getitem__)
            gap = size[large] - size[small]
            fit = [slot for slot in members[large] if 0 < slot_bytes[slot] < gap]
            if not fit:
                break
            slot = min(fit, key=lambda i: (abs(gap - 2 * slot_bytes[i]), i))
            members[large].remove(slot)
            members[small].append(slot)
            owner[slot] = small
            size[large] -= slot_bytes[slot]
            size[small] += slot_bytes[slot]
        return SlotMap(tuple(owner), shards, self.version + 1)


def first_map(slot_bytes: Sequence[int], shards: int) -> SlotMap:
    """Version 1: all slots dealt out anew."""
    return SlotMap((shards,) * len(slot_bytes), shards).edited(slot_bytes)


def slot_of(slots: int = SLOTS) -> Column:
    """Slot of a document by its id; documents without an id are spread by their text."""
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return F.pmod(key, F.lit(slots)).cast("int")


def size_in_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text and its end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_bytes(docs: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes of all documents per slot."""
    found = dict(docs.groupBy(slot_of(slots).alias("slot")).agg(F.sum(size_in_bytes())).collect())
    return [found.get(slot, 0) for slot in range(slots)]


def save_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Add a version of the map to those stored under `path`."""
    rows = [(slot_map.version, slot_map.shards, slot, shard) for slot, shard in enumerate(slot_map.owner)]
    spark.createDataFrame(rows, MAP).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """A stored version of the map, by default the newest."""
    stored = spark.read.schema(MAP).parquet(path)
    version = version or stored.agg(F.max("version")).first()[0]
    rows = stored.filter(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(tuple(r.shard for r in rows), rows[0].shards, version)


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str, total_bytes: int, file_bytes: int = 128 << 20) -> None:
    """Write every row of docs(doc_id, text, ...) into its shard's folder `shard=N` under `path`.

    Files hold about `file_bytes` of text; total_bytes is what all documents have. A file is
    written by one task and has part, slot and document (the row as it was), sorted by slot.
    """
    files = max(1, -(-total_bytes // (slot_map.shards * file_bytes)))
    placed = docs.select(slot_of(len(slot_map.owner)).alias("slot"), F.struct("*").alias("document"))
    placed = placed.withColumn("shard", slot_map.shard(F.col("slot")))
    part = F.col("shard") * files + F.pmod(F.xxhash64("document.doc_id", "document.text"), F.lit(files)).cast("int")
    (placed.withColumn("part", part).repartitionById(slot_map.shards * files, F.col("part"))
     .sortWithinPartitions("shard", "slot", "document.doc_id").write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, document: StructType) -> DataFrame:
    """shard, slot, document and position (from 0 in each shard, without gaps) of written shards.

    document: the schema of the table that was written."""
    schema = StructType([StructField("slot", IntegerType()), StructField("document", document),
                         StructField("part", IntegerType()), StructField("shard", IntegerType())])
    written = spark.read.schema(schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # One small row per file of file_bytes, so even the parts of 100 TB fit into every task.
    return (written.select("shard", "slot", "document", "part", "_metadata.row_index").join(F.broadcast(parts), "part")
            .select("shard", "slot", "document", (F.col("start") + F.col("row_index")).alias("position")))


def shard_documents(docs: DataFrame, path: str, shards: int = 16, slots: int = SLOTS,
                    file_bytes: int = 128 << 20) -> DataFrame:
    """Deal docs(doc_id, text, ...) into shards of nearly equal size and read them back.

    Writes `path`/map and `path`/documents. A NULL text counts as one byte, its end mark;
    documents without an id are placed by their text; equal ids share a slot; extra columns
    are kept whatever their names; an empty table gives empty shards. One document is never
    cut, so a shard is at least as large as the largest document.
    """
    spark, sizes = docs.sparkSession, slot_bytes(docs, slots)
    save_map(spark, first_map(sizes, shards), os.path.join(path, "map"))
    write_shards(docs, load_map(spark, os.path.join(path, "map")), os.path.join(path, "documents"), sum(sizes), file_bytes)
    return read_shards(spark, os.path.join(path, "documents"), docs.schema)
