"""Finding benchmark text in documents: a prefix-filtered join on word shingles.

Every benchmark item is cut into windows of `window` words. A document contains a window
only if it contains all shingles of the window, so one necessary shingle is enough to find
all candidates, and the rarest over the whole corpus gives the fewest. Its place in the
window fixes where the window must begin, which the text's length can rule out; what is
left is compared word for word. A window shorter than a shingle is looked up among all runs
of as many words.

The benchmark side is read in blocks of at most `block_bytes` of text, so what goes to each
task is bounded; the documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.staging import text_slices
from gridpanel.llm.words import ALPHANUMERIC, WordBatch, chunks, find

SHINGLE = 3


class WindowIndex:
    """The distinct windows of a block of items and their shingles.

    windows: the words of each window joined by blanks; items: ids with that window;
    sizes: words per window; short: the sizes below SHINGLE that occur; keys: hash of every
    shingle, or of the whole window if that is short; of, offset: its window and the word
    where it begins.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        found: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = word_list(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                found[b" ".join(words[i:i + window])].add(item)
        self.windows = sorted(found)
        self.items = [sorted(found[w]) for w in self.windows]
        self.sizes = np.array([w.count(b" ") + 1 for w in self.windows], np.int64)
        batch = WordBatch(self.windows, ALPHANUMERIC)
        hashes = batch.hashes()
        self.keys, self.of = batch.shingles(hashes, SHINGLE)
        self.short = np.unique(self.sizes[self.sizes < SHINGLE]).tolist()
        for size in self.short:
            whole, of = batch.shingles(hashes, size)
            self.keys[self.sizes[self.of] == size] = whole[self.sizes[of] == size]
        starts = np.searchsorted(self.of, np.arange(len(self.windows)))
        self.offset = np.arange(len(self.of)) - starts[self.of]

    def choose(self, frequency: dict[int, int]) -> None:
        """Keep each window's rarest shingle, sorted by hash, as the side to join with."""
        rarity = np.array([frequency.get(k, 0) for k in self.keys.tolist()], np.int64)
        order = np.lexsort((self.keys, rarity, self.of))
        rarest = order[np.searchsorted(self.of[order], np.arange(len(self.windows)))]
        rarest = rarest[np.argsort(self.keys[rarest], kind="stable")]
        self.keys, self.of, self.offset = self.keys[rarest], self.of[rarest], self.offset[rarest]


def word_list(text: str | None) -> list[bytes]:
    """Lower-cased words of one text."""
    batch = WordBatch([(text or "").encode("utf-8", "surrogatepass")], ALPHANUMERIC)
    data = batch.data.tobytes()
    return [data[a:b] for a, b in zip(batch.starts.tolist(), batch.ends.tolist())]


def _shingle_counts(docs: DataFrame, keys: np.ndarray) -> dict[int, int]:
    """How often each of the shingles (sorted distinct hashes) occurs in all documents.

    Short windows are not counted: they have one key only, so there is none to choose.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(keys) + 1, np.int64)
        for batch in text_slices(batches):
            for _, run in chunks(batch["text"].to_pylist()):
                words = WordBatch(run, ALPHANUMERIC)
                found, _ = words.shingles(words.hashes(), SHINGLE)
                at = find(keys, found)
                totals += np.bincount(at, minlength=len(keys) + 1)
        seen = np.flatnonzero(totals[:-1])
        yield pa.record_batch([pa.array(keys[seen].view(np.int64)), pa.array(totals[seen])], names=["key", "n"])

    rows = (docs.select("text").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).collect())
    return {r.key % (1 << 64): r.n for r in rows}


def _verified(index: WindowIndex, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence of a window in a batch of texts."""
    hashes = words.hashes()
    keys, begin = np.unique(index.keys, return_index=True)
    end = np.append(begin[1:], len(index.keys))
    starts, windows = [], []
    for size in (SHINGLE, *index.short):
        found, doc = words.shingles(hashes, size)
        first = np.searchsorted(doc, np.arange(len(words.counts)))
        at = find(keys, found)
        hit = np.flatnonzero(at < len(keys))
        n = (end - begin)[at[hit]]
        entry = np.repeat(begin[at[hit]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        shingle, window = np.repeat(hit, n), index.of[entry]
        text = doc[shingle]
        start = words.first[text] + shingle - first[text] - index.offset[entry]
        fits = (start >= words.first[text]) & (start + index.sizes[window] <= words.first[text + 1])
        starts.append(start[fits])
        windows.append(window[fits])
    start, window = np.concatenate(starts), np.concatenate(windows)
    data, a, b = words.data.tobytes(), words.starts.tolist(), words.ends.tolist()
    same = np.fromiter((
        data[a[s]:b[s + n - 1]] == w or b" ".join(data[a[i]:b[i]] for i in range(s, s + n)) == w
        for s, n, w in zip(start.tolist(), index.sizes[window].tolist(),
                           map(index.windows.__getitem__, window.tolist()))), bool, len(start))
    return start[same], window[same]


def _with_hits(overlap: DataFrame, index: WindowIndex) -> DataFrame:
    """Add the hits of one block of items to those found so far."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            texts = pa.record_batch([whole["document"].field("text").cast(pa.string())], names=["text"])
            at = 0
            for part in text_slices(iter([texts])):
                for _, run in chunks(part["text"].to_pylist()):
                    yield _match(index, run, whole.slice(at, len(run)))
                    at += len(run)

    return overlap.mapInArrow(match, overlap.schema)


def _match(index: WindowIndex, run: list[bytes], batch: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch(run, ALPHANUMERIC)
    start, window = _verified(index, words)
    ranges, items = batch["hits"].to_pylist(), [set(x) for x in batch["items"].to_pylist()]
    touched = set()
    for d, s, w in zip(words.doc[start].tolist(), start.tolist(), window.tolist()):
        s -= int(words.first[d])
        ranges[d].append({"begin": s, "end": s + int(index.sizes[w])})
        items[d].update(index.items[w])
        touched.add(d)
    for d in touched:
        ranges[d] = _merged(ranges[d])
    return pa.record_batch(
        [batch["document"], pa.array(words.counts), pa.array(ranges, batch["hits"].type),
         pa.array([sorted(x) for x in items], batch["items"].type)], schema=batch.schema)


def _merged(ranges: list[dict]) -> list[dict]:
    out: list[dict] = []
    for r in sorted(ranges, key=lambda r: r["begin"]):
        if out and r["begin"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], r["end"])
        else:
            out.append(dict(r))
    return out


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                      block_bytes: int = 16 << 20) -> DataFrame:
    """Words of each document (column text) that benchmark(item_id, text) also has.

    One row per row of docs: document (the row as a struct), n_words, hits (ranges of words
    inside occurrences of a window, merged) and items (ids whose windows occur, sorted as
    strings). Items shorter than a window are one window; texts without words match
    nothing, nor do items with a NULL id. Repeated items count once. The documents are
    read once for each block to count shingles and once to match.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text") + F.length("item_id") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    overlap = docs.select(F.struct("*").alias("document"), F.lit(0).cast("long").alias("n_words"),
                          F.array().cast("array<struct<begin:long,end:long>>").alias("hits"),
                          F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = WindowIndex([(r.item_id, r.text) for r in rows], window)
        index.choose(_shingle_counts(docs, np.unique(index.keys)))
        overlap = _with_hits(overlap, index)
    return overlap


def contamination(overlap: DataFrame, share: float = 0.05) -> DataFrame:
    """Judge the documents of `benchmark_overlap`: contaminated if at least `share` of the
    words, and one at least, lie inside benchmark windows."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return overlap.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share) >= F.col("n_words")))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that are not contaminated, with all their columns."""
    return (contamination(benchmark_overlap(docs, benchmark)).filter(~F.col("contaminated"))
            .select("document.*"))
