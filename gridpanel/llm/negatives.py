"""Hard negatives for contrastive training, found through an inverted multi-index.

Each half of the vector space has a codebook, and a pair of codewords, one of each half, names
a cell. For a query, a cell's best possible score is the sum of two half scores: those of its
codewords plus what the members' distances from them (the radii) can add. A heap walks the
sorted half bounds and visits cells from the best bound downwards, and the search ends when no
cell left could change the answer. So results are exact whatever the codebooks are; good ones
only end the search earlier.

Rows are dealt evenly over blocks, each indexed by one task. Queries stream past every block,
and only the few best rows of each block go on to be merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.llm.staging import staged

RUN_ROWS = 1024
FOUND = "query_id long, wanted_id long, found_id long, score long"
_FARTHEST = (1 << 62)


def integer_vectors(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Components times `scale`, rounded down; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions)
    out = np.zeros((len(lengths), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = values
    return out


def fit_codebook(vectors: np.ndarray, codewords: int, rounds: int = 8) -> np.ndarray:
    """Centres of k-means, started from evenly spaced rows."""
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]))
    book = vectors[np.linspace(0, len(vectors) - 1, min(codewords, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(vectors, book)
        sums, counts = np.zeros_like(book), np.bincount(nearest, minlength=len(book))
        np.add.at(sums, nearest, vectors)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def _nearest(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book ** 2).sum(1) - 2 * vectors @ book.T, axis=1)


class MultiIndex:
    """Rows sorted by cell, with exact search by inner product."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, books: list[np.ndarray]):
        self.books, self.cut = books, books[0].shape[1]
        halves = [vectors[:, :self.cut], vectors[:, self.cut:]]
        codes = [_nearest(half, book) for half, book in zip(halves, books)]
        self.radii = []
        for half, book, code in zip(halves, books, codes):
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.radii.append(radius * (1 + 1e-9) + 1e-6)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(best possible score, first row, end row) of each cell with rows, best first."""
        bounds, orders = [], []
        for part, book, radius in zip((query[:self.cut], query[self.cut:]), self.books, self.radii):
            bound = book @ part + np.linalg.norm(part) * radius
            orders.append(np.argsort(-bound).tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        (one, two), (first, second) = bounds, orders
        heap = [(-one[0] - two[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
            cell = first[i] * len(two) + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]

    def search(self, query: np.ndarray, query_id: int, label: int, same_label: bool,
               windows: list[tuple[int, int]], most: int) -> list[list[tuple[int, int]]]:
        """For each window (lowest, highest score), its first `most` rows as (-score, id).

        Rows come by falling score, then rising id. Only rows of the query's label count, or
        only those of other labels; the query's own id never does.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        run, waiting = [], 0
        lowest = min(low for low, _ in windows)
        for bound, start, end in self.cells(query):
            if waiting >= RUN_ROWS:
                self._score(run, query, query_id, label, same_label, windows, lowest, most, found)
                run, waiting = [], 0
                if all(bound < (-rows[-1][0] if len(rows) == most else low)
                       for rows, (low, _) in zip(found, windows)):
                    return found
            run.append((start, end))
            waiting += end - start
        if run:
            self._score(run, query, query_id, label, same_label, windows, lowest, most, found)
        return found

    def _score(self, run, query, query_id, label, same_label, windows, lowest, most, found) -> None:
        rows = np.concatenate([np.arange(a, b) for a, b in run])
        scores = (self.vectors[rows] @ query).astype(np.int64)
        fit = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != query_id) & (scores >= lowest)
        scores, ids = -scores[fit], self.ids[rows[fit]]
        order = np.lexsort((ids, scores))
        scores, ids = scores[order], ids[order]
        for at, (low, high) in enumerate(windows):
            first, last = np.searchsorted(scores, -high), np.searchsorted(scores, -low, side="right")
            last = min(first + most, last)
            if first < last:
                new = zip(scores[first:last].tolist(), ids[first:last].tolist())
                found[at] = sorted([*found[at], *new])[:most]


def search_blocks(rows: DataFrame, queries: DataFrame, blocks: int, books: list[np.ndarray],
                  same_label: bool, most: int, scale: int) -> DataFrame:
    """The best rows of every query's windows: query_id, wanted_id, found_id, score, rank.

    rows(vec_id, label, embedding, block) are indexed block by block. Each query has windows
    wanted(id, low, high); wanted_id names the window a row was found for.
    """
    dimensions = books[0].shape[1] + books[1].shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = [], None
        for batch in batches:
            n = len(batch) - batch["is_query"].to_pylist().count(True)
            if n:
                part = batch.slice(0, n)
                held.append((integer_vectors(part["embedding"], dimensions, scale),
                             part["vec_id"].to_numpy(), part["label"].to_numpy()))
            if n == len(batch):
                continue
            if index is None:
                index = held and MultiIndex(*map(np.concatenate, zip(*held)), books)
                held = []
            out = []
            asked = batch.slice(n)
            vectors = integer_vectors(asked["embedding"], dimensions, scale)
            for query, query_id, label, wanted in zip(vectors, *(asked[c].to_pylist() for c in ("vec_id", "label", "wanted"))):
                windows = [(w["low"], w["high"]) for w in wanted]
                answers = index.search(query, query_id, label, same_label, windows, most) if index else []
                out += [(query_id, w["id"], found, -score) for w, rows in zip(wanted, answers) for score, found in rows]
            columns = list(zip(*out)) or [[]] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  names=["query_id", "wanted_id", "found_id", "score"])

    window = "array<struct<id: long, low: long, high: long>>"
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"),
                           "vec_id", "label", "embedding", F.col("wanted").cast(window).alias("wanted"))
    indexed = rows.select("block", F.lit(False).alias("is_query"), "vec_id", "label", "embedding",
                          F.lit(None).cast(window).alias("wanted"))
    best = (indexed.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("is_query")
            .mapInArrow(search, FOUND))
    order = Window.partitionBy("query_id", "wanted_id").orderBy(F.desc("score"), "found_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100, scale: int = 256, codewords: int = 16,
                   sample_rows: int = 16384, block_rows: int = 1 << 17) -> DataFrame:
    """Rows of other labels that score nearly as well with an anchor as its positives do.

    vectors has vec_id, embedding (array of float) and label. Scores are inner products of the
    components times `scale`, rounded down, so they are exact integers. An anchor's positives
    are its best `positives` rows of the same label; the negatives of a positive are the best
    `negatives` rows of other labels with low_percent to high_percent of its score. Equal
    scores are ordered by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; a positive without negatives gives no row. Rows with a NULL id, label,
    vector or component, or an infinite or NaN one, take no part. Repeated rows are rows of
    their own, but a repeated anchor is searched once. Vectors of different lengths are
    filled up with zeros. An empty table gives no rows; other columns are ignored.

    The codebooks are fitted on at most `sample_rows` vectors, which affects speed only. A
    task holds at most about `block_rows` vectors. Needs a checkpoint folder.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                            & F.col("embedding").isNotNull() & finite)
    n, dimensions = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = max(spark.sparkContext.defaultParallelism, -(-n // block_rows))
    rows = staged(usable.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("is_anchor"),
        F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int").alias("block")))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(sample_rows).collect()
    known = integer_vectors(pa.array([r.embedding for r in sample], pa.list_(pa.float64())), dimensions or 0, scale)
    books = [fit_codebook(half, codewords) for half in np.split(known, [known.shape[1] // 2], axis=1)]

    anchors = rows.filter("is_anchor").dropDuplicates(["vec_id"])
    everything = F.array(F.struct(F.lit(0).alias("id"), F.lit(-_FARTHEST).alias("low"), F.lit(_FARTHEST).alias("high")))
    best = staged(search_blocks(rows, anchors.withColumn("wanted", everything), blocks, books, True, positives, scale))
    share = lambda percent: F.col("score").cast("decimal(38,0)") * percent / 100
    wanted = best.groupBy(F.col("query_id").alias("vec_id")).agg(F.collect_set(F.struct(
        F.col("found_id").alias("id"), F.ceil(share(low_percent)).cast("long").alias("low"),
        F.floor(share(high_percent)).cast("long").alias("high"))).alias("wanted"))
    found = search_blocks(rows, anchors.join(wanted, "vec_id"), blocks, books, False, negatives, scale)
    scores = best.select("query_id", F.col("found_id").alias("wanted_id"), F.col("score").alias("positive_score")).distinct()
    return found.join(scores, ["query_id", "wanted_id"]).select(
        F.col("query_id").alias("anchor_id"), F.col("wanted_id").alias("positive_id"), "rank",
        F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
