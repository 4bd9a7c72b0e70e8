"""Near-duplicate documents by weighted MinHash over five-word shingles.

A document is the multiset of its shingles; the similarity of two documents is the weighted
Jaccard index. Signatures come from darts: every unit of weight of a shingle is a strip on
which hashing alone decides where darts land and when, so documents that share the strip
share its darts. Each of the signature's coordinates keeps the earliest dart that falls to
it, and two signatures agree in a coordinate with the probability of their similarity. Work
is proportional to the shingles plus the darts, not to their product with the coordinates.

Signatures are cut in bands and documents that share a band become candidates. Which
candidates are linked is then decided on the full shingle multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.groups import connected_components, whole_groups
from gridpanel.llm.staging import staged, text_slices
from gridpanel.llm.words import ALPHANUMERIC, WordBatch, chunks, mix

COORDINATES, ROWS = 120, 4
BLOCK = 1000
_GOLD = np.uint64(0x9E3779B97F4A7C15)
# Ends of the time slices in which darts are thrown; each slice is as long as all before it.
_SLICES = [0.0, *(0.25 * 2.0 ** i for i in range(14))]


def _poisson_table(mean: float) -> np.ndarray:
    """Chances of at most 0, 1, 2, ... darts, to turn a uniform hash into a dart count."""
    k = np.arange(1, int(mean + 12 * mean ** 0.5 + 20))
    return np.cumsum(np.exp(np.concatenate([[0], np.cumsum(np.log(mean / k))]) - mean))


_COUNTS = [_poisson_table(b - a) for a, b in zip(_SLICES, _SLICES[1:])]


def _unit(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


def dart_signatures(keys: np.ndarray, weights: np.ndarray, doc: np.ndarray, n: int,
                    coordinates: int = COORDINATES) -> np.ndarray:
    """Weighted MinHash signatures, shape (n, coordinates), of n sparse weighted sets.

    keys, weights, doc: hash, weight and set of each element, every key at most once per
    set, sets in order. Darts are thrown slice by slice until each coordinate of a set has
    one; within a set, later darts never replace earlier ones. Empty sets get zeros.
    """
    units = np.ceil(weights).astype(np.int64)
    cell = np.repeat(np.arange(len(keys)), units)
    level = np.arange(len(cell)) - np.repeat(np.cumsum(units) - units, units)
    strip, room, owner = mix(keys[cell] + level.astype(np.uint64) * _GOLD), weights[cell] - level, doc[cell]
    best = np.zeros((n, coordinates), np.uint64)
    for i, table in enumerate(_COUNTS):
        if not len(strip):
            break
        seed = mix(strip ^ np.uint64((i + 1) * int(_GOLD) % (1 << 64)))
        darts = np.searchsorted(table, _unit(seed), side="right")
        at = np.repeat(np.arange(len(strip)), darts)
        number = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        h = mix(seed[at] + (number + 1).astype(np.uint64) * _GOLD)
        inside = _unit(mix(h ^ _GOLD)) < room[at]
        h, to = h[inside], owner[at[inside]]
        # The high half of h is the time within the slice, the low half names the dart.
        slot = to * coordinates + (mix(h) % np.uint64(coordinates)).astype(np.int64)
        new = best.reshape(-1)[slot] == 0
        slot, h = slot[new], h[new]
        first = np.full(best.size, np.iinfo(np.uint64).max)
        np.minimum.at(first, slot, h)
        best.reshape(-1)[slot] = first[slot]
        open_ = (best == 0).any(1)[owner]
        strip, room, owner = strip[open_], room[open_], owner[open_]
    return best


def _shingle_sets(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, count, text) of the distinct shingles of each text, sorted by text and hash."""
    words = WordBatch(run, ALPHANUMERIC)
    keys, doc = words.shingles(words.hashes(), 5)
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])])[:len(keys)])
    return keys[first], np.diff(np.append(first, len(keys))), doc[first]


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, same (a digest that equal shingle multisets share, NULL without words),
    signature (one byte a coordinate) and bands (hashes of its parts)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for first, run in chunks(batch["text"].to_pylist()):
                keys, counts, doc = _shingle_sets(run)
                found = dart_signatures(keys, counts.astype(np.float64), doc, len(run))
                bands = np.zeros((len(run), COORDINATES // ROWS), np.uint64)
                for r in range(ROWS):
                    bands = mix(bands * _GOLD + found[:, r::ROWS])
                bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
                sums = np.zeros((2, len(run)), np.uint64)
                for row, seed in zip(sums, (1, 2)):
                    np.add.at(row, doc, mix(keys ^ np.uint64(seed)) * counts.astype(np.uint64))
                same = [b"".join(x.tobytes() for x in pair) if some else None
                        for pair, some in zip(sums.T, np.bincount(doc, minlength=len(run)))]
                yield pa.record_batch(
                    [batch["doc_id"].slice(first, len(run)), pa.array(same, pa.binary()),
                     pa.array([row.tobytes() for row in (mix(found) & np.uint64(255)).astype(np.uint8)], pa.binary()),
                     pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                    names=["doc_id", "same", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, same binary, signature binary, bands array<bigint>")


class _Forest:
    """Union-find over row numbers; the smallest row is the root."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: int, others: np.ndarray) -> np.ndarray:
        """Link a with each of others; returns those that a tree was joined through."""
        roots, first = np.unique(self.root[others], return_index=True)
        new = roots != self.root[a]
        if new.any():
            joined = np.append(roots[new], self.root[a])
            self.root[np.isin(self.root, joined)] = joined.min()
        return others[first[new]]


def _blocks(rows: DataFrame, group: str) -> DataFrame:
    """Split groups of more than BLOCK rows: every two of their blocks meet in one task.

    Adds pair (hash of group and blocks), left and right (whether a row is in the first or
    the second block); groups of one row are dropped.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).filter("_n > 1")
    n = F.ceil(F.col("_n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("doc_id"), n).cast("int")
    return (rows.join(sizes, group).withColumn("_mine", mine)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), n - 1)))
            .withColumn("pair", F.xxhash64(group, F.least("_mine", "_other"), F.greatest("_mine", "_other")))
            .drop("_n", "_mine", "_other"))


def _likely_links(rows: DataFrame, least: float) -> DataFrame:
    """Links that join, within each band bucket, documents whose signatures agree in at
    least a share `least` of the coordinates; enough links to keep them connected."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            ids = table["doc_id"].to_numpy()
            signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
            pairs = table["pair"].to_numpy()
            starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            a, b = [], []
            two = np.diff(np.append(starts, len(ids))) == 2
            i = starts[two]
            i = i[(signs[i] == signs[i + 1]).mean(1) >= least]
            a, b = [ids[i]], [ids[i + 1]]
            for s, e in zip(starts[~two], np.append(starts[1:], len(ids))[~two]):
                forest, part = _Forest(e - s), signs[s:e]
                for k in range(e - s - 1):
                    rest = k + 1 + np.flatnonzero(forest.root[k + 1:] != forest.root[k])
                    near = rest[(part[rest] == part[k]).mean(1) >= least]
                    near = forest.join(k, near)
                    a.append(np.full(len(near), ids[s + k]))
                    b.append(ids[s + near])
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return (rows.select("pair", "doc_id", "signature").repartition("pair")
            .sortWithinPartitions("pair").mapInArrow(link, "a long, b long").distinct())


def _true_links(rows: DataFrame, similarity: float) -> DataFrame:
    """Links of documents in the same group whose shingle multisets have at least the given
    similarity; enough links to keep them connected."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            ids, texts, pairs = table["doc_id"].to_numpy(), table["text"].to_pylist(), table["pair"].to_numpy()
            starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            out: list[tuple[int, int]] = []
            for s, e in zip(starts.tolist(), np.append(starts[1:], len(ids)).tolist()):
                keys, counts, doc = _shingle_sets([t.encode("utf-8", "surrogatepass") for t in texts[s:e]])
                out += [(int(ids[s + x]), int(ids[s + y])) for x, y in _similar(keys, counts, doc, e - s, similarity)]
            a, b = zip(*out) if out else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (rows.select("pair", "doc_id", "text").repartition("pair")
            .sortWithinPartitions("pair").mapInArrow(link, "a long, b long"))


def _similar(keys: np.ndarray, counts: np.ndarray, doc: np.ndarray, n: int,
             similarity: float) -> Iterator[tuple[int, int]]:
    """Links (row, row) that connect all pairs of multisets with at least the similarity.

    A row is compared with all later rows that are not yet connected to it, through the
    lists of rows that have its shingles.
    """
    bounds = np.searchsorted(doc, np.arange(n + 1))
    weight = np.bincount(doc, weights=counts, minlength=n)
    order = np.argsort(keys, kind="stable")
    code = np.empty(len(keys), np.int64)
    code[order] = np.cumsum(np.append(False, keys[order][1:] != keys[order][:-1]))[:len(keys)]
    begin = np.searchsorted(code[order], np.arange(code.max(initial=-1) + 2))
    forest = _Forest(n)
    for k in range(n - 1):
        if (forest.root[k + 1:] == forest.root[k]).all():
            continue
        mine = slice(bounds[k], bounds[k + 1])
        lists = [order[begin[c]:begin[c + 1]] for c in code[mine].tolist()]
        if not lists:
            continue
        at = np.concatenate(lists)
        common = np.bincount(doc[at], weights=np.minimum(counts[at], np.repeat(counts[mine], [len(x) for x in lists])),
                             minlength=n)
        near = np.flatnonzero(common >= similarity * (weight + weight[k] - common) - 1e-9)
        near = near[near > k]
        for other in forest.join(k, near).tolist():
            yield k, other


def near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Classes of the rows of docs(doc_id, text) that are linked by near copies.

    Two documents are linked if their multisets of five-word shingles are at least
    `similarity` alike; shorter texts are one shingle. Classes are the connected groups.
    Returns doc_id, class_id (the smallest doc_id of the class) and class_size for every
    row. Texts without words, NULL included, are like no other text; rows with a NULL
    doc_id have a NULL class. doc_id should be unique: rows that repeat one share a class.
    Other columns are ignored. Needs a checkpoint folder.

    The bands find a pair at the limit of 0.8 with a chance above 0.9999999, and the
    tolerance of 0.16 on signatures loses fewer than one in 10,000 such pairs before
    the exact test. Groups too large for one task are split in blocks that meet pairwise.
    """
    signed = staged(signatures(docs))
    ids = signed.filter("doc_id is not null and same is not null")
    same = ids.groupBy("same").agg(F.min("doc_id").alias("first"))
    firsts = ids.join(same, "same").filter("doc_id = first")
    buckets = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = buckets.join(shared, "band").join(firsts.select("doc_id", "signature").distinct(), "doc_id")
    likely = connected_components(_likely_links(_blocks(members, "band"), similarity - 0.16))
    candidates = (docs.select(F.col("doc_id").cast("long"), "text")
                  .join(likely.withColumnRenamed("node", "doc_id"), "doc_id"))
    links = connected_components(_true_links(_blocks(candidates, "component"), similarity))
    classes = (ids.select("doc_id", "same").join(same, "same")
               .join(links.withColumnRenamed("node", "first"), "first", "left")
               .select("doc_id", F.coalesce("component", "first").alias("class_id")))
    whole = signed.select("doc_id", "same").join(classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    sizes = whole.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return whole.join(sizes, "class_id", "left").select("doc_id", "class_id", "class_size")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each class, that with the smallest doc_id, with all its columns; rows
    with a NULL doc_id stay."""
    dropped = near_copies(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
