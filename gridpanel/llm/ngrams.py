"""Language-model scores of documents from a sharded n-gram trie.

The model is a bigram model with a Dirichlet prior on the unigram distribution:

    P(w | v) = (c(v, w) + m * P(w)) / (c(v) + m)

Its logarithm is a part that depends on the pair and is found where w is, and a part that
depends on the context's count only and is found where v itself is a word. So all of a
text's score, and its unigram score, can be read from tables that are split by word, and
each word occurrence travels once: to the shard of its word, which counts the learning
texts, builds its part of the trie and scores all texts with it. Repeats of a pair within a
text travel as one row with their number.

No shard has to hold a common word or pair whole. Words that make up more than a thousandth
of the corpus, or than a shard should hold, are spread over all shards by their context, and
pairs as common as that by run of texts. They are few, and their counts are sent to every task.

The trie is stored in Elias-Fano form: words, pointers to their contexts, and contexts are
non-decreasing sequences whose low bits are stored as bytes and whose high bits in unary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.groups import whole_groups
from gridpanel.llm.staging import staged, text_slices
from gridpanel.llm.words import NON_BLANK, WordBatch, chunks, find, mix

END = np.uint64(0x5851F42D4C957F2D)
HOT_SHARE = 1000
SHARD_TOKENS = 2_000_000


class EliasFano:
    """A non-decreasing sequence of integers below `limit` in compact form.

    view may be any buffer, such as a memory map of a file; the parts stay views of it.
    """

    def __init__(self, view):
        n, self.low_bytes, high_bytes = np.frombuffer(view, np.int64, 3).tolist()
        self.n, self.size = n, 24 + n * self.low_bytes + high_bytes
        self.low = np.frombuffer(view, np.uint8, n * self.low_bytes, 24).reshape(self.low_bytes, n)
        high = np.frombuffer(view, np.uint8, high_bytes, 24 + n * self.low_bytes)
        self.high = np.flatnonzero(np.unpackbits(high, bitorder="little")) - np.arange(n)

    @staticmethod
    def pack(values: np.ndarray, limit: int) -> bytes:
        values = values.astype(np.uint64)
        low_bytes = min(7, -(-max(0, (limit // max(1, len(values))).bit_length() - 1) // 8))
        high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
        unary = np.zeros(len(values) + int(high.max(initial=0)) + 1, bool)
        unary[high + np.arange(len(values))] = True
        bits = np.packbits(unary, bitorder="little")
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low_bytes].T
        return np.array([len(values), low_bytes, len(bits)]).tobytes() + low.tobytes() + bits.tobytes()

    def get(self, at: np.ndarray) -> np.ndarray:
        value = self.high[at].astype(np.uint64)
        for part in self.low[::-1]:
            value = (value << np.uint64(8)) | part[at]
        return value

    def successor(self, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """First position in [begin, end) whose value is at least the wanted one, else end."""
        low, high = begin.copy(), end.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) // 2
            less = self.get(mid) < wanted[open_]
            low[open_[less]] = mid[less] + 1
            high[open_[~less]] = mid[~less]
        return low


class Trie:
    """Words, their contexts and, for each pair, a quantised logarithm.

    The levels follow each other in one buffer; `Trie(np.memmap(path))` reads a file.
    """

    STEP = 0.001

    def __init__(self, view):
        view = memoryview(view)
        self.words = EliasFano(view)
        self.pointers = EliasFano(view[self.words.size:])
        at = self.words.size + self.pointers.size
        self.contexts = EliasFano(view[at:])
        at += self.contexts.size
        self.least = np.frombuffer(view[at:at + 8], np.float64)[0]
        self.values = np.frombuffer(view[at + 8:at + 8 + 2 * self.contexts.n], np.uint16)

    @classmethod
    def pack(cls, words: np.ndarray, pointers: np.ndarray, contexts: np.ndarray, values: np.ndarray) -> bytes:
        """words: sorted distinct hashes; contexts: 32-bit numbers, sorted within the range
        pointers[i] to pointers[i + 1] of each word."""
        owner = np.repeat(np.arange(len(words), dtype=np.uint64), np.diff(pointers))
        least = float(values.min(initial=0))
        steps = np.clip(np.rint((values - least) / cls.STEP), 0, 65535).astype(np.uint16)
        return b"".join([EliasFano.pack(words, 1 << 64), EliasFano.pack(pointers, len(contexts) + 1),
                         EliasFano.pack((owner << np.uint64(32)) | contexts, max(1, len(words)) << 32),
                         np.float64(least).tobytes(), steps.tobytes()])

    def lookup(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Stored logarithm of each pair, NaN where the trie lacks it."""
        n = len(words)
        out = np.full(n, np.nan)
        if not self.words.n:
            return out
        row = self.words.successor(np.zeros(n, np.int64), np.full(n, self.words.n), words)
        known = np.flatnonzero(row < self.words.n)
        known = known[self.words.get(row[known]) == words[known]]
        row = row[known]
        begin, end = (self.pointers.get(row + i).astype(np.int64) for i in (0, 1))
        wanted = (row.astype(np.uint64) << np.uint64(32)) | contexts[known]
        at = self.contexts.successor(begin, end, wanted)
        hit = np.flatnonzero(at < end)
        hit = hit[self.contexts.get(at[hit]) == wanted[hit]]
        out[known[hit]] = self.least + self.STEP * self.values[at[hit]]
        return out


@dataclass(frozen=True)
class Corpus:
    """Counts over the learning texts: tokens, distinct tokens, and the words and pairs that
    are common in all texts (sorted hashes) with their learning counts."""

    tokens: int
    distinct: int
    everywhere: int
    hot: np.ndarray
    hot_counts: np.ndarray
    hot_pairs: np.ndarray
    hot_pair_counts: np.ndarray

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


def _tokens(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, context, text) of every token; each text ends in END, which is also the
    context of its first word."""
    words = WordBatch(run, NON_BLANK)
    ends = words.first[1:] + np.arange(len(run))
    h = np.zeros(len(words.doc) + len(run), np.uint64)
    h[ends] = END
    doc = np.repeat(np.arange(len(run)), words.counts + 1)
    inside = np.ones(len(h), bool)
    inside[ends] = False
    h[inside] = words.hashes()
    return h, np.append(END, h[:-1]), doc


def _pair(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Hash of each word with its context."""
    return mix(word ^ mix(context))


def _totals(docs: DataFrame, keys: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """How often each key occurs in all texts (n) and in the learning texts (c).

    keys gets the words and contexts of a run of texts and returns hashes and the tokens
    that they belong to.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
        for batch in text_slices(batches):
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            for first, run in chunks(batch["text"].to_pylist(), 4_000_000):
                word, context, doc = _tokens(run)
                key, at = keys(word, context)
                new, code = np.unique(key, return_inverse=True)
                seen = [np.bincount(code, minlength=len(new)),
                        np.bincount(code[learn[first + doc[at]]], minlength=len(new))]
                known, code = np.unique(np.append(known, new), return_inverse=True)
                sums = np.stack([np.bincount(code, weights=np.append(s, n), minlength=len(known)).astype(np.int64)
                                 for s, n in zip(sums, seen)])
        yield pa.record_batch([pa.array(known.view(np.int64)), *map(pa.array, sums)], names=["key", "n", "c"])

    return docs.mapInArrow(count, "key long, n long, c long").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"))


def _common(totals: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and learning counts of the keys that occur more than `most` times."""
    rows = totals.filter(F.col("n") > most).collect()
    keys = np.array([r.key for r in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array([r.c for r in rows], np.int64)[order]


def _count(docs: DataFrame) -> Corpus:
    counts = staged(_totals(docs, lambda word, context: (word, np.arange(len(word)))))
    total, learnt, distinct = counts.agg(F.sum("n"), F.sum("c"), F.count_if(F.col("c") > 0)).first()
    most = min((total or 0) // HOT_SHARE, SHARD_TOKENS)
    hot, hot_counts = _common(counts, most)

    def common_pairs(word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Both words of a common pair are common themselves.
        common = find(hot, word) < len(hot)
        at = np.flatnonzero(common & np.append(common[-1:], common[:-1]))
        return _pair(word[at], context[at]), at

    return Corpus(learnt or 0, distinct or 0, total or 0, hot, hot_counts,
                  *_common(_totals(docs, common_pairs), most))


def _with_common(counts: np.ndarray, keys: np.ndarray, common: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """A shard's own counts, replaced by the totals where a key is common."""
    at = find(common, keys)
    return np.where(at < len(common), np.append(totals, 0)[at], counts)


def _planes(values: np.ndarray) -> bytes:
    """Bytes of unsigned 32-bit integers, all first bytes first, which compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _spread(docs: DataFrame, corpus: Corpus, shards: int) -> DataFrame:
    """Token occurrences by shard, as one packed row per shard and run of texts.

    Equal pairs of a text are one entry with the number of times it occurs. An owner is twice
    the text's number in its run, plus one for a learning text. Only the first row of a run
    carries its document ids and token counts.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches):
            ids, learn = batch["doc_id"], batch["learn"].to_numpy(zero_copy_only=False)
            for first, run in chunks(batch["text"].to_pylist(), 4_000_000):
                word, context, doc = _tokens(run)
                rows, number = [], number + 1
                about = ids.slice(first, len(run)).to_pylist(), np.bincount(doc).tolist()
                key = mix(word)
                hot = np.flatnonzero(find(corpus.hot, word) < len(corpus.hot))
                pair = _pair(word[hot], context[hot])
                common = find(corpus.hot_pairs, pair) < len(corpus.hot_pairs)
                key[hot] = np.where(common, mix(pair ^ mix(np.array([number], np.uint64))), pair)
                shard = (key % np.uint64(shards)).astype(np.int64)
                # Brings equal pairs of a text together; which ones are equal, the full hashes say.
                place = (doc.astype(np.uint64) << np.uint64(32)) | (context >> np.uint64(32))
                order = np.lexsort((place, word, shard))
                word, place, context, shard = word[order], place[order], context[order], shard[order]
                new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (place[1:] != place[:-1])
                                               | (context[1:] != context[:-1])))
                times = np.diff(np.append(new, len(word)))
                word, context, shard, doc = word[new], context[new], shard[new], doc[order[new]]
                owner = 2 * doc + learn[first + doc]
                starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
                for a, b in zip(starts, np.append(starts[1:], len(shard))):
                    start = np.flatnonzero(np.append(True, word[a + 1:b] != word[a:b - 1]))
                    rows.append((int(shard[a]), number, *(about if a == 0 else (None, None)),
                                 word[a:b][start].tobytes(), _planes(np.diff(np.append(start, b - a))),
                                 context[a:b].tobytes(), _planes(owner[a:b]), _planes(times[a:b])))
                kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 5]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["shard", "run", "docs", "lengths", "words", "repeats", "contexts", "owners",
                                             "times"])

    return docs.mapInArrow(spread, "shard int, run long, docs array<bigint>, lengths array<bigint>, words binary, "
                                   "repeats binary, contexts binary, owners binary, times binary")


def _score_shard(table: pa.Table, corpus: Corpus, prior: float) -> pa.RecordBatch:
    """Sums per text over the tokens of one shard, packed in one row per run of texts."""
    rows = table.select(["words", "repeats", "contexts", "owners", "times"]).to_pydict()
    word = np.concatenate([np.repeat(np.frombuffer(w, np.uint64), _unplanes(n))
                           for w, n in zip(rows["words"], rows["repeats"])])
    context = np.frombuffer(b"".join(rows["contexts"]), np.uint64)
    owners = [_unplanes(o) for o in rows["owners"]]
    texts, codes = zip(*(np.unique(o >> 1, return_inverse=True) for o in owners))
    sizes = [len(t) for t in texts]
    doc = np.concatenate([code + at for code, at in zip(codes, np.cumsum([0, *sizes]))])
    times = np.concatenate([_unplanes(n) for n in rows["times"]])
    learn = times * (np.concatenate(owners) & 1)
    order = np.lexsort((context, word))
    word, context, doc, times, learn = word[order], context[order], doc[order], times[order], learn[order]

    new_word = np.append(True, word[1:] != word[:-1])
    new_pair = new_word | np.append(True, context[1:] != context[:-1])
    of_word, of_pair = np.cumsum(new_word) - 1, np.cumsum(new_pair) - 1
    words = word[new_word]
    counts = _with_common(np.bincount(of_word, weights=learn), words, corpus.hot, corpus.hot_counts)
    share = corpus.unigram(counts)

    owner = of_word[new_pair]
    pairs = _with_common(np.bincount(of_pair, weights=learn), _pair(words[owner], context[new_pair]),
                         corpus.hot_pairs, corpus.hot_pair_counts)
    kept = pairs > 0
    has = np.bincount(owner[kept], minlength=len(words)) > 0
    pointers = np.append(0, np.cumsum(np.bincount(owner[kept], minlength=len(words))[has]))
    # The trie keeps small numbers for the shard's contexts, in the order of their hashes.
    number = np.unique(context[new_pair], return_inverse=True)[1].astype(np.uint64)
    trie = Trie(Trie.pack(words[has], pointers, number[kept],
                          np.log10(pairs[kept] + prior * share[owner[kept]])))
    found = trie.lookup(words[owner], number)
    above = np.where(np.isnan(found), np.log10(prior * share[owner]), found)
    score = above[of_pair] - np.log10(counts + prior)[of_word]

    sums = [np.bincount(doc, weights=times * w, minlength=sum(sizes)) for w in
            (counts[of_word] > 0, np.log10(counts + 0.5)[of_word], score)]
    ends = np.cumsum(sizes)
    packed = [b"".join(x[e - n:e].astype(kind).tobytes() for x, kind in zip(sums, _SUMS))
              for n, e in zip(sizes, ends)]
    gaps = [_planes(np.diff(t, prepend=0)) for t in texts]
    return pa.record_batch([*(table[c].combine_chunks() for c in ("run", "docs", "lengths")),
                            pa.array(gaps, pa.binary()), pa.array(packed, pa.binary())],
                           names=["run", "docs", "lengths", "gaps", "sums"])


# Known tokens, unigram score and model score, whose stored logarithms have three decimals.
_SUMS = ("<u4", "<f8", "<f4")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the packed sums of each run of texts over all shards."""
    for table in whole_groups(batches, "run"):
        rows, first, ids, lengths = table.to_pydict(), {}, [], []
        for run, docs, n in zip(rows["run"], rows["docs"], rows["lengths"]):
            if docs is not None:
                first[run] = len(ids)
                ids += docs
                lengths += n
        texts, sums = [], [[] for _ in _SUMS]
        for run, gaps, data in zip(rows["run"], rows["gaps"], rows["sums"]):
            texts.append(np.cumsum(_unplanes(gaps), dtype=np.int64) + first[run])
            at = 0
            for out, kind in zip(sums, _SUMS):
                out.append(np.frombuffer(data, kind, len(texts[-1]), at))
                at += len(texts[-1]) * np.dtype(kind).itemsize
        # NULL ids are added up apart from all others.
        ids = pa.array(ids, pa.int64()).dictionary_encode("encode")
        code = ids.indices.to_numpy()
        own = code[np.concatenate(texts)]
        added = [np.bincount(code, weights=lengths, minlength=len(ids.dictionary)),
                 *(np.bincount(own, weights=np.concatenate(x), minlength=len(ids.dictionary)) for x in sums)]
        yield pa.record_batch([ids.dictionary, *(pa.array(x.astype(np.int64)) for x in added[:2]),
                               *map(pa.array, added[2:])], names=["doc_id", "n_tokens", "n_known", "base", "score"])


def language_model_scores(docs: DataFrame, learn: Column, prior: float = 100.0) -> DataFrame:
    """Score every text of docs(doc_id, text) with a model of the rows where `learn` holds.

    A-Z is lower-cased; tokens are runs of non-blank characters and one end per text.
    Returns doc_id, n_tokens, n_known (tokens that the learning texts have), train_tokens,
    base_score (sum of log10 of add-half unigram probabilities) and score (log10
    probability of the text under the model). NULL text counts as empty, a NULL `learn` as
    false, rows with the same doc_id (or none) are scored together; other columns are
    ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    corpus = _count(rows)
    shards = max(1, -(-corpus.everywhere // SHARD_TOKENS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            starts = np.flatnonzero(np.diff(table["shard"].to_numpy(), prepend=-1))
            for a, b in zip(starts, np.append(starts[1:], len(table))):
                yield _score_shard(table.slice(a, b - a), corpus, prior)

    parts = (_spread(rows, corpus, shards).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard")
             .mapInArrow(score, "run long, docs array<bigint>, lengths array<bigint>, gaps binary, sums binary")
             .repartition("run").sortWithinPartitions("run")
             .mapInArrow(_add_up, "doc_id long, n_tokens long, n_known long, base double, score double"))
    unit = float(np.log10(corpus.tokens + 0.5 * (corpus.distinct + 1)))
    return parts.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.sum("base") - F.sum("n_tokens") * unit).alias("base_score"), F.sum("score").alias("score"))
