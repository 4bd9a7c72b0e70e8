"""Document quality by a small convolutional network over bytes, in numpy.

Filters of `WIDTH` bytes slide over the whole text. The text is covered by overlapping
chunks; each filter's largest response in a chunk is kept, and the mean and the maximum of
these over all chunks are combined into one probability. As the input is one of 256 bytes,
a filter is a table per position, and a convolution is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.staging import text_slices
from gridpanel.llm.words import chunks

WIDTH, FILTERS, HALF = 6, 16, 256


class ByteConvolution:
    """tables: (WIDTH, 256, FILTERS) filter weights; bias; head: weights of the pooled
    means and maxima and, last, the constant."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tables = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.head = np.append(rng.normal(0, 0.1, 2 * FILTERS), 0).astype(np.float32)

    def _pool(self, texts: Sequence[bytes]):
        """Pooled features and, for learning, where each half chunk's maxima lie."""
        gap = bytes(WIDTH - 1)
        data = np.frombuffer(gap + b"".join(t + gap for t in texts) + gap, np.uint8)
        n = len(data) - WIDTH + 1
        out = np.repeat(self.bias[None], n, 0)
        for j in range(WIDTH):
            out += self.tables[j].take(data[j:j + n], axis=0)
        sizes = np.array([len(t) + WIDTH - 1 for t in texts])
        halves = -(-sizes // HALF)
        doc = np.repeat(np.arange(len(texts)), halves)
        first = np.cumsum(halves) - halves
        starts = (np.cumsum(sizes) - sizes)[doc] + HALF * (np.arange(len(doc)) - first[doc])
        top = np.maximum(np.maximum.reduceat(out[:sizes.sum()], starts, axis=0), 0)
        # A chunk is two neighbouring halves, so chunks overlap by one half.
        after = np.minimum(np.arange(len(doc)) + 1, (first + halves - 1)[doc])
        chunk = np.maximum(top, top[after])
        mean = np.add.reduceat(chunk, first, axis=0) / halves[:, None]
        features = np.hstack([mean, np.maximum.reduceat(chunk, first, axis=0), np.ones((len(texts), 1))])
        return features.astype(np.float32), (data, out, starts, doc, first, halves, after, top, chunk)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self._pool(texts)[0] @ self.head, -30, 30)))

    def _gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> list[np.ndarray]:
        features, (data, out, starts, doc, first, halves, after, top, chunk) = self._pool(texts)
        error = (1 / (1 + np.exp(-np.clip(features @ self.head, -30, 30))) - labels) / len(texts)
        head = features.T @ error + 1e-4 * self.head
        to_chunk = (error / halves)[doc][:, None] * self.head[:FILTERS]
        is_max = chunk == features[doc, FILTERS:-1]
        to_chunk = to_chunk + is_max * error[doc][:, None] * self.head[FILTERS:-1]
        own = top >= top[after]
        to_half = np.where(own, to_chunk, 0)
        np.add.at(to_half, after, np.where(own, 0, to_chunk))
        tables, bias = np.zeros_like(self.tables), np.zeros_like(self.bias)
        ends = np.append(starts[1:], starts[-1] + HALF)
        half, used = np.nonzero((to_half != 0) & (top > 0))
        rows, first_used = np.unique(half, return_index=True)
        at = np.empty(len(half), np.int64)
        for h, i, k in zip(rows, first_used, np.append(first_used[1:], len(half))):
            at[i:k] = starts[h] + out[starts[h]:ends[h]][:, used[i:k]].argmax(0)
        np.add.at(bias, used, to_half[half, used])
        for j in range(WIDTH):
            np.add.at(tables[j], (data[at + j], used), to_half[half, used])
        return [tables, bias, head]

    def fit(self, texts: Sequence[bytes], labels: Sequence[int], epochs: int = 8, batch: int = 32,
            rate: float = 0.01, seed: int = 0) -> ByteConvolution:
        """Learn by Adam on mini-batches; the same input gives the same model."""
        rng, labels = np.random.default_rng(seed), np.asarray(labels, np.float32)
        weights = [self.tables, self.bias, self.head]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                some, step = order[at:at + batch], step + 1
                for w, m, v, g in zip(weights, mean, square, self._gradients([texts[i] for i in some], labels[some])):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def quality_scores(docs: DataFrame, model: ByteConvolution) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text of docs(doc_id, text).

    NULL and empty texts get the score of an empty text. Repeated rows and NULL ids are
    scored like all others; other columns are ignored. One pass, no shuffle.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [model.scores(run) for _, run in chunks(batch["text"].to_pylist(), 1 << 18)]
            yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate(found).astype(np.float64))],
                                  names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
