"""Toxicity categories predicted one after another by a chain of linear classifiers.

Categories overlap, and an earlier verdict helps a later one, so the model of a category
also sees the log odds that the chain gave to all categories before it. While learning,
those come from models that did not see the document (out-of-fold predictions), so later
models learn how far earlier ones can be trusted.

Features are the words of a text and their first four and six bytes, which catch inflected
forms. Each model keeps the features that differ most between its classes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.staging import text_slices
from gridpanel.llm.words import ALPHANUMERIC, WordBatch, chunks, find, mix

FEATURES, FOLDS = 400, 3


def _features(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every feature occurrence in a run of texts."""
    words = WordBatch(run, ALPHANUMERIC)
    hashes = [mix(words.hashes(size) + np.uint64(size or 0)) for size in (None, 4, 6)]
    return np.concatenate(hashes), np.tile(words.doc, 3)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Link:
    """One category's model: weights of its features (sorted hashes), of the log odds of
    earlier categories, and a constant."""

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, hashes: np.ndarray, doc: np.ndarray, odds: np.ndarray, labels: np.ndarray) -> Link:
        """hashes, doc: distinct features of each document; odds: (documents, earlier)."""
        keys, code = np.unique(hashes, return_inverse=True)
        share = labels.mean() if len(labels) else 0.0
        n = np.bincount(code, minlength=len(keys))
        hits = np.bincount(code, weights=labels[doc], minlength=len(keys))
        apart = np.abs(hits - n * share) / np.sqrt(n * share * (1 - share) + 1e-9)
        apart[n < 5] = 0
        best = np.sort(np.argsort(-apart, kind="stable")[:FEATURES])
        best = best[apart[best] > 4]
        link = cls(keys[best], np.zeros(len(best) + odds.shape[1] + 1))
        x = np.hstack([link.presence(hashes, doc, len(labels)), odds, np.ones((len(labels), 1))])
        penalty = np.append(np.full(x.shape[1] - 1, 0.3), 1e-3)
        for _ in range(12):
            p = _sigmoid(x @ link.weights)
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
            link.weights += np.linalg.solve(curve, x.T @ (labels - p) - penalty * link.weights)
        return link

    def presence(self, hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
        at = find(self.keys, hashes)
        out = np.zeros((n, len(self.keys) + 1))
        out[doc, at] = 1
        return out[:, :-1]

    def log_odds(self, hashes: np.ndarray, doc: np.ndarray, odds: np.ndarray) -> np.ndarray:
        n = len(self.keys)
        at = find(self.keys, hashes)
        seen = np.unique(doc[at < n] * (n + 1) + at[at < n])
        own = np.bincount(seen // (n + 1), weights=self.weights[seen % (n + 1)], minlength=len(odds))
        return own + odds @ self.weights[n:-1] + self.weights[-1]


class ClassifierChain:
    """Models of the categories in chain order."""

    def __init__(self, categories: Sequence[str], links: list[Link]):
        self.categories, self.links = list(categories), links

    @classmethod
    def fit(cls, texts: Sequence[str], labels: np.ndarray, categories: Sequence[str]) -> ClassifierChain:
        """labels: (texts, categories) of 0 and 1. Without texts all scores are one half."""
        found, first = [np.zeros(0, np.uint64)], 0
        owners = [np.zeros(0, np.int32)]
        for first, run in chunks(texts):
            hashes, doc = _features(run)
            order = np.lexsort((hashes, doc))
            hashes, doc = hashes[order], doc[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[:len(doc)]
            found.append(hashes[new])
            owners.append((doc[new] + first).astype(np.int32))
        hashes, doc = np.concatenate(found), np.concatenate(owners)
        del found, owners
        # Features of fewer than five texts are never used; most are that rare.
        ordered = np.sort(hashes)
        common = np.unique(ordered[4:][ordered[4:] == ordered[:-4]])
        del ordered
        used = np.flatnonzero(find(common, hashes) < len(common))
        hashes, doc = hashes[used], doc[used]
        odds, links = np.zeros((len(texts), 0)), []
        fold = np.arange(len(texts)) % FOLDS
        for y in np.asarray(labels, float).reshape(len(texts), len(categories)).T:
            links.append(Link.fit(hashes, doc, odds, y))
            unseen = np.zeros(len(texts))
            for k in range(FOLDS if len(links) < len(categories) else 0):
                rows = np.flatnonzero(fold != k)
                number = np.full(len(texts), -1)
                number[rows] = np.arange(len(rows))
                own = number[doc] >= 0
                link = Link.fit(hashes[own], number[doc[own]], odds[rows], y[rows])
                unseen[fold == k] = link.log_odds(hashes, doc, odds)[fold == k]
            odds = np.hstack([odds, unseen[:, None]])
        return cls(categories, links)

    def scores(self, run: list[bytes]) -> np.ndarray:
        """Probability of each category for each text, shape (texts, categories)."""
        hashes, doc = _features(run)
        odds = np.zeros((len(run), 0))
        for link in self.links:
            odds = np.hstack([odds, link.log_odds(hashes, doc, odds)[:, None]])
        return _sigmoid(odds)


def with_toxicity(docs: DataFrame, model: ClassifierChain) -> DataFrame:
    """document (the row of docs as a struct) and scores (category to probability).

    Every row's whole text is scored, with NULL as empty. One pass, no shuffle.
    """
    kind = pa.map_(pa.string(), pa.float64())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            at = 0
            for part in text_slices(iter([pa.record_batch([whole["document"].field("text")], names=["text"])])):
                for _, run in chunks(part["text"].to_pylist()):
                    found = [list(zip(model.categories, row)) for row in model.scores(run).tolist()]
                    yield pa.record_batch([whole["document"].slice(at, len(run)), pa.array(found, kind)],
                                          names=["document", "scores"])
                    at += len(run)

    frame = docs.select(F.struct("*").alias("document"), F.create_map().cast("map<string,double>").alias("scores"))
    return frame.mapInArrow(score, frame.schema)


def is_toxic(model: ClassifierChain, limit: float = 0.5) -> Column:
    """Whether the last category of the chain has at least the probability `limit`."""
    return F.element_at("scores", model.categories[-1]) >= limit
