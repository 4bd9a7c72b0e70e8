"""Words of many texts at once, as numpy arrays over one flat UTF-8 buffer.

The operators that look at words (overlap with benchmarks, near copies, toxicity,
language-model scores) need positions and hashes of every word of a batch of texts.
`WordBatch` finds them with a few array passes, without a Python object per word.
A word is a maximal run of bytes of a 256-entry class table, so any character class that
treats all non-ASCII characters alike is exact on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Digits, letters and every non-ASCII character; all other ASCII separates words.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

# Everything but blank and the control characters from tab to carriage return.
NON_BLANK = np.ones(256, bool)
NON_BLANK[[32, 9, 10, 11, 12, 13]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (xor-shift and multiply, a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) in runs of about `limit` bytes.

    NULL counts as empty; a text longer than the limit forms a run of its own.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if run and size + len(data) > limit:
            yield start, run
            start, size, run = i, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield start, run


class WordBatch:
    """Word positions of a list of encoded texts, A-Z lower-cased.

    data: the texts, one separator byte between them; starts, ends: byte range of each
    word in data; first: index of each text's first word (len(texts) + 1 entries);
    doc: index of the text of each word.
    """

    def __init__(self, encoded: list[bytes], word_bytes: np.ndarray):
        self.data = _LOWER[np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)]
        inside = word_bytes[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        offsets = np.zeros(len(encoded) + 1, np.int64)
        np.cumsum([len(x) + 1 for x in encoded], out=offsets[1:])
        self.first = np.searchsorted(self.starts, offsets + 1)
        self.doc = np.repeat(np.arange(len(encoded)), np.diff(self.first))

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first `prefix` bytes; equal bytes have equal
        hashes in every batch."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        n = 1 << max(20, int(len(self.data)).bit_length())
        sums = np.zeros(len(self.data) + 1, np.uint64)
        sums[1:] = self.data
        sums[1:] += np.uint64(1)
        sums[1:] *= _powers(_BASE, n)[:len(self.data)]
        np.cumsum(sums[1:], out=sums[1:])
        return mix((sums[ends] - sums[self.starts]) * _powers(_INVERSE, n)[self.starts])

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text index of every run of `size` words.

        A text with fewer words, but at least one, has one shingle of all its words.
        """
        counts = self.counts
        spans = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        doc = np.repeat(np.arange(len(counts)), spans)
        at = np.arange(len(doc)) - np.repeat(np.cumsum(spans) - spans, spans) + self.first[doc]
        out = np.zeros(len(at), np.uint64)
        last = self.first[doc + 1]
        padded = np.append(hashes, np.zeros(size, np.uint64))
        for j in range(size):
            out = out * np.uint64(_BASE) + np.where(at + j < last, padded[at + j], np.uint64(0))
        return mix(out), doc


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted hash in the sorted distinct keys, len(keys) where it is missing.

    A table of hash prefixes rules out almost every hash before the search, so this is fast
    for few keys and many hashes.
    """
    table = np.zeros(1 << 20, bool)
    table[(keys >> np.uint64(44)).astype(np.int64)] = True
    out = np.full(len(wanted), len(keys), np.int64)
    maybe = np.flatnonzero(table[(wanted >> np.uint64(44)).astype(np.int64)])
    at = np.searchsorted(keys, wanted[maybe])
    same = np.append(keys, np.uint64(0))[at] == wanted[maybe]
    same &= at < len(keys)
    out[maybe[same]] = at[same]
    return out
