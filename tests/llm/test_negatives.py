"""Hard negatives against a search of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpanel.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, low=80, high=100):
    out = set()
    score = lambda a, b: int(sum(np.floor(256 * np.float64(np.float32(x))) * np.floor(256 * np.float64(np.float32(y)))
                                 for x, y in zip(a, b)))
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-score(vector, v), i, other == label) for i, v, other in rows if i != anchor)
        for positive, i, _ in [r for r in scored if r[2]][:5]:
            fit = [(n, j) for n, j, same in scored if not same and low * -positive <= 100 * -n <= high * -positive]
            out |= {(anchor, i, r + 1, j, -positive, -n) for r, (n, j) in enumerate(fit[:5])}
    return out


@pytest.mark.parametrize("clustered", [False, True])
def test_equal_to_a_search_of_all_rows(spark, monkeypatch, clustered):
    monkeypatch.setattr(negatives, "RUN_ROWS", 8)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6))
    if clustered:
        vectors = vectors[:12].repeat(25, axis=0) * 3 + vectors * 0.05
    vectors[50:60] = vectors[40]
    rows = [(i, [float(np.float32(x)) for x in v], int(label)) for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 3, 300)))]
    # Made up for the test: rows that must take no part.
    odd = [(1000, None, 1), (1010, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (1020, [float("nan")] * 6, 1),
           (1030, [float("inf")] * 6, 1), (1040, [9.0] * 6, None), (None, [9.0] * 6, 1)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, codewords=6)
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_clusters_end_the_search_early():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(size=(20, 8)).repeat(200, axis=0) * 500 + rng.normal(size=(4000, 8)))
    books = [negatives.fit_codebook(half, 20) for half in np.split(vectors, 2, axis=1)]
    index = negatives.MultiIndex(vectors, np.arange(4000), np.zeros(4000), books)
    scored = []
    index._score, whole = lambda run, *rest: (scored.extend(run), whole(run, *rest)), index._score
    best = index.search(vectors[0], 0, 0, True, [(-1 << 62, 1 << 62)], 5)[0]
    assert [-s for s, _ in best] == sorted((vectors[1:] @ vectors[0]).tolist())[:-6:-1]
    assert sum(b - a for a, b in scored) < 2500


def test_repeated_anchors_and_empty_table(spark):
    rows = [(0, [1.0, 0.5], 0, None)] * 2 + [(1, [1.0, 0.5], 0, None), (2, [0.9], 1, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") == 0, low_percent=0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 81920, 58880)]
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
