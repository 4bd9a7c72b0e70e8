"""Shards of nearly equal size, and maps that move few slots."""

from __future__ import annotations

import numpy as np

from gridpanel.llm import sharding
from gridpanel.llm.sharding import first_map


def test_documents_come_back_from_even_shards(spark, tmp_path):
    rows = [(i, "é" * (i % 90), "clash", i) for i in range(3000)] + [(None, None, "x", 1)] * 3 + [(7, "again", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int")
    found = sharding.shard_documents(docs, str(tmp_path / "out"), shards=5, slots=500, file_bytes=20_000).collect()
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r.document)) for r in found)
    sizes, places = [0] * 5, [[] for _ in range(5)]
    for r in found:
        sizes[r.shard] += len((r.document.text or "").encode()) + 1
        places[r.shard].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert max(sizes) <= 1.002 * sum(sizes) / 5
    slots = {}
    for r in found:
        assert slots.setdefault(r.document.doc_id, r.slot) == r.slot


def test_another_shard_takes_slots_only_into_itself():
    sizes = np.random.default_rng(2).integers(0, 1000, 4096).tolist()
    old = first_map(sizes, 16)
    new = old.edited(sizes, 17)
    moved = [s for s in range(4096) if old.owner[s] != new.owner[s]]
    assert {new.owner[s] for s in moved} == {16} and len(moved) < 4096 / 16
    assert max(new.sizes(sizes)) <= 1.01 * sum(sizes) / 17
    fewer = new.edited(sizes, 16)
    assert max(fewer.owner) == 15 and max(fewer.sizes(sizes)) <= 1.01 * sum(sizes) / 16
    assert sum(a != b for a, b in zip(new.owner, fewer.owner)) < 4096 / 12


def test_rebalancing_after_growth_moves_few_slots():
    sizes = np.random.default_rng(3).integers(500, 1000, 1024)
    old = first_map(sizes.tolist(), 8)
    grown = np.where(np.array(old.owner) == 3, sizes * 2, sizes).tolist()
    new = old.edited(grown)
    assert max(new.sizes(grown)) <= 1.01 * sum(grown) / 8
    assert sum(a != b for a, b in zip(old.owner, new.owner)) < 200 and new.version == 2


def test_one_document_larger_than_a_shard():
    assert sorted(first_map([900, 1, 2, 3], 3).sizes([900, 1, 2, 3])) == [3, 3, 900]
    assert first_map([0] * 10, 3).sizes([0] * 10) == [0, 0, 0]


def test_maps_are_kept_in_versions(spark, tmp_path):
    path, sizes = str(tmp_path / "map"), [5, 4, 3, 2, 1]
    first = first_map(sizes, 2)
    sharding.save_map(spark, first, path)
    sharding.save_map(spark, first.edited(sizes, 3), path)
    assert sharding.load_map(spark, path, 1) == first
    assert sharding.load_map(spark, path) == first.edited(sizes, 3)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_documents(docs, str(tmp_path / "out")).count() == 0
