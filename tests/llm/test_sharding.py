"""Sharding: balance, gapless slots, texts kept together, and little movement when a shard is added."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pytest

from shoplens.llm import sharding


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_tables(spark, data_root, table):
    folder = os.path.join(data_root, table)
    rows = sharding.run_balanced_shards(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    expected = sorted((str(d.doc_id), len((d.text or "").encode()) + 8, zlib.crc32((d.text or "").encode())) for d in docs)
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == expected
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(24)) and all(len(h) == 1 for h in homes.values())
    even, largest = sum(sizes.values()) / 24, max(r.size for r in rows)
    assert max(sizes.values()) <= even * 1.001 + 2 * largest
    again = sharding.run_balanced_shards(spark, folder).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_a_large_group_of_copies_is_divided(spark, docs):
    rows = [(i, "copy of one text " * 3 if i % 3 == 0 else f"text {i} " * 6) for i in range(6000)]
    dealt = sharding.shard(docs(rows), shards=8).groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in dealt]
    assert len(sizes) == 8 and max(sizes) < 1.1 * sum(sizes) / 8 and min(sizes) > 0.85 * sum(sizes) / 8


def test_loads_are_bounded_and_complete():
    places = sharding.ring(6, 32)
    loads = [((7 * i) % 50) ** 2 for i in range(len(places))]
    capacity = sum(loads) / 6 * 1.001
    taken = defaultdict(float)
    for load, parts in zip(loads, sharding.stretches([s for _, s in places], loads, capacity), strict=True):
        assert not load or abs(parts[-1][0] - load) < 1e-3
        start = 0.0
        for end, shard in parts:
            taken[shard] += end - start
            start = end
    assert max(taken.values()) <= capacity + 1e-3


def test_adding_a_shard_moves_little(spark, docs):
    table = docs([(i, f"text {i} " * 6) for i in range(5000)])
    homes = [{r.doc_id: r.shard for r in sharding.shard(table, shards=n, margin=0.1).collect()} for n in (10, 11)]
    moved = sum(homes[0][i] != homes[1][i] for i in homes[0])
    assert moved < 0.35 * len(homes[0])  # dealing by a remainder would move 10 of 11


def test_empty_and_odd_rows(spark, docs):
    assert sharding.shard(docs([])).count() == 0
    rows = sharding.shard(docs([(None, None), (None, None), (1, ""), (1, "x")])).collect()
    assert sorted(r.size for r in rows) == [8, 8, 8, 9]
