"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from shoplens.llm import near_duplicates


def _sets(rows, words):
    out = []
    for _, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(tokens[i : i + words]) for i in range(max(len(tokens) - words + 1, 1))} if tokens else set()
        out.append(runs)
    return out


def _components(rows, words, percent):
    """Smallest linked id of every row, by comparing all that share a shingle."""
    sets, parent, holders = _sets(rows, words), list(range(len(rows))), defaultdict(list)

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        shared = defaultdict(int)
        for run in own:
            for j in holders[run]:
                shared[j] += 1
            holders[run].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    least = defaultdict(lambda: float("inf"))
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least[root(i)], doc_id if doc_id is not None else float("inf"))
    return [(doc_id, len(sets[i]), None if least[root(i)] == float("inf") else least[root(i)]) for i, (doc_id, _) in enumerate(rows)]


def _order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_tables(spark, data_root, table):
    folder = os.path.join(data_root, table)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = near_duplicates.run_near_duplicates(spark, folder).collect()
    assert _order((r.doc_id, r.n_shingles, r.component_id) for r in rows) == _order(_components(docs, 3, 85))
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


@pytest.mark.parametrize("chunk", [1000, 9])
def test_a_drifting_family_is_one_group(spark, docs, monkeypatch, chunk):
    """Each text differs a little from the one before, so no single text is near all others."""
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    rng = random.Random(5)
    words, rows = [f"w{i}" for i in range(200)], []
    for i in rng.sample(range(150), 150):
        words[rng.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(f"y{rng.randrange(40)}" for _ in range(60))) for i in range(50)]
    rows += [(2000, None), (2001, ""), (None, "Just Two"), (2002, "just two"), (2002, "just two"), (2003, "w " * 40_000)]
    got = near_duplicates.group_near_duplicates(docs(rows)).collect()
    assert _order((r.doc_id, r.n_shingles, r.component_id) for r in got) == _order(_components(rows, 5, 80))
    table = docs(rows)
    kept = near_duplicates.drop_near_duplicates(table)
    expected = {c for i, _, c in _components(rows, 5, 80)}
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == sorted(expected)


def test_comparisons_grow_with_a_family_and_not_its_square(spark, docs, monkeypatch):
    """900 different near copies in 90 chunks: all pairs of chunks would take 90 copies of each."""
    monkeypatch.setattr(near_duplicates, "CHUNK", 10)
    compared, compare = [], near_duplicates._compared

    def counted(placed, *rest):
        compared.append(placed.agg({"*": "count"}).first()[0])
        return compare(placed, *rest)

    monkeypatch.setattr(near_duplicates, "_compared", counted)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[: i % 300], f"x{i}", *words[i % 300 + 1 :]])) for i in range(900)]
    got = near_duplicates.group_near_duplicates(docs(rows)).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(compared[-2:]) <= 3 * len(rows)  # the full sets


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_sketches_rarely_part_linked_pairs(similarity):
    """The limit lies about five deviations or more above the mean, with the spread of samples and of bits."""
    bits, samples = near_duplicates.SKETCH_BITS, near_duplicates.SAMPLES
    rng = np.random.default_rng(1)
    differing = rng.binomial(samples, 1 - similarity, 20_000)
    odd = [(np.bincount(rng.integers(0, bits, 2 * n), minlength=bits) & 1).sum() for n in differing]
    limit = near_duplicates.most_bits(similarity)
    assert np.mean(odd) + 4.8 * np.std(odd) < limit < np.mean(odd) + 7 * np.std(odd)


def test_empty_table(spark, docs):
    assert near_duplicates.group_near_duplicates(docs([])).count() == 0
