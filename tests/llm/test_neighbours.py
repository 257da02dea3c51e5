"""Nearest neighbours against brute force: exact distances, and a recall of at least 0.9."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from shoplens.llm import neighbours


def _brute(rows, k=10):
    clean = {i: np.array(v, dtype=float) for i, v in rows if v and None not in v and np.all(np.isfinite(v)) and any(v)}
    out = {}
    for q in (i for i in clean if i % 100 == 0):
        far = sorted((float(np.sqrt(((v - clean[q]) ** 2).sum())), i) for i, v in clean.items() if i != q)
        out[q] = far[:k]
    return out


@pytest.mark.parametrize("table", ["odd", "sf0.01", "sf0.1"])
def test_recall(spark, data_root, table):
    folder = os.path.join(data_root, table)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.vec_id is not None]
    exact, got = _brute(rows), {}
    for r in neighbours.run_nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(got) == set(exact) and all(len(g) == 10 and g == sorted(g) for g in got.values())
    hits = [len({i for _, i in got[q]} & {i for _, i in exact[q]}) / 10 for q in exact]
    assert np.mean(hits) >= 0.9


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(60)]
    near_first = (60, [x + 0.01 for x in rows[0][1]])
    table = spark.createDataFrame(rows * 2 + [rows[0]] * 20 + [near_first] * 40, "vec_id long, embedding array<double>")
    exact = _brute([*rows, near_first])[0]
    got = neighbours.nearest(table, table.where("vec_id = 0").limit(1), probes=1).orderBy("rank").collect()
    assert len(got) == 10 and got[0].vec_id == 60
    compared = neighbours._compare(10)(
        pd.DataFrame({"query_id": [0], "vector": [rows[0][1]], "cell": [1]}), table.toPandas().assign(cell=1)
    )
    assert list(compared["vec_id"]) == [i for _, i in exact]


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 9.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0])]
    rows += [(7, [None, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (1, [1.0, 0.0]), (100, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cell string")
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 100), (0, 3, 2), (100, 1, 0), (100, 2, 1), (100, 3, 2)]
    assert got[2].score == np.sqrt(82.0)
    assert neighbours.nearest(table.limit(0), table).count() == 0
