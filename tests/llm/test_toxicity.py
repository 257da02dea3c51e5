"""Toxicity: held-out accuracy, and pairs of terms that a linear model cannot tell apart."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from shoplens.llm import toxicity


def _pairs(n: int, seed: int):
    """Made-up texts: an insult is toxic with a group and harmless with a thing, and so is praise reversed."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        mean, group = rng.random() < 0.5, rng.random() < 0.5
        filler = rng.choices([f"w{k}" for k in range(60)], k=12)
        text = [rng.choice(("stupid", "rotten")) if mean else "lovely", rng.choice(("people", "folk")) if group else "printer"]
        rows.append((i, " ".join(rng.sample(filler + text, 14)), int(mean == group)))
    return rows


def test_learns_pairs_of_terms(spark, docs):
    rows = _pairs(3000, 1)
    table = docs([r[:2] for r in rows])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 2000], "doc_id long, toxic int")
    accuracy = []
    for factors in (8, 0):
        model = toxicity.learn(table, labels, factors=factors)
        scores = {r.doc_id: r.s for r in table.select("doc_id", toxicity.score(table, model).alias("s")).collect()}
        accuracy.append(np.mean([(scores[i] >= 0.5) == label for i, _, label in rows if i >= 2000]))
    assert accuracy[0] > 0.97 > 0.6 > accuracy[1]


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = toxicity.run_toxicity(spark, folder).collect()
    tested = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    caught = [p for p, label in tested if label == 1]
    flagged = [label for p, label in tested if p == 1]
    assert np.mean(caught) > 0.75 and np.mean(flagged) > 0.95


@pytest.mark.parametrize("labelled", [[], [(1, 0), (2, 0)], [(1, 1), (1, 0), (None, 1), (2, None), (3, 0)]])
def test_odd_tables(spark, docs, labelled):
    labels = spark.createDataFrame(labelled, "doc_id long, toxic int")
    table = docs([(1, "bad " * 50_000), (1, "bad"), (2, None), (3, ""), (None, "x")])
    model = toxicity.learn(table, labels, least_documents=1)
    scores = [r[0] for r in table.select(toxicity.score(table, model)).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert any(label for _, label in labelled) or max(scores) < 1e-12
    assert docs([]).select(toxicity.score(table, model)).count() == 0
