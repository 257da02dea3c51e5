"""Fingerprints against exact set similarity, and edited texts against a plain loop."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from shoplens.llm import fingerprints


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_likeness_follows_the_overlap(spark):
    rng, rows = random.Random(3), []
    for i in range(300):
        a = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice((3, 8, 60, 400, 3000)))]
        b = list(a)
        for k in rng.sample(range(len(b)), int(len(b) * rng.choice((0, 0.02, 0.1, 0.5)))):
            b[k] = "edited"
        rows.append((i, " ".join(a), " ".join(b)))
    table = spark.createDataFrame(rows, "id long, a string, b string")
    table = fingerprints.add_fingerprint(fingerprints.add_fingerprint(table, "a", "fa"), "b", "fb")
    errors = []
    for r in table.select("a", "b", "fa", "fb", fingerprints.likeness("fa", "fb").alias("near")).collect():
        a, b = _shingles(r.a), _shingles(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
        assert len(r.fa) == 128 and (r.a != r.b or r.near == 1)
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.2


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_edited_texts(spark, data_root, table):
    folder = os.path.join(data_root, table)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    rows = fingerprints.run_fingerprints(spark, folder).collect()
    assert len(rows) == len(docs)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    ids = [d.doc_id for d in docs]
    order = sorted((d for d in docs), key=lambda d: (d.doc_id is None, -(d.doc_id or 0)))
    got = {r.doc_id: r for r in rows}
    for doc, after in zip(order, order[1:] + order[:1], strict=True):
        if ids.count(doc.doc_id) > 1 or ids.count(after.doc_id) > 1:
            continue  # rows that share an id have no order among them
        text, half = doc.text or "", len(doc.text or "") // 2
        edited = text[: len(text) - half] + (after.text or "")[:half]
        assert got[doc.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc.doc_id].n_chars == len(text)


def test_odd_rows(spark, docs):
    table = fingerprints.add_fingerprint(docs([(1, None), (2, ""), (3, " \n"), (4, "one two"), (4, "One  TWO"), (None, "x " * 50_000)]))
    prints = [r.fingerprint for r in table.collect()]
    assert prints[:3] == [""] * 3 and prints[3] == prints[4] and len(set(prints[5])) <= 16
    alone = fingerprints.with_next(docs([(7, "a")]), ["text"]).collect()
    assert [r.next_text for r in alone] == ["a"]
    nulls = fingerprints.with_next(docs([(None, "a"), (None, "b"), (1, "c")]), ["text"]).collect()
    assert sorted(r.next_text for r in nulls) == ["a", "b", "c"]
    assert fingerprints.with_next(docs([]), ["text"]).count() == 0
