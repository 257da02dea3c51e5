"""Removal of repeated passages against a plain look-up of every string of 50 bytes."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from shoplens.llm import repeats


def _brute(rows, least=50):
    """(doc_id, n_bytes, spans, digest of the rest) of (doc_id, text) rows."""
    rows = [(i, (t or "").encode()) for i, t in rows]
    rank = lambda i: float("inf") if i is None else i
    earliest = {}
    for i, text in rows:
        for at in range(len(text) - least + 1):
            string = text[at : at + least]
            earliest[string] = min(earliest.get(string, rank(i)), rank(i))
    out = []
    for i, text in rows:
        gone = [False] * (len(text) + 1)
        for at in range(len(text) - least + 1):
            if earliest[text[at : at + least]] < rank(i):
                gone[at : at + least] = [True] * least
        spans = sum(gone[k] and not gone[k + 1] for k in range(len(text)))
        kept = bytes(c for c, g in zip(text, gone, strict=False) if not g)
        out.append((rank(i), len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def _got(rows):
    return sorted((float("inf") if r[0] is None else r[0], *r[1:]) for r in rows)


def _digest(found):
    return _got(
        (r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), hashlib.sha256(r.kept).hexdigest())
        for r in found.collect()
    )


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_equals_a_plain_lookup(spark, data_root, table, monkeypatch):
    monkeypatch.setattr(repeats, "RUN_BYTES", 100_000)
    folder = os.path.join(data_root, table)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert _got(map(tuple, repeats.run_repeats(spark, folder).collect())) == _brute(rows)


def _passages(seed):
    """Made-up texts that share passages of every length around the limit, with edits, and few different letters."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("ab", k=draw.randint(1, 9))) for _ in range(12)] + ["é", "\0", "你好", " " * 60]
    pool = [" ".join(draw.choices(words, k=draw.randint(5, 60))) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(draw.randint(0, 5)):
            passage = draw.choice(pool)
            a = draw.randint(0, len(passage))
            parts += [passage[a : a + draw.randint(20, 120)], draw.choice(["", "x", str(draw.random())])]
        texts.append("".join(parts))
    return [(draw.choice([None, *range(60)]) if draw.random() < 0.2 else i + 100, t) for i, t in enumerate(texts)] + [(7, None), (8, "")]


@pytest.mark.parametrize("seed", range(4))
def test_passages_around_the_limit(spark, docs, monkeypatch, seed):
    monkeypatch.setattr(repeats, "RUN_BYTES", 3000)
    monkeypatch.setattr(repeats, "SEGMENT", 64 + seed)
    rows = _passages(seed)
    assert _digest(repeats.remove_repeats(docs(rows).withColumnRenamed("lang", "run"))) == _brute(rows)


def test_empty_table(spark, docs):
    assert repeats.remove_repeats(docs([(1, "a")]).limit(0)).count() == 0


def test_loser_tree_merges_front_coded_runs():
    draw = random.Random(1)
    runs = [sorted(bytes(draw.choices(b"ab", k=draw.randint(1, 12))) for _ in range(draw.randint(1, 40))) for _ in range(11)]
    coded = []
    for run in runs:
        strings = np.array(run, dtype="S12")
        (row,) = repeats.front_code(strings, np.zeros(len(run), repeats.ORIGIN), np.array([], "S12"))
        coded.append(tuple(repeats.unpack(row[c], "u1").tobytes() for c in ("shared", "sizes", "rest")))
    merged = list(repeats.merge_runs(coded))
    assert [s for _, s, _ in merged] == sorted(s for run in runs for s in run)
    for (_, before, _), (shared, string, _) in zip(merged, merged[1:], strict=False):
        assert shared == len(os.path.commonprefix([before, string]))
