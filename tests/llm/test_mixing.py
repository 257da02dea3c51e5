"""Source mixing: targets against a plain loop, and rounding that keeps every source on target."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import mixing


def _targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        total = sum(weight[s] for s in order if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / total for s in order}
        over = {s for s in order if s not in capped and target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def _check(rows, table):
    sizes: dict = {}
    for doc in table:
        sizes[doc.source] = sizes.get(doc.source, 0) + len(re.findall(mixing.WORD, doc.text or ""))
    targets = _targets(sizes)
    assert len(rows) == len(table)
    assert sum(r.size for r in rows) == sum(sizes.values())
    assert sorted({round(r.target, 4) for r in rows}) == sorted({round(t, 4) for t in targets.values()})
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    by_target: dict = {}
    for r in rows:
        by_target.setdefault((r.source_size, round(r.target, 4)), []).append(r)
    for key, own in by_target.items():
        target, sources = key[1], sum((sizes[s], round(t, 4)) == key for s, t in targets.items())
        assert abs(sum(r.taken for r in own) - sources * target) <= sources * max(r.size for r in own)


@pytest.mark.parametrize("table", ["odd", "sf0.001", "sf0.01"])
def test_tables(spark, data_root, table):
    folder = os.path.join(data_root, table)
    rows = mixing.run_source_mix(spark, folder).collect()
    _check(rows, spark.read.parquet(f"{folder}/documents.parquet").select("source", "text").collect())
    again = mixing.run_source_mix(spark, folder).repartition(3).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_tree_keeps_sources_on_target(spark):
    """A hot source over many leaves: the words taken miss the target by one small document."""
    sized = spark.range(120_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        (F.xxhash64("id") % 400 + 500).alias("size"),
    )
    chosen = mixing.copies(sized, mixing.source_targets(sized))
    sums = chosen.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")
    )
    for row in sums.collect():
        assert abs(row.taken - row.target) < 900 and row.most <= 2, row


def test_nodes_of_a_source_are_dealt_to_many_tasks(spark):
    level = spark.range(10).selectExpr("string(id % 2) AS name", "id AS leaf", "id AS doc_id", "1D AS weight", "0.5D AS chance", "0.5D AS draw", "true AS open")
    settled = mixing._settled(level.repartition("name"))
    assert "hashpartitioning(name" in (plan := settled._jdf.queryExecution().executedPlan().toString())
    assert any("leaf" in line for line in plan.splitlines() if "Exchange hashpartitioning(name" in line)


def test_mixed_corpus_repeats_whole_rows(spark, docs):
    table = docs([(i, "w " * (i % 7), None if i % 2 else "b") for i in range(60)] + [(None, None, "b"), (3, "w " * 3, None)])
    table = table.withColumn("copies", F.lit("own column"))
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    counts = mixed.groupBy("doc_id", "text").count().collect()
    words = sum(len((r.text or "").split()) * r["count"] for r in counts)
    total = sum(len((r.text or "").split()) for r in table.collect())
    assert abs(words - 1.5 * total) < 14
    assert mixing.mix(docs([])).count() == 0
    assert mixing.mix(docs([(1, None), (2, "")])).count() == 0
