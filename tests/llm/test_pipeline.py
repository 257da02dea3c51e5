"""The corpus pipeline as a whole, on the generated tables and on odd ones."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_stages(spark, data_root, scratch, table):
    folder = os.path.join(data_root, table)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        counts.append(docs.count())
        assert docs.columns[: len(columns)] == columns and (name == "encoding" or len(docs.columns) == len(columns))
    start, clean, single, masked, mixed, coded = counts
    assert 0.8 * start < clean < start and 0.5 * clean < single < clean and masked == single and mixed == coded > 0
    assert docs.where("not exact").count() == 0


def test_columns_of_the_results_names(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.001")
    table = docs([(i, f"text number {i} of a small corpus", "a") for i in range(5)]).selectExpr("*", "'x' AS n_tokens", "1 AS token_ids", "2 AS exact", "3 AS decoded")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, table, folder)
        assert sorted(result.columns) == sorted(table.columns)
    row = result.first()
    assert row.exact is True and row.n_tokens == len(row.token_ids) / 4 > 0 and row.decoded == 3


def test_empty_table(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs([]), folder).count() == 0
