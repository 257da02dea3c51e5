"""Prepare a documents table for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents:

1. ``toxicity`` leaves out documents that a model learned from ``labels`` rejects
2. ``near_duplicates`` keeps one document of each group that shares four fifths of its shingles
3. ``secrets`` masks credentials in the texts
4. ``mixing`` repeats and leaves out documents until each source has its share of words
5. ``encoding`` adds the packed token ids of every text, checked by decoding them again
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, mixing, near_duplicates, secrets, toxicity
from shoplens.operators.workspace import new_run_folder


def leave_out_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5; the held-out fifth of the labels is not learned from."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.held_out())
    model = toxicity.learn(docs, labels)
    return docs.withColumn("_toxicity", toxicity.score(docs, model)).where("_toxicity < 0.5").drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, and all that have no near duplicate."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` brought up to date."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with ``token_ids``, ``n_tokens`` and ``exact``: whether the ids decode to the text.

    Columns of these names that the documents have already are replaced.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    kept = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "exact")]
    coded = byte_bpe.decode(byte_bpe.encode(docs.select(*kept), ranks), ranks, into="_decoded")
    return coded.select(
        *kept,
        "token_ids",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        (F.col("_decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"),
    )


STAGES = [
    ("toxicity", leave_out_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
