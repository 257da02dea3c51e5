"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model adds up the weights of single terms.  It cannot tell an insult aimed at a group
from the same insult about a broken printer.  A factorization machine gives every term a short
vector as well, and adds the dot product of each pair of terms that occur together; the cost
stays linear in the number of terms, because all pairs together are
``(|sum of vectors|^2 - sum of |vectors|^2) / 2``.

Terms are the distinct runs of letters and digits of the whole text in lower case, hashed to 32
bits.  The model is fitted by the caller's process on at most ``sample`` labelled documents, those
whose ids have the smallest hashes, and keeps the terms that tell the labels apart or are common
in them, so neither the fit nor the model grows with the corpus.  Scoring reads every text.

Null and empty texts have no terms and score the learned base rate.  Labels that are null are
ignored; a document labelled twice counts as toxic if any label says so.  If no label is 1, every
score is practically 0 (below 1e-12).  Repeated rows and extra columns pass through; an empty table stays empty.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shoplens.llm.pretokens import WordMemo, small_batches

words = re.compile(r"[^\W_]+").findall


@dataclass
class FactorizationMachine:
    """``terms`` are the sorted hashes of the known terms; weights and vectors stand in their order."""

    terms: np.ndarray
    base: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, known: np.ndarray) -> float:
        """Probability of a set of known terms, given by their places in ``terms``."""
        vectors = self.vectors[known]
        pairs = (vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum() / 2
        return float(_sigmoid(self.base + self.weights[known].sum() + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _batch(rows: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Terms of several documents one after the other, prepared for sums by document and by term."""
    places = np.concatenate(rows)
    order = np.argsort(places, kind="stable").astype("i4")
    used, starts = np.unique(places[order], return_index=True)
    lengths = np.array([len(r) for r in rows])
    return places, np.repeat(np.arange(len(rows), dtype="i4"), lengths), np.cumsum(lengths) - lengths, order, used, starts


def _terms(rows, toxic, rate_toxic, least_documents, frequent) -> np.ndarray:
    """Hashes of the terms worth a weight.

    Rare terms by the thousand would let the model learn its sample by heart.  A term is kept if it
    leans to either label by four standard deviations, or if at least the share ``frequent`` of the
    documents have it, since a common term may tell something only in a pair.
    """
    if not rows:
        return np.empty(0, "u4")
    terms, counts = np.unique(np.concatenate(rows), return_counts=True)
    found = np.zeros(len(terms))
    if toxic.any():
        seen, often = np.unique(np.concatenate([r for r, label in zip(rows, toxic, strict=True) if label]), return_counts=True)
        found[np.searchsorted(terms, seen)] = often
    lean = np.abs(found - counts * rate_toxic) >= 4 * np.sqrt(counts * rate_toxic * (1 - rate_toxic))
    return terms[(counts >= least_documents) & (lean | (counts >= frequent * len(rows)))]


def fit(
    rows: list[np.ndarray],
    toxic: np.ndarray,
    factors: int = 8,
    epochs: int = 12,
    rate: float = 0.1,
    decay: float = 1e-4,
    least_documents: int = 5,
    frequent: float = 0.05,
    size: int = 512,
) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss.  ``rows`` are the sorted distinct term hashes of documents."""
    rng = np.random.default_rng(0)
    rate_toxic = float(np.mean(toxic)) if len(toxic) else 0.0
    terms = _terms(rows, toxic, rate_toxic, least_documents, frequent)
    base = float(np.log(rate_toxic / (1 - rate_toxic))) if 0 < rate_toxic < 1 else (30.0 if rate_toxic else -np.inf)
    model = FactorizationMachine(terms, base, np.zeros(len(terms)), rng.normal(0, 0.02, (len(terms), factors)).astype("f4"))
    if not 0 < rate_toxic < 1:
        model.vectors[:] = 0
        return model
    known = [np.searchsorted(terms, r[np.isin(r, terms, assume_unique=True)]).astype("i4") for r in rows]
    kept = rng.permutation([i for i, r in enumerate(known) if len(r)])
    batches = [(_batch([known[i] for i in part]), toxic[part]) for part in (kept[a : a + size] for a in range(0, len(kept), size))]
    seen_base, seen_w, seen_v = 1e-6, np.full(len(terms), 1e-6), np.full((len(terms), factors), 1e-6, "f4")
    for _ in range(epochs):
        for b in rng.permutation(len(batches)):
            (places, doc, firsts, order, used, starts), labels = batches[b]
            vectors = model.vectors[places]
            sums = np.add.reduceat(vectors, firsts)
            pairs = ((sums**2).sum(1) - np.add.reduceat((vectors**2).sum(1), firsts)) / 2
            error = (_sigmoid(model.base + np.add.reduceat(model.weights[places], firsts) + pairs) - labels) / len(labels)
            by_term = error.astype("f4")[doc]
            slope = np.add.reduceat(by_term[order], starts) + decay * model.weights[used]
            seen_w[used] += slope**2
            model.weights[used] -= rate * slope / np.sqrt(seen_w[used])
            slope = np.add.reduceat((by_term[:, None] * (sums[doc] - vectors))[order], starts) + decay * model.vectors[used]
            seen_v[used] += slope**2
            model.vectors[used] -= rate * slope / np.sqrt(seen_v[used])
            seen_base += error.sum() ** 2
            model.base -= rate * error.sum() / np.sqrt(seen_base)
    return model


def _hashes(text: str | None) -> np.ndarray:
    return np.unique(np.array([zlib.crc32(w.encode()) for w in set(words((text or "").lower()))], dtype="u4"))


@F.pandas_udf(BinaryType())
def term_hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Sorted distinct term hashes of a text, packed as unsigned 32-bit integers."""
    for texts in batches:
        yield pd.Series([_hashes(t).tobytes() for t in texts], dtype=object)


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000, **options) -> FactorizationMachine:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1) for at most ``sample`` ids."""
    small_batches(docs.sparkSession)
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most `sample` rows of two numbers
        .select("doc_id", "toxic", term_hashes("text").alias("terms"))
        .groupBy("doc_id", "toxic")
        .agg(F.max("terms").alias("terms"))  # one text for an id that several rows have
        .toPandas()
        .sort_values("doc_id")
    )
    return fit([np.frombuffer(t, "u4") for t in rows["terms"]], rows["toxic"].to_numpy(dtype=float), **options)


class Terms(WordMemo):
    """Places of words among a model's terms, -1 for unknown ones."""

    def __init__(self, terms: np.ndarray):
        super().__init__()
        self.terms = terms

    def __reduce__(self):
        return Terms, (self.terms,)

    def work(self, word: str) -> int:
        code = zlib.crc32(word.encode())
        place = int(np.searchsorted(self.terms, code))
        return place if place < len(self.terms) and self.terms[place] == code else -1


def score(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> Column:
    """The toxicity of column ``text`` from 0 to 1, as a column for ``docs``."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model, Terms(model.terms)))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine, places = shared.value
        for texts in batches:
            rows = (set(map(places.__getitem__, set(words((t or "").lower())))) - {-1} for t in texts)
            yield pd.Series([machine.score(np.array(sorted(r), dtype=int)) for r in rows], dtype=float)

    return scored(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document; ``predicted`` is 1 from a score of 0.5."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    model = learn(docs, labels)
    return docs.select("doc_id", held_out().alias("held_out"), score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
