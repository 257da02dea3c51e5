"""Whitening of embeddings: uncorrelated directions of variance 1, with refined eigenvectors.

Components are turned into whole numbers first (``floor(scale * c) + shift``), and every distinct
vector counts once in the fit, so a vector that fills a third of the table weighs as much as any other.
Spark adds up the covariance from one small matrix per task.  The vectors are moved by their rounded
mean before they are multiplied, so these sums are whole numbers and do not depend on their order.

The eigenvectors are found in single precision, which is cheap but good to seven digits only, and then
corrected by Ogita and Aishima's iteration: a few matrix products in extended precision, each of which
doubles the correct digits.  The iteration cannot tell eigenvalues apart that lie closer together
than its present error.  Such a cluster is solved as a small problem of its own, relative to its mean.

Vectors that are null, empty or of another length than most take no part, nor do those with null or
non-finite components or components of a billion or more.  Repeated rows each get their result.
A component without any variance (fewer distinct vectors than dimensions) has no whitened value: it is
null.  Other columns of the input are not used.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.workspace import checkpoint_root

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
LARGEST = 1e9


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = float(np.abs(matrix).max()) or 1.0
    exact = np.asarray(matrix, dtype=np.longdouble) / size
    x = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(exact), dtype=np.longdouble)
    for _ in range(steps):
        slack, inner = one - x.T @ x, x.T @ exact @ x
        values = np.diag(inner) / (1 - np.diag(slack))
        error = 2 * (np.linalg.norm(inner - np.diag(values)) + np.linalg.norm(exact) * np.linalg.norm(slack))
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= error
        correction = np.where(near, slack / 2, (inner + values * slack) / np.where(near, 1, gaps))
        x = x + x @ correction
        order = np.argsort(values)
        ends = np.flatnonzero(np.diff(values[order]) > error) + 1
        for cluster in np.split(order, ends):
            if len(cluster) > 1:
                part, middle = x[:, cluster], values[cluster].mean()
                rest = part.T @ (exact @ part) - middle * (part.T @ part)
                scale = np.abs(rest).max() or 1
                x[:, cluster] = part @ np.linalg.eigh((rest / scale).astype(float))[1]
        if np.abs(correction).max() < 1e-17:
            break
    values = np.diag(x.T @ exact @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return (values[order] * size).astype(float), x.astype(float)


def _added_products(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """The sum of the outer products of all (changed) vectors with themselves: (length, length)."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            moved = change(_matrix(batch.column("x")))
            total += moved.T @ moved
        places = np.indices(total.shape).reshape(2, -1).astype("i4")
        yield pa.record_batch({"i": places[0], "j": places[1], "total": total.ravel()})

    parts = vectors.select("x").mapInArrow(products, "i int, j int, total double")
    added = np.zeros((length, length))
    for row in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        added[row.i, row.j] = row.total
    return added


@dataclass
class Whitening:
    """What the fit found out: ``n`` distinct vectors, their ``sums`` per dimension, and the components."""

    n: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def __post_init__(self):
        self.centre = np.array([round(s / self.n) for s in self.sums], dtype="i8")
        self.left = [s - self.n * int(c) for s, c in zip(self.sums, self.centre, strict=True)]

    def moved(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean."""
        return (x - self.centre) - np.array(self.left, dtype=float) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.moved(x) @ (self.directions / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum of ``(n * x - sums) ** 2`` per row, exactly; null where a long cannot hold it."""
        steps = x - self.centre
        largest = (self.n * (int(np.abs(steps).max(initial=0)) + 1)) ** 2 * x.shape[1]
        kind = "i8" if largest < 2**63 else object
        far = steps.astype(kind) * self.n - np.array(self.left, dtype=kind)
        return [int(d) if d < 2**63 else None for d in (far * far).sum(axis=1)]


def fit(vectors: DataFrame, length: int, components: int) -> Whitening:
    """Fit on distinct ``vectors``, whose column ``x`` holds ``length`` whole numbers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(length, dtype="i8"), 0
        for batch in batches:
            total, rows = total + _matrix(batch.column("x")).sum(axis=0), rows + len(batch)
        yield pa.record_batch({"i": np.arange(length, dtype="i4"), "total": total, "rows": np.full(length, rows)})

    parts = vectors.select("x").mapInArrow(sums, "i int, total long, rows long").groupBy("i")
    found = parts.agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("rows").alias("rows"))
    found = found.orderBy("i").collect()
    n, totals = found[0].rows, [int(r.total) for r in found]
    plain = Whitening(n, totals, np.ones(0), np.ones((length, 0)), np.ones(0))
    centre, left = plain.centre, np.array(plain.left, dtype=float) / n
    covariance = _added_products(vectors, lambda x: (x - centre).astype(float), length) / n - np.outer(left, left)
    values, directions = eigenvectors(covariance)
    varied = int((values > 1e-13 * values.sum()).sum())
    kept = min(components, varied)
    return Whitening(n, totals, values[:kept], directions[:, :kept], values[:components] / (values.sum() or np.nan))


def whiten(
    vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000, identity: str = "vec_id"
) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    ``n`` is the number of distinct vectors; ``deviation`` the squared distance from the mean, times
    ``n ** 2``; ``whitened`` the value along the component, over its standard deviation; ``explained``
    the component's share of all variance; ``identity_error`` how far the covariance of the whitened
    vectors lies from the identity matrix in its worst entry, as measured on them.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size(values) > 0)
    whole = F.transform(values, lambda c: F.floor(c * scale) + shift)
    lengths = vectors.where(usable).groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    if common is None:
        return spark.createDataFrame([], WHITENED)
    length = common["length"]
    base = vectors.where(usable & (F.size("embedding") == length)).select(F.col(identity).alias("vec_id"), whole.alias("x"))
    distinct = base.select("x").distinct().checkpoint()
    found = fit(distinct, length, components)
    kept, numbered = len(found.values), len(found.explained)
    error = 0.0
    if kept:
        error = float(np.abs(_added_products(distinct, found.whiten, kept) / found.n - np.eye(kept)).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _matrix(batch.column("x")), len(batch)
            along = np.full((rows, numbered), np.nan)
            along[:, :kept] = found.whiten(x)
            ids = np.repeat(np.arange(rows), numbered)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(ids)),
                "component": pa.array(np.tile(np.arange(1, numbered + 1, dtype="i4"), rows)),
                "n": pa.array(np.full(len(ids), found.n)),
                "deviation": pa.array(found.deviations(x), pa.int64()).take(pa.array(ids)),
                "whitened": pa.array(along.ravel(), from_pandas=True),
                "explained": pa.array(np.tile(found.explained, rows), from_pandas=True),
                "identity_error": pa.array(np.full(len(ids), error)),
            }
            yield pa.record_batch(columns)

    return base.mapInArrow(apply, WHITENED)


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding, see :func:`whiten`."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
