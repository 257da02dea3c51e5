"""Approximate nearest neighbours by multiprobe p-stable hashing, with exact distances in the end.

A hash table cuts space into cells: eight random projections, each floored to steps.  Near vectors
often share a cell, and when they do not, they lie in a neighbouring one.  So each query visits, in
each of the tables, the cells around its own in the order of their estimated success: those whose
borders are nearest to the query come first.  What all tables offer is ranked by exact Euclidean
distance in double precision.

The projections are drawn from the normal distribution (which is 2-stable: distances carry over)
and stretched along the directions in which a sample of at most ``sample`` vectors varies most, as
those separate clusters.  The sample shapes the cells only; every vector is indexed.  A cell that
holds many vectors is compared in slices.  A query that finds fewer than ``k`` neighbours is
compared with all vectors.

Vectors that are null, all zero or of another length than most take no part, nor do those with null
or non-finite components.  Rows that share an id count once, with their smallest distance.  Equal
distances rank by id.  An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.workspace import checkpoint_root

FOUND = "query_id long, vec_id long, score double"
SLICE = 2000


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in vectors])


@dataclass
class Tables:
    """Hash tables: ``directions`` (length, tables x projections) in steps of 1, and their ``offsets``."""

    directions: np.ndarray
    offsets: np.ndarray
    projections: int

    @classmethod
    def fit(cls, sample: np.ndarray, tables: int, projections: int, step: float) -> Tables:
        rng = np.random.default_rng(11)
        spread, axes = np.linalg.eigh(np.cov(sample.T) + 1e-12 * np.eye(sample.shape[1]))
        draws = rng.normal(size=(sample.shape[1], tables * projections))
        directions = axes @ (np.maximum(spread, 0)[:, None] * draws)
        directions /= step * np.sqrt((np.maximum(spread, 1e-12) ** 3).sum())
        return cls(directions, rng.uniform(0, 1, tables * projections), projections)

    def _codes(self, steps: np.ndarray) -> np.ndarray:
        """One number for each cell of each table: (..., tables, projections) to (..., tables)."""
        factors = np.random.default_rng(12).integers(1, 1 << 62, steps.shape[-2:]) * 2 + 1
        return (steps.astype("i8") * factors).sum(axis=-1) + factors[:, 0]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        places = np.floor(vectors @ self.directions + self.offsets)
        return self._codes(places.reshape(len(vectors), -1, self.projections))

    def probes(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The cells to visit: each table's ``probes`` likeliest, (vectors, tables * probes)."""
        places = (vectors @ self.directions + self.offsets).reshape(len(vectors), -1, self.projections)
        home = np.floor(places)
        below = places - home
        moves = np.array(list(itertools.product((0, -1, 1), repeat=self.projections)))
        # A neighbour beyond a border at distance d of the query lies there with odds that fall with d^2.
        far = below**2 @ (moves == -1).T + (1 - below) ** 2 @ (moves == 1).T
        best = np.argsort(far, axis=-1, kind="stable")[..., :probes]
        visited = home[:, :, None, :] + moves[best]
        return np.moveaxis(self._codes(np.moveaxis(visited, 2, 1)), 1, 2).reshape(len(vectors), -1)


def _compare(k: int):
    """Exact distances between the queries and vectors that meet in cells; the best ``k`` of each query."""

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        held = dict(tuple(vectors.groupby("cell"))) if len(vectors) and len(queries) else {}
        for cell, asking in queries.groupby("cell"):
            if cell not in held:
                continue
            base, ids = _matrix(held[cell]["embedding"]), held[cell]["vec_id"].to_numpy()
            repeated = not held[cell]["vec_id"].is_unique
            for query_id, vector in zip(asking["query_id"], asking["vector"], strict=True):
                far = np.sqrt(((base - np.asarray(vector, dtype=float)) ** 2).sum(axis=1))
                order = np.lexsort((ids, far))
                order = order[ids[order] != query_id]
                if repeated:
                    order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
                best = order[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": far[best]}))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "i8", "vec_id": "i8"})
        rows = pd.concat(found).sort_values(["query_id", "score", "vec_id"])
        return rows.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)

    return compare


def _search(probes: DataFrame, index: DataFrame, cells: DataFrame, parts: int, k: int) -> DataFrame:
    """Compare ``probes`` (query_id, vector, cell) with the vectors of their cells."""
    part = F.pmod(F.xxhash64("cell", "slice"), F.lit(parts)).alias("part")
    base = index.join(cells, "cell").withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices"))
    base = base.select("vec_id", "embedding", F.xxhash64("cell", "slice").alias("cell"), part)
    asked = probes.join(cells, "cell").withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1)")))
    asked = asked.select("query_id", "vector", F.xxhash64("cell", "slice").alias("cell"), part)
    return asked.groupBy("part").cogroup(base.groupBy("part")).applyInPandas(_compare(k), FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    single = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return single.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    tables: int = 8,
    projections: int = 8,
    step: float = 2.0,
    probes: int = 96,
    sample: int = 10_000,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest ``vectors`` found for each of ``queries``.

    Both have columns ``vec_id`` and ``embedding``; a vector is no neighbour of a query with its id.
    """
    checkpoint_root(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0)
    sizes = vectors.where(usable).groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable & (F.size("embedding") == sizes["length"])
    base = vectors.where(usable).select("vec_id", "embedding")
    asked = queries.where(usable).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    drawn = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    drawn = pd.concat([drawn, drawn]) if len(drawn) == 1 else drawn
    hashing = Tables.fit(_matrix(drawn["embedding"]), tables, projections, step)

    @F.pandas_udf("array<long>")
    def cells_of(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(hashing.cells(_matrix(embedding)))) if len(embedding) else pd.Series([], dtype=object)

    @F.pandas_udf("array<long>")
    def probes_of(embedding: pd.Series) -> pd.Series:
        blocks = [embedding[i : i + 100] for i in range(0, len(embedding), 100)]
        return pd.Series([row for block in blocks for row in hashing.probes(_matrix(block), probes)], dtype=object)

    hashed = base.withColumn("cells", cells_of("embedding")).checkpoint()
    index = hashed.select("vec_id", "embedding", F.explode("cells").alias("cell"))
    cells = index.groupBy("cell").agg(F.ceil(F.count("*") / SLICE).alias("slices")).checkpoint()
    parts = sizes["count"] * tables // SLICE + 1
    visits = asked.withColumn("cell", F.explode(probes_of("vector")))
    found = _best(_search(visits, index, cells, parts, k), k).checkpoint()

    full = found.where(F.col("rank") == min(k, sizes["count"])).select("query_id")
    short = asked.join(full, "query_id", "left_anti")
    if short.isEmpty():
        return found
    # Every vector lies in one cell of the first table, so these cells together hold them all.
    first = hashed.select("vec_id", "embedding", F.col("cells")[0].alias("cell"))
    owned = first.groupBy("cell").agg(F.ceil(F.count("*") / SLICE).alias("slices"), F.lit(1).alias("one")).checkpoint()
    everywhere = short.withColumn("one", F.lit(1)).join(owned.select("cell", "one"), "one").drop("one")
    rest = _search(everywhere, first, owned.drop("one"), parts, k)
    return _best(found.select("query_id", "vec_id", "score").union(rest), k)


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one (ids divisible by 100): ``(query_id, rank, vec_id, score)``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
