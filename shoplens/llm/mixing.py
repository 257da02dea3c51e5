"""Mix sources to target weights by repeating and leaving out whole documents.

A source's documents should appear ``target / source size`` times on average: once or more for
certain, and once more with the fractional rest as probability.  Drawing each document alone
would miss the target by chance, so the fractions are rounded together (pivotal dependent
rounding).  Two documents exchange probability mass, in a random direction and weighted by
their sizes, until one of them is settled at 0 or 1; the expected number of copies of each
and the source's expected number of words stay as they were.  One document at most is
left open in the end, and it is the only deviation from the target.

The exchange runs as a reduction tree.  Each leaf holds about a thousand documents of one
source, settles all but one of them, and passes that one on to a node that does the same for 64
leaves, until one document a source remains and is drawn with its own probability.
Larger documents are settled first, so that the last one is small.

All random numbers are hashes of the document's id and a seed, and leaves depend on the data
only: reruns agree on any cluster.  Documents are told apart by id, source and size; rows that
agree in all three are settled together and get the same number of copies.  A null or empty
text has size 0 and takes no words.  A null source is a source of its own.  An empty table, or
one without any words, gives an empty result or targets of 0.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.workspace import checkpoint_root

LEAF, FAN_IN = 1000, 64
SALTS = 64  # parts of a source that are joined with its target on their own
WORD = r"[^\x20\x09-\x0D]+"
KEY = ["doc_id", "source", "size"]


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``(source, documents, source_size, target)`` with one row per source.

    Sources in order of their names, null last, take ``weights`` in turn, and share ``share``
    times all words by weight.  No target exceeds ``most`` times its source's size; what is
    above is shared again by weight among the others.  The windows run over one row a source.
    """
    totals = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # The sources that fill up first are those with the least cap for their weight.  The others get
    # one common level: what these leave of the budget, for each unit of the remaining weight.
    ratio = F.col("cap") / F.col("weight")
    filled = Window.orderBy(ratio, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(ratio, F.col("source").asc_nulls_last()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = weighed.withColumn("level", level).withColumn("open", F.col("level") <= ratio)
    common = F.max(F.when(F.col("open"), F.col("level"))).over(Window.partitionBy())
    target = F.least("cap", F.coalesce(common, F.lit(math.inf)) * F.col("weight"))
    return levels.withColumn("target", target).select("source", "documents", "source_size", "target")


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle all but one of the fractional ``chance`` values of a node."""
    rows = rows.sort_values(["weight", "draw", "doc_id"], ascending=[False, True, True], ignore_index=True)
    chance, weight, draw = (rows[c].to_numpy(dtype=float, copy=True) for c in ("chance", "weight", "draw"))
    i = 0  # the open document
    for j in range(1, len(rows)):
        a, b = chance[i], chance[j]
        up = min((1 - a) * weight[i], b * weight[j])  # words that can move from j to i
        down = min(a * weight[i], (1 - b) * weight[j])
        if draw[j] * (up + down) < down:
            chance[i], chance[j] = a + up / weight[i], b - up / weight[j]
            settled_i = (1 - a) * weight[i] <= b * weight[j]
            chance[i if settled_i else j] = 1.0 if settled_i else 0.0
        else:
            chance[i], chance[j] = a - down / weight[i], b + down / weight[j]
            settled_i = a * weight[i] <= (1 - b) * weight[j]
            chance[i if settled_i else j] = 0.0 if settled_i else 1.0
        if settled_i:
            i = j
    rows["chance"] = chance
    rows["open"] = np.arange(len(rows)) == i
    return rows


def _settled(level: DataFrame) -> DataFrame:
    """Settle every node of a level.  The nodes of a source are dealt out, wherever its rows lay before."""
    return level.repartition("name", "leaf").groupBy("name", "leaf").applyInPandas(_settle, level.schema)


def copies(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``(doc_id, source, size, rows, source_size, target, copies)``,
    one row for each distinct ``(doc_id, source, size)``."""
    checkpoint_root(sized.sparkSession)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.xxhash64(F.lit(seed), "doc_id", "size").bitwiseAND((1 << 52) - 1) / F.lit(float(1 << 52))
    leaf = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), F.ceil(F.col("documents") / LEAF))
    # The few rows of the targets are joined by a text, since join keys that are null never match.
    name = F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit("")))
    salted = targets.withColumn("name", name).drop("source").withColumn("salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")))
    units = (
        sized.groupBy(*KEY)
        .agg(F.count("*").alias("rows"))
        .withColumn("name", name)
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)))
        .join(salted, ["name", "salt"])
        .drop("salt")
        .withColumn("whole", F.floor(rate))
        .withColumn("chance", rate - F.floor(rate))
        .withColumn("weight", (F.col("size") * F.col("rows")).cast("double"))
        .withColumn("draw", draw)
        .withColumn("leaf", leaf)
        .withColumn("open", (F.col("chance") > 0) & (F.col("weight") > 0))
    )
    level = units.where("open")
    done = [units.where("not open").withColumn("chance", F.lit(0.0))]
    most = targets.agg(F.max("documents")).first()[0] or 0
    nodes = math.ceil(most / LEAF)
    while nodes:
        level = _settled(level).checkpoint()
        if nodes == 1:
            drawn = (F.col("draw") < F.col("chance")).cast("double")
            done.append(level.withColumn("chance", F.when(F.col("open"), drawn).otherwise(F.col("chance"))))
            break
        done.append(level.where("not open"))
        level = level.where("open").withColumn("leaf", F.expr(f"leaf div {FAN_IN}"))
        nodes = math.ceil(nodes / FAN_IN)
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    taken = (F.col("whole") + F.col("chance")).cast("long")
    return result.select(*KEY, "rows", "source_size", "target", taken.alias("copies"))


def mix(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (with doc_id, text and source), each as often as the mix
    takes it.  ``shares`` are the options of :func:`source_targets`."""
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    chosen = copies(sized, source_targets(sized, **shares), seed)
    chosen = chosen.where("copies > 0").select(*[F.col(c).alias(f"_mix_{c}") for c in [*KEY, "copies"]])
    same = (
        F.col("doc_id").eqNullSafe(F.col("_mix_doc_id"))
        & F.col("source").eqNullSafe(F.col("_mix_source"))
        & (word_count() == F.col("_mix_size"))
    )
    repeated = docs.join(chosen, same).withColumn("_mix_turn", F.explode(F.expr("sequence(1, _mix_copies)")))
    return repeated.select(*[docs[c] for c in docs.columns])


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies)`` of every document: its words, its
    source's words and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    checkpoint_root(spark)
    sized = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    chosen = copies(sized, source_targets(sized)).withColumn("row", F.explode(F.expr("sequence(1, rows)")))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return chosen.select("doc_id", "size", "source_size", "target", taken, "copies")
