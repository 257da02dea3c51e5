"""Group near-duplicate documents: MinHash bands find candidates, odd sketches sift them.

Two documents are linked if the sets of their word shingles overlap by a given share of their union.
Groups are the connected components of these links.

1. Every document's set is reduced to MinHash samples.  Bands of five samples each are the buckets
   in which linked documents meet; the chance that a link at the very threshold is in none of the
   32 is below one in 100,000.  Documents with equal sets are one node from here on.
2. All samples are folded into an odd sketch, a bitmap of the parity of the samples on each bit.
   Two sketches differ (XOR) in about twice as many bits as there are differing samples, which is
   most precise where similarity is high.  Pairs that differ in more bits than a linked pair does
   once in a million times, or less often, are dropped without a look at their sets.
3. What is left falls into families, the components of near sketches.  Within a family the links are
   decided on the full sets, read again from the texts.

Neither step returns pairs.  A bucket or family is compared in blocks of bounded size, and each
block returns only as many links as unite its components, so the output grows with the number of
documents and not with the square of a group.  Nor do the comparisons, as long as most of a group is
linked with some of its first thousand members: only those that are not are compared with everyone.

Documents without words have an empty set and are linked with nothing.  Null ids are below no
other; a group of null ids only has a null component.  Repeated rows are copies of one another.
Extra columns pass through :func:`drop_near_duplicates`; an empty table stays empty.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.pretokens import small_batches
from shoplens.operators.components import connected_components
from shoplens.operators.workspace import checkpoint_root

SAMPLES, BANDS, ROWS = 240, 32, 5
SKETCH_BITS = 512
CHUNK = 1000  # a block holds two chunks at most
_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(0, 1 << 31, SAMPLES, dtype="u4") * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype="u4")
PLACES = _RANDOM.integers(1, 1 << 63, 16, dtype="u8") * np.uint64(2) + np.uint64(1)

DIGEST = "set_key long, n_shingles long, bands array<long>, sketch array<long>"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; A-Z count as a-z.  A shorter text is one run."""
    tokens = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space are special
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), "u8", len(tokens))
    size = min(words, len(codes))
    if not size:
        return codes
    runs = np.full(len(codes) - size + 1, size, "u8")
    for i in range(size):
        runs += _mix(codes[i : i + len(runs)] + PLACES[i])
        runs *= PLACES[i]
    return np.unique(_mix(runs))


def digest(codes: np.ndarray) -> tuple:
    """Key, size, bands and odd sketch of a set of shingle hashes."""
    if not len(codes):
        return None, 0, [], []
    low = np.full(SAMPLES, np.iinfo("u4").max, "u4")
    short = codes.astype("u4")
    for i in range(0, len(codes), 256):  # pieces that fit a processor's cache
        np.minimum(low, (short[i : i + 256, None] * FACTORS + SHIFTS).min(axis=0), out=low)
    numbered = _mix(low + np.arange(SAMPLES, dtype="u8") * PLACES[0])
    bands = _mix((numbered[: BANDS * ROWS].reshape(BANDS, ROWS) * PLACES[:ROWS]).sum(axis=1, dtype="u8"))
    parity = np.bincount((numbered % np.uint64(SKETCH_BITS)).astype(int), minlength=SKETCH_BITS) & 1
    sketch = np.packbits(parity.astype("u1")).view("i8")
    key = xxhash.xxh3_64_intdigest(codes.tobytes())
    return np.uint64(key).astype("i8"), len(codes), bands.view("i8"), sketch


def most_bits(similarity: float) -> int:
    """Bits in which the sketches of a linked pair may differ.

    At this similarity the chance of more is at most one in a million, and no higher than the chance
    that no band finds the pair.  It covers both the samples that differ and the bits they fall on.
    """
    missed = min(1e-6, (1 - similarity**ROWS) ** BANDS)
    bits = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    odd, chances = (bits == 0).astype(float), np.zeros(SKETCH_BITS + 1)
    for differing in range(SAMPLES + 1):
        chances += math.comb(SAMPLES, differing) * (1 - similarity) ** differing * similarity ** (SAMPLES - differing) * odd
        for _ in range(2):  # each of the two samples turns over a bit
            odd = np.roll(odd * (1 - bits), 1) + np.roll(odd * bits, -1)
    at_least = chances[::-1].cumsum()[::-1]
    return int(np.argmax(np.append(at_least[1:], 0) <= missed))


def _digests(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, row_key, set_key, n_shingles, bands, sketch)`` of every row."""

    @F.pandas_udf(DIGEST)
    def digested(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [digest(shingles(t, words)) for t in texts]
            frame = pd.DataFrame(rows, columns=["set_key", "n_shingles", "bands", "sketch"])
            yield frame.astype({"set_key": "Int64"})

    return docs.select("doc_id", _row_key(), digested("text").alias("d")).select("doc_id", "row_key", "d.*")


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.lit(0), "text").alias("row_key")


def _sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``(set_key, codes)`` for the rows named in ``nodes`` (set_key, row_key)."""

    @F.pandas_udf("array<long>")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(t, words).view("i8") for t in texts])

    found = docs.select("text", _row_key()).join(nodes, "row_key")
    return found.select("set_key", coded("text").alias("codes")).dropDuplicates(["set_key"])


def _near_sketches(limit: int):
    """Which of a block's sketches differ in at most ``limit`` bits, as a matrix."""

    def near(sketches: list[np.ndarray]) -> np.ndarray:
        words = np.stack(sketches).view("u8")
        bits = np.zeros((len(words), len(words)), "u2")
        for word in words.T:
            bits += np.bitwise_count(word[:, None] ^ word)
        return bits <= limit

    return near


def _near_sets(percent: int):
    """Which of a block's sets share ``percent`` percent of their union, as a matrix."""

    def near(sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = count > 1  # what only one set has is in no intersection
        column = np.cumsum(common) - 1
        owner, place = owner[common[place]], column[place[common[place]]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        shared = np.zeros((len(sets), len(sets)), "f4")  # exact up to 2^24 shingles
        width = 4096
        for start in range(0, int(common.sum()), width):
            part = slice(*np.searchsorted(place, [start, start + width]))
            holds = np.zeros((len(sets), width), "f4")
            holds[owner[part], place[part] - start] = 1
            shared += holds @ holds.T
        shared = shared.astype("i8")
        return 100 * shared >= percent * (sizes[:, None] + sizes - shared)

    return near


def _unite(near: np.ndarray) -> np.ndarray:
    """For each node of a matrix of links, the first node of its component."""
    first = np.full(len(near), -1)
    for start in range(len(near)):
        if first[start] >= 0:
            continue
        reached = np.zeros(len(near), bool)
        fresh = np.arange(len(near)) == start
        while fresh.any():
            reached |= fresh
            fresh = near[fresh].any(axis=0) & ~reached
        first[reached] = start
    return first


def _compared(placed: DataFrame, near, parts: int) -> DataFrame:
    """Links ``(node, key)`` that unite what ``near`` finds linked within each block of ``placed`` (block, set_key, value)."""

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "set_key"])
        keys, values, found = rows["set_key"].to_numpy(), list(rows["value"]), []
        cuts = np.flatnonzero(np.diff(rows["block"].to_numpy())) + 1
        for start, end in itertools.pairwise([0, *cuts, len(rows)]):
            if end - start > 1:
                first = _unite(near(values[start:end]))
                moved = np.flatnonzero(first != np.arange(end - start))
                found.append(np.stack([keys[start + moved], keys[start + first[moved]]]))
        nodes, hubs = np.concatenate(found, axis=1) if found else np.empty((2, 0), "i8")
        return pd.DataFrame({"node": nodes, "key": hubs})

    return placed.groupBy(F.pmod("block", F.lit(parts))).applyInPandas(unite, "node long, key long").distinct()


def _links(members: DataFrame, near, block_rows: int) -> DataFrame:
    """Links ``(node, key)`` that unite what ``near`` finds linked within each ``meeting``.

    ``members`` are rows of (meeting, set_key, value).  The members of a large meeting are dealt to
    chunks.  Each chunk meets the first one, which takes two copies of a member on average and unites
    most of a family.  What is then still outside the meeting's largest component is loose, and
    only loose members meet all others (:func:`_loose_blocks`).
    """
    sizes = members.groupBy("meeting").agg(F.count("*").alias("size")).where("size > 1")
    sizes = sizes.select("meeting", "size", F.ceil(F.col("size") / CHUNK).alias("chunks")).checkpoint()
    total, most = sizes.agg(F.sum("size"), F.max("chunks")).first()
    chunk = F.pmod(F.xxhash64("set_key"), "chunks")
    met = F.when(chunk > 0, F.array(chunk)).otherwise(F.expr("sequence(1L, greatest(chunks - 1, 1L))"))
    placed = members.join(sizes, "meeting").select("meeting", "set_key", "value", F.explode(met).alias("met"))
    placed = placed.select(F.xxhash64("meeting", "met").alias("block"), "set_key", "value")
    links = _compared(placed, near, 2 * (total or 0) // block_rows + 1)
    if (most or 0) <= 2:  # every two chunks have met
        return links
    links = links.checkpoint()
    placed = _loose_blocks(members, sizes.where("chunks > 2").select("meeting"), links).checkpoint()
    return links.union(_compared(placed, near, placed.count() // block_rows + 1))


def _loose_blocks(members: DataFrame, meetings: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks ``(block, set_key, value)`` in which the loose members of ``meetings`` meet each other and all the rest.

    Loose are those that ``links`` do not tie to the largest component of their meeting.
    """
    inside = members.select("meeting", "set_key").join(meetings, "meeting").checkpoint()
    known = links.join(inside.select(F.col("set_key").alias("node")), "node", "left_semi")
    inside = inside.join(_components(known, "label"), "set_key", "left")
    inside = inside.withColumn("label", F.coalesce("label", "set_key")).checkpoint()
    counts = inside.groupBy("meeting", "label").agg(F.count("*").alias("n"))
    largest = counts.groupBy("meeting").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("size"), F.max("n").alias("n"))
    largest = largest.where("n < size").select(
        "meeting", "main", F.ceil((F.col("size") - F.col("n")) / CHUNK).alias("loose_chunks"), F.ceil(F.col("n") / CHUNK).alias("main_chunks")
    )
    placed = inside.join(largest.checkpoint(), "meeting").withColumn("loose", F.col("label") != F.col("main"))
    own = F.pmod(F.xxhash64("set_key"), F.when(F.col("loose"), F.col("loose_chunks")).otherwise(F.col("main_chunks")))
    placed = placed.withColumn("own", own)
    every_loose, every_main = F.expr("sequence(0L, loose_chunks - 1)"), F.expr("sequence(0L, main_chunks - 1)")

    def block(kind: str, a: Column, b: Column) -> Column:
        return F.xxhash64("meeting", F.lit(kind), a, b)

    among = F.transform(every_loose, lambda x: block("loose", F.least("own", x), F.greatest("own", x)))
    to_main = F.transform(every_main, lambda x: block("main", F.col("own"), x))
    to_loose = F.transform(every_loose, lambda x: block("main", x, F.col("own")))
    blocks = F.when(F.col("loose"), F.concat(among, to_main)).otherwise(to_loose)
    return placed.select("meeting", "set_key", F.explode(blocks).alias("block")).join(members, ["meeting", "set_key"]).select("block", "set_key", "value")


def _components(links: DataFrame, name: str) -> DataFrame:
    """``(set_key, <name>)`` for all nodes of ``links``."""
    ends = links.union(links.select("key", "key"))
    return connected_components(ends).select(F.col("node").alias("set_key"), F.col("component").alias(name))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, row_key, n_shingles, near_group, component_id)`` of every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``words``-word shingles share ``percent`` percent of their
    union.  ``component_id`` is the smallest ``doc_id`` of a document's group; ``near_group`` is the
    group's own key, null for documents without words.
    """
    checkpoint_root(docs.sparkSession)
    small_batches(docs.sparkSession)
    rows = _digests(docs, words).checkpoint()
    nodes = rows.where("set_key is not null").dropDuplicates(["set_key"]).select("set_key", "row_key", "bands", "sketch")
    met = nodes.select("set_key", F.explode("bands").alias("meeting"))
    shared = met.groupBy("meeting").agg(F.count("*").alias("size")).where("size > 1").select("meeting")
    sketches = nodes.select("set_key", F.col("sketch").alias("value"))
    buckets = met.join(shared, "meeting").join(sketches, "set_key").checkpoint()
    families = _components(_links(buckets, _near_sketches(most_bits(percent / 100)), 5000), "meeting")

    sets = _sets(docs, nodes.select("set_key", "row_key").join(families.select("set_key"), "set_key"), words)
    members = families.join(sets.withColumnRenamed("codes", "value"), "set_key").checkpoint()
    united = _components(_links(members, _near_sets(percent), 500), "component")

    grouped = rows.select("doc_id", "row_key", "n_shingles", "set_key").join(united, "set_key", "left")
    grouped = grouped.withColumn("near_group", F.coalesce("component", "set_key")).drop("component", "set_key")
    least = grouped.where("near_group is not null").groupBy("near_group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least.checkpoint(), "near_group", "left").select(
        "doc_id", "row_key", "n_shingles", "near_group",
        F.when(F.col("near_group").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id, and all without words."""
    groups = group_near_duplicates(docs, **options).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    single = groups.where("near_group is not null").groupBy("near_group").agg(F.min("row_key").alias("_row_key"))
    blank = groups.where("near_group is null").select(F.col("row_key").alias("_row_key"))
    kept = single.select("_row_key").union(blank).distinct()
    # Rows that are equal in id and text are copies too: one of them stays, unless they have no words.
    keyed = docs.withColumn("_row_key", _row_key()).join(kept, "_row_key", "left_semi")
    some = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return keyed.where(some).dropDuplicates(["_row_key"]).unionByName(keyed.where(~F.coalesce(some, F.lit(False)))).drop("_row_key")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 percent:
    ``(doc_id, n_shingles, component_id, kept)``; the document with a group's smallest id is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    groups = group_near_duplicates(docs, words=3, percent=85)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", kept)
