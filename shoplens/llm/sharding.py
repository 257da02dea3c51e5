"""Deal documents to shards of near-equal size with a consistent-hash ring of bounded loads.

Every shard stands at many places of a ring (virtual nodes), and every distinct text at one.  A
text belongs to the next node clockwise.  A shard takes no more than its even part of all bytes,
and a small margin; what finds it full goes on clockwise to the next shard with room.  So the
balance is guaranteed, and when a shard is added or removed only the texts next to its nodes and
some of the overflow move.

The walk around the ring needs only the bytes between neighbouring nodes, a table whose length is
the number of nodes however many documents there are.  It says which stretch of each arc goes to
which shard, and the documents find their stretch by their running total of bytes on the arc.

Equal texts share one place and stay together; only copies that are together above a tenth of a
shard may be divided, by their document ids.  A null text is an empty one.  Repeated rows get
slots of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.workspace import checkpoint_root

RING = 1 << 32


def ring(shards: int, nodes: int) -> list[tuple[int, int]]:
    """``(place, shard)`` of every virtual node, clockwise."""
    places = {xxhash.xxh3_64_intdigest(f"{shard}/{node}") % RING: shard for shard in range(shards) for node in range(nodes)}
    return sorted(places.items())


def stretches(owners: list[int], loads: list[int], capacity: float) -> list[list[tuple[float, int]]]:
    """Per arc the shards that take it, as ``(end of the stretch in bytes, shard)``, in order.

    Each arc first fills the shard whose node ends it.  What is left then moves from node to node,
    all arcs at the same pace, until every byte has found room.
    """
    room = dict.fromkeys(owners, capacity)
    taken: list[list[tuple[float, int]]] = [[] for _ in loads]
    left = {arc: float(load) for arc, load in enumerate(loads) if load}
    for step in itertools.count():
        for arc, rest in list(left.items()):
            shard = owners[(arc + step) % len(owners)]
            part = rest if step == len(owners) else min(rest, room[shard])
            if part > 0:
                room[shard] -= part
                taken[arc].append((loads[arc] - rest + part, shard))
                left[arc] = rest - part
            if left[arc] <= 1e-6:
                del left[arc]
        if not left:
            return taken


def shard(docs: DataFrame, shards: int = 24, nodes: int = 128, margin: float = 0.001) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` of every document.

    ``size`` is the text's UTF-8 bytes and 8 for its length field, ``slot`` its place in the
    shard, from 0 without gaps.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(data) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.xxhash64(data).alias("place"),
        F.xxhash64(F.lit(1), data).alias("check"),  # 128 bits tell texts apart
        (F.xxhash64("doc_id").bitwiseAND(RING - 1) / RING).alias("draw"),
    ).checkpoint()

    places = ring(shards, nodes)
    starts = np.array([place for place, _ in places])

    @F.pandas_udf("int")
    def nearest(place: pd.Series) -> pd.Series:
        """The first node at or after a text's place."""
        return pd.Series(np.searchsorted(starts, place.to_numpy() % RING) % len(starts), dtype="int32")

    texts = rows.groupBy("place", "check").agg(F.sum("size").alias("bytes")).withColumn("arc", nearest("place"))
    texts = texts.checkpoint()
    loads = dict(texts.groupBy("arc").agg(F.sum("bytes")).collect())
    capacity = sum(loads.values()) / shards * (1 + margin)
    plan = stretches([owner for _, owner in places], [loads.get(arc, 0) for arc in range(len(places))], capacity)
    table = spark.createDataFrame(
        [(arc, [tuple(x) for x in parts]) for arc, parts in enumerate(plan)],
        "arc int, parts array<struct<end: double, shard: int>>",
    )
    before = F.sum("bytes").over(Window.partitionBy("arc").orderBy("place", "check")) - F.col("bytes")
    placed = texts.withColumn("before", before).join(table, "arc")

    inside = F.when(F.col("bytes") > capacity / 10, F.col("draw")).otherwise(0.5)
    point = F.col("before") + inside * F.col("bytes")
    part = F.filter("parts", lambda x: x["end"] > point)
    dealt = rows.join(placed, ["place", "check"]).select(
        "doc_id", "size", "text_crc32", F.coalesce(part[0]["shard"], F.element_at("parts", -1)["shard"]).alias("shard")
    )
    return with_slots(dealt)


def with_slots(dealt: DataFrame, cell_rows: int = 2000) -> DataFrame:
    """``dealt`` with column ``slot``: its rows of each shard numbered from 0 without gaps.

    A shard's rows are numbered in cells of about ``cell_rows`` rows, each starting where the cells
    before it end, so no task has to sort a whole shard.
    """
    dealt = dealt.checkpoint()
    cells = dealt.count() // cell_rows + 1
    dealt = dealt.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)))
    counts = dealt.groupBy("shard", "cell").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count")
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    numbered = dealt.withColumn("number", number)
    starts = counts.select("shard", "cell", offset.alias("start"))
    return numbered.join(starts, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).cast("long").alias("slot")
    )


def run_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 24 shards of near-equal bytes (the law ``bytes``):
    ``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``."""
    dealt = shard(spark.read.parquet(f"{folder}/documents.parquet"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
