"""Fingerprints of whole texts by one-permutation MinHash, in built-in SQL functions.

Each shingle of five words (in lower case) is hashed once.  The top bits of the hash name one of
128 bins, and each bin keeps its smallest hash.  A bin that stays empty copies another one: it
tries bins in a random order of its own, which is the same for every text, until one is filled
(optimal densification).  Two texts then agree in a bin as often as their shingle sets overlap.

Only four low bits of each bin are stored, as one hexadecimal digit.  They are taken after mixing
the bin's number in, so that copies of one value in many bins do not agree or differ as one.  Different hashes agree
in them by chance in one of 16 bins, and :func:`likeness` corrects for that.

A text of fewer than five words is one shingle.  Null, empty and blank texts have the empty
fingerprint, which is like itself (1) and unlike every other (0).  Equal texts have equal
fingerprints; repeated rows and extra columns pass through; an empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BINS, BITS = 128, 4
TRIES = 8  # by random draws; after these, the remaining order is found by sorting
SPACE = r"[\x20\x09-\x0D]+"


def _bin(value: Column) -> Column:
    """The top seven bits of a hash, from 0 for the smallest (most negative) ones."""
    return (F.shiftright(value, 57) + BINS // 2).cast("int")


def _filled(bins: str) -> Column:
    """Two bitmaps that tell which of the 128 bins are filled."""

    def mark(half: int) -> Column:
        bit = lambda x: F.when(F.floor(_bin(x) / 64) == half, F.call_function("shiftleft", F.lit(1).cast("long"), _bin(x) % 64)).otherwise(0)
        return F.aggregate(bins, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(bit(x)))

    return F.array(mark(0), mark(1))


def _value(bins: str, filled: str, i: Column) -> Column:
    """The value of bin ``i``, or null: the filled bins before it tell its place in the sorted array."""
    low, high = F.get(filled, F.lit(0)), F.get(filled, F.lit(1))
    own = F.when(i < 64, low).otherwise(high)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), i % 64))
    before = F.bit_count(own.bitwiseAND(lower)) + F.when(i < 64, 0).otherwise(F.bit_count(low))
    return F.when(own.bitwiseAND(bit) != 0, F.get(bins, before))


def add_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint", words: int = 5) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in the new column ``into``.

    The steps are columns of their own (named after ``into``), so that none is worked out anew for
    every element of an array that refers to it.
    """
    w, s, b, m, v = (f"_{into}_{step}" for step in ("words", "shingles", "bins", "filled", "values"))
    tokens = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE), "")
    last = F.greatest(F.size(w) - words, F.lit(0))
    shingle = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)])
    first = lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))
    drawn = lambda i, k: F.get(v, F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int"))
    nearest = lambda i: F.array_min(F.transform(b, lambda x: F.struct(F.xxhash64(i, _bin(x)).alias("order"), x.alias("x"))))["x"]
    filled = lambda x, i: F.coalesce(x, *[drawn(i, k) for k in range(TRIES)], nearest(i))
    digits = F.transform(F.transform(v, filled), lambda x, i: F.hex(F.xxhash64(x, i).bitwiseAND((1 << BITS) - 1)))
    return (
        docs.withColumn(w, F.transform(tokens, lambda t: F.xxhash64(t)))
        .withColumn(s, F.when(F.size(w) > 0, F.sort_array(F.transform(F.sequence(F.lit(0), last), shingle))))
        .withColumn(b, F.filter(s, first))
        .withColumn(m, _filled(b))
        .withColumn(v, F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: _value(b, m, i)))
        .withColumn(into, F.when(F.size(w) > 0, F.lower(F.array_join(digits, ""))).otherwise(""))
        .drop(w, s, b, m, v)
    )


def likeness(one: str, other: str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints."""
    a, b = F.col(one), F.col(other)
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    chance = 1 / (1 << BITS)
    estimate = F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)


def with_next(docs: DataFrame, columns: list[str], block_rows: int = 1000) -> DataFrame:
    """``docs`` with ``next_<column>`` from the document that follows by falling ``doc_id``; the last
    is followed by the first, and null ids come last.

    The table is cut into ranges of ids at quantiles, one window partition each.  The first document
    of a range is copied to the end of the range before, so no task needs another one's rows.
    """
    rows = docs.count()
    blocks = min(math.ceil(rows / block_rows), 40_000)
    steps = [1 - i / blocks for i in range(1, blocks)]
    found = docs.agg(
        F.max("doc_id"), F.percentile_approx("doc_id", steps, max(10_000, 2 * blocks)) if steps else F.lit(None)
    ).first()
    heads = sorted({found[0], *(found[1] or [])}, reverse=True) if found[0] is not None else []
    # Heads in two layers, so that a range is found in twice the square root of their number of steps.
    width = max(1, math.isqrt(len(heads)))
    layers = [heads[i : i + width] for i in range(0, len(heads), width)] or [[]]
    number = lambda ids: F.array(*[F.lit(x) for x in ids]).cast("array<bigint>")
    not_below = lambda ids: F.size(F.filter(ids, lambda x: x >= F.col("doc_id")))
    layer = F.greatest(not_below(number([x[0] for x in layers if x])), F.lit(1)) - 1
    block = F.coalesce(layer * width + not_below(F.get(F.array(*map(number, layers)), layer)), F.lit(len(heads))) - 1
    last = max(len(heads) - 1, 0)
    placed = docs.withColumn("_block", F.when(F.col("doc_id").isNull(), last).otherwise(block))
    head = F.get(F.get(F.array(*map(number, layers)), F.expr(f"_block div {width}").cast("int")), F.col("_block") % width)
    copies = F.array(
        F.struct(F.col("_block").alias("block"), F.lit(0).alias("copy")),
        F.when((F.col("_block") > 0) & (F.col("doc_id") == head), F.struct((F.col("_block") - 1).alias("block"), F.lit(1).alias("copy"))),
        F.when(F.col("doc_id").eqNullSafe(F.lit(found[0])), F.struct(F.lit(last).alias("block"), F.lit(2).alias("copy"))),
    )
    spread = placed.withColumn("_at", F.explode(F.filter(copies, lambda x: x.isNotNull())))
    order = Window.partitionBy("_at.block").orderBy(
        (F.col("_at.copy") == 2).asc(), F.col("doc_id").desc_nulls_last(), *[F.xxhash64(c) for c in columns]
    )
    following = spread.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("_at.copy = 0").drop("_block", "_at")


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited text of it, whose second half is the beginning of the
    next document: ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(add_fingerprint(docs), ["text", "fingerprint"])
    half = F.expr("char_length(text) div 2").cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next_text", half))
    paired = paired.select("*", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited")).drop("text", "next_text")
    return add_fingerprint(paired, "edited", "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
