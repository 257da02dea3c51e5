"""Exact top-k co-occurring pairs without enumerating every pair of every basket.

A pair can occur together in at most as many baskets as its rarer item occurs in.  So
once some ``k`` pairs are known to reach a count ``T``, only items found in at least
``T`` baskets can form a pair of the final top ``k``; every other item is pruned before
any pair is formed.  The search starts from the most frequent items, measures ``T``
among their pairs and, if ``T`` admits items outside that start set, repeats once with
all items of frequency at least ``T``.  A larger candidate set can only raise the
``k``-th count, so the second pass is final.  Ties at the boundary are kept exact
because a pruned item's pairs count strictly less than ``T``.

Only pairs of candidate items inside one basket are formed, as a self-join on the
basket key; the number of pairs per basket is bounded by the candidate set, not by the
basket's size.  Two scalar results (the start threshold and ``T``) are collected to
the driver; nothing else is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.workspace import checkpoint_root


def item_frequencies(baskets: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct baskets per item, ``(item, n)``."""
    return baskets.groupBy(item).agg(F.count(F.lit(1)).alias("n"))


def _pair_counts(baskets: DataFrame, candidates: DataFrame, basket: str, item: str) -> DataFrame:
    kept = baskets.join(candidates.select(item), item, "left_semi")
    a = kept.select(F.col(basket), F.col(item).alias("item_a"))
    b = kept.select(F.col(basket), F.col(item).alias("item_b"))
    return (
        a.join(b, basket)
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("together"))
    )


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The top ``k`` pairs, checkpointed so that inspecting them does not recompute the join."""
    checkpoint_root(pairs.sparkSession)
    return pairs.orderBy(F.desc("together"), F.asc("item_a"), F.asc("item_b")).limit(k).checkpoint(eager=True)


def top_pairs(baskets: DataFrame, basket: str, item: str, k: int, start_items: int | None = None) -> DataFrame:
    """The ``k`` item pairs found together in the most baskets, exactly.

    ``baskets`` holds distinct ``(basket, item)`` rows with non-null items.  Returns
    ``(item_a, item_b, together)`` with ``item_a < item_b``, ordered by ``together``
    descending, then ``item_a`` and ``item_b`` ascending.
    """
    checkpoint_root(baskets.sparkSession)
    baskets = baskets.checkpoint()
    freq = item_frequencies(baskets, basket, item)
    m = start_items or max(64, 4 * math.isqrt(2 * k) + 4)
    start = freq.orderBy(F.desc("n")).limit(m).agg(F.min("n")).first()[0]
    if start is None:
        return _ranked(_pair_counts(baskets, freq, basket, item), k)
    top = _ranked(_pair_counts(baskets, freq.where(F.col("n") >= start), basket, item), k)
    found, kth = top.agg(F.count(F.lit(1)), F.min("together")).first()
    if start <= 1 or (found >= k and kth >= start):
        return top
    threshold = kth if found >= k else 1
    return _ranked(_pair_counts(baskets, freq.where(F.col("n") >= threshold), basket, item), k)
