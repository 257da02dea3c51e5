"""Encode texts with a byte-level BPE rank file, and decode ids back to bytes.

Each distinct pre-token is handled as an array of bytes: neighbours whose joined bytes have the
lowest rank are merged, again and again, until no neighbours are in the rank map.  Decoding
joins the bytes that each id stands for, so any text comes back exactly.

Token ids are kept packed, as little-endian unsigned 32-bit integers in a binary column
(``numpy.frombuffer(ids, "<u4")`` gives the array): a quarter of the size of a JVM array of
boxed integers, and what training shards store.

Null texts encode as empty, an empty text has no ids, and null ids decode to empty bytes.  Rows
are independent: repeated rows and extra columns pass through, an empty table stays empty.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.pretokens import WordMemo, small_batches, split

NONE = 1 << 40  # above every rank


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each byte string of a vocabulary: lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The pieces that ranked merging leaves of ``word``, lowest rank first, leftmost on ties."""
    if len(word) > 100:
        return _merge_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i : i + 2], NONE) for i in range(len(word) - 1)]
    while pairs and (low := min(pairs)) < NONE:
        i = pairs.index(low)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NONE)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NONE)
    return parts


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """As :func:`merge`, in n log n steps: a heap holds the open pairs by rank and place."""
    n = len(word)
    ends, before = list(range(1, n + 1)), list(range(-1, n))  # of the piece that starts at i

    def pair(i: int) -> None:
        if i >= 0 and ends[i] < n:
            end = ends[ends[i]]
            if (rank := ranks.get(word[i:end], NONE)) < NONE:
                heapq.heappush(heap, (rank, i, ends[i], end))

    heap: list[tuple[int, int, int, int]] = []
    for i in range(n - 1):
        pair(i)
    while heap:
        _, i, middle, end = heapq.heappop(heap)
        if ends[i] != middle or ends[middle] != end:
            continue  # one side has been merged since
        ends[i], ends[middle] = end, -1
        before[end] = i
        pair(before[i])
        pair(i)
    parts, i = [], 0
    while i < n:
        parts.append(word[i : ends[i]])
        i = ends[i]
    return parts


class Encoder(WordMemo):
    """Packed ids of pre-tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __reduce__(self):
        return Encoder, (self.ranks,)

    def work(self, word: str) -> bytes:
        data = word.encode()
        rank = self.ranks.get(data)  # a word that the vocabulary holds as a whole is that token
        ids = [rank] if rank is not None else [self.ranks[piece] for piece in merge(data, self.ranks)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, split(text or "")))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of column ``text`` in the new binary column ``into``."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared.value
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return docs.withColumn(into, encoded(F.col(text)))


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ids of column ``ids`` stand for, in column ``into``."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast({rank: piece for piece, rank in ranks.items()})

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = shared.value
        for packed in batches:
            yield pd.Series(
                [b"".join(map(pieces.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in packed],
                dtype=object,
            )

    return docs.withColumn(into, decoded(F.col(ids)))


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every document: its number of tokens
    and digests of its packed ids and of the bytes they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
