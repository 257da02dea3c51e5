"""Align two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut the same bytes, a space and the text.  Where a token of each ends at the same byte,
a group of tokens closes.  Two tokens are linked wherever their bytes overlap; how often two ids are
linked in the whole corpus tells which ids correspond.

The work runs on Arrow columns.  Lists of tokens are flattened and keep their document as parent index;
cumulative sums of token lengths, restarted at each document, give the byte at which a token ends; an
outer hash join on (document, end) brings both tokenizers' borders together.  Between two borders lies
exactly one link, whose tokens are the next to end.  Each task adds up its links per pair of ids before
Spark merges these partial counts.  The most frequent pairs, a bounded number, are sent to all workers
to look counts up; the links of all rarer pairs get theirs by a join.

Tokenizer A is byte-level BPE given by its ranks, B a sentencepiece model that adds the leading space,
changes no character and has no piece that runs on into the next word.  Strings of special tokens are
plain text.  Null and empty texts have no tokens, nor do texts whose tokens do not add up to the text
(those holding U+2581, which B takes for a space).  Repeated rows each get their result, texts of any length are aligned whole,
columns other than the id and the text are not used, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.byte_bpe import read_ranks
from shoplens.llm.pretokens import PATTERN, WordMemo, batches_of
from shoplens.operators.workspace import new_run_folder

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links_a array<int>, links_b array<int>"
SPACE = "▁"
ROWS = 500  # documents at a time in a Python worker

#: Words with the white space before them.  Tokens of neither tokenizer reach over such a border.
words = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*").findall


def _piece_bytes(piece: str) -> bytes:
    return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace(SPACE, " ").encode()


class TokenPairs(WordMemo):
    """Token ids (packed 32-bit integers) of a word by both tokenizers; None if they do not add up to it."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        super().__init__(room=200_000)
        self.ranks, self.model = ranks, model
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("pieces that run on into the next word are not supported")
        self.b_bytes = list(map(_piece_bytes, pieces))
        if self["  a  B "] is None:
            raise ValueError("a model that changes white space or letters is not supported")
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype="i8")
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))

    def __reduce__(self):
        return TokenPairs, (self.ranks, self.model)

    def work(self, word: str) -> tuple[bytes, bytes] | None:
        b = self.b.encode(word[1:]) or [self.b.piece_to_id(SPACE)]  # the library adds no space to an empty text
        if b"".join(map(self.b_bytes.__getitem__, b)) != word.encode():
            return None
        return np.array(self.a.encode_ordinary(word), "<i4").tobytes(), np.array(b, "<i4").tobytes()

    def tokens(self, texts: list[str | None]) -> tuple[pa.ListArray, pa.ListArray]:
        """Both tokenizers' ids of each text."""
        packed = []
        for text in texts:
            pairs = list(map(self.__getitem__, words(" " + text))) if text else []
            pairs = [] if None in pairs else pairs
            packed.append((b"".join([p[0] for p in pairs]), b"".join([p[1] for p in pairs])))
        return tuple(_lists([p[side] for p in packed]) for side in (0, 1))


def _lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def _borders(tokens: pa.ListArray, sizes: np.ndarray, name: str) -> pa.Table:
    """The document and byte at which each token ends, as one number, and the token's id."""
    ids, parents = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    running = pc.cumulative_sum(pc.take(pa.array(sizes), ids))
    before = pc.take(pa.concat_arrays([pa.array([0]), running]), tokens.offsets[:-1])
    ends = pc.subtract(running, pc.take(before, parents))
    return pa.table({"border": pc.add(pc.shift_left(pc.cast(parents, pa.int64()), 32), ends), name: ids})


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Join runs of strings; run i ends before ``ends[i]``."""
    starts = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(starts, values), separator)


def align_tokens(a: pa.ListArray, b: pa.ListArray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> dict[str, pa.Array]:
    """Groups and links of documents whose tokens by A and B add up to the same bytes."""
    meet = _borders(a, a_sizes, "a").join(_borders(b, b_sizes, "b"), "border", join_type="full outer", use_threads=False)
    meet = meet.sort_by("border").combine_chunks()
    document = pc.shift_right(meet["border"], 32).to_numpy()
    has_a, has_b = meet["a"].is_valid().to_numpy(), meet["b"].is_valid().to_numpy()
    closes = has_a & has_b
    every = np.arange(1, len(a) + 1)
    link_ends = np.searchsorted(document, every)
    group_ends = np.searchsorted(document[closes], every)
    sides = [
        _joined(pc.cast(pc.list_flatten(side), pa.string()), np.flatnonzero(closes[has]) + 1, ",")
        for side, has in ((a, has_a), (b, has_b))
    ]
    offsets = pa.array(np.concatenate([[0], link_ends]), pa.int32())
    links = [pa.ListArray.from_arrays(offsets, pc.fill_null_backward(meet[c]).combine_chunks()) for c in "ab"]
    return {
        "n_a": pc.cast(pc.list_value_length(a), pa.int64()),
        "n_b": pc.cast(pc.list_value_length(b), pa.int64()),
        "n_groups": pa.array(np.diff(group_ends, prepend=0), pa.int64()),
        "groups": _joined(pc.binary_join_element_wise(*sides, "|"), group_ends, ";"),
        "links_a": links[0],
        "links_b": links[1],
    }


def align(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """Each document's groups, written as ``a1,a2|b1;a3|b2,b3`` in order, and the ids of its links."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenPairs(ranks, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value
        for batch in batches:
            a, b = pairs.tokens(batch.column("text").to_pylist())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **align_tokens(a, b, pairs.a_sizes, pairs.b_sizes)})

    return docs.select("doc_id", "text").mapInArrow(aligned, ALIGNED)


def _pairs(batch: pa.RecordBatch) -> pa.Array:
    """Each link's two ids as one number."""
    a, b = (pc.cast(pc.list_flatten(batch.column(c)), pa.int64()) for c in ("links_a", "links_b"))
    return pc.add(pc.shift_left(a, 32), b)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: how many links hold two ids, and whether no other id has more with this B id."""

    def added(parts: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(parts).group_by("pair", use_threads=False).aggregate([("count", "sum")])
        return sums.rename_columns(["count" if name == "count_sum" else name for name in sums.column_names])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            pairs = _pairs(batch)
            parts.append(pa.table({"pair": pairs, "count": pa.array(np.ones(len(pairs), "i8"))}))
            waiting += len(pairs)
            if waiting > 4_000_000:
                parts, waiting = [added(parts)], 0
        if parts:
            yield from added(parts).select(["pair", "count"]).to_batches(100_000)

    links = aligned.select("links_a", "links_b").mapInArrow(partial, "pair long, count long")
    with batches_of(aligned.sparkSession, ROWS):
        counts = links.groupBy("pair").agg(F.sum("count").alias("count")).checkpoint()
    b = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    highest = counts.groupBy(b).agg(F.max("count").alias("highest"))
    return counts.withColumn("b", b).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def _frequent(counts: DataFrame, room: int) -> pa.Table:
    """The most frequent pairs, at most ``room``: all those from some count on."""
    step = F.floor(F.log2("count") * 8)
    threshold, held = None, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("pairs")).orderBy(F.desc("step")).collect():
        held += row.pairs
        if held > room:
            break
        threshold = row.step
    return counts.where(step >= threshold if threshold is not None else F.lit(False)).toArrow()


def weigh_links(aligned: DataFrame, counts: DataFrame, room: int = 500_000) -> DataFrame:
    """``aligned`` (with a distinct number ``row``) with ``n_links``, and over its links ``count_sum``, the sum
    of their pairs' counts, and ``n_best``, how many of them are the best of their B id."""
    table = _frequent(counts, room)
    shared = aligned.sparkSession.sparkContext.broadcast(table)
    kept = [c for c in aligned.columns if not c.startswith("links_")]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.combine_chunks()
        held = known["pair"].combine_chunks() if len(known) else pa.array([], pa.int64())
        count, best = np.append(known["count"].to_numpy(), 0), np.append(known["best"].to_numpy(), False)
        for batch in batches:
            pairs, ends = _pairs(batch), batch.column("links_a").offsets.to_numpy()
            ends = ends - ends[0]
            place = pc.fill_null(pc.index_in(pairs, held), len(held)).to_numpy()
            rare = place == len(held)

            def summed(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values, dtype="i8"))[ends])

            rest = pa.array(np.append(0, np.cumsum(rare))[ends], pa.int32())
            columns = {name: batch.column(name) for name in kept}
            columns |= {"n_links": np.diff(ends).astype("i8"), "count_sum": summed(count[place]), "n_best": summed(best[place])}
            yield pa.record_batch({**columns, "rest": pa.ListArray.from_arrays(rest, pairs.filter(pa.array(rare)))})

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)
    found = aligned.mapInArrow(looked_up, f"{schema}, n_links long, count_sum long, n_best long, rest array<long>")
    with batches_of(aligned.sparkSession, ROWS):
        found = found.checkpoint()
    rare = found.select("row", F.explode("rest").alias("pair")).join(counts, "pair").groupBy("row")
    rare = rare.agg(F.sum("count").alias("rare_sum"), F.count_if("best").alias("rare_best"))
    return found.join(rare, "row", "left").select(
        *kept,
        "n_links",
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
    )


def run_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of the byte-level and the piece tokenizer align: numbers of tokens, groups and
    links, how many links are their B id's best, and a digest of the groups."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    numbered = align(spark.read.parquet(f"{folder}/documents.parquet"), ranks, model).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "links_a", "links_b"
    )
    stored = f"{new_run_folder(spark, 'alignment')}/links"
    with batches_of(spark, ROWS):
        numbered.write.option("compression", "zstd").parquet(stored)
    aligned = spark.read.parquet(stored)
    return weigh_links(aligned, count_pairs(aligned).checkpoint()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
