r"""Find secrets in texts, and tell live-looking ones from examples by who else has them.

Patterns alone cannot tell a leaked key from the sample key of a manual.  The corpus can: a sample
is copied by many owners, while a live credential stays with one.  Every candidate is hashed, and
the distinct repositories and owners that hold it are counted over the whole corpus.  A candidate
that one owner has alone is ``live``; one that more owners share is an ``example``.

Kinds of spans:

* ``assign``: a name such as ``password`` or ``api_key``, a sign and a value of 12 characters or more
* ``access``: an access key id of 18 characters or more
* ``hex``: 16 hexadecimal digits or more
* ``live``: another run of 20 or more key characters that looks random, found with one owner only

A run looks random if 16 characters or more are left without its words, numbers and UUIDs, and in
these at least every fifth character follows the one before as it hardly does in words: a digit and
a letter, a capital that starts no word, or a rare pair of letters.  So addresses, slugs and names in
code stay.  Of drawn keys of 20 characters, some 2 or 3 in 100 look like words by chance and stay too.
In a path, only the part without plain words is taken.  Repositories are counted for the reader of
the spans; owners alone decide.

The first three stand by their form, whoever has them.  Everything runs in built-in SQL functions.
Positions are code points from 0, the end exclusive.

Null texts have no spans.  A null owner is an owner of its own.  Repeated rows get the same spans
each; extra columns pass through; an empty table stays empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.workspace import checkpoint_root

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
UUID = "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
#: Words (``video``, ``mp4``), numbers and sizes (``640x480``) between separators.
PLAIN = rf"(?<![A-Za-z0-9])(?:{UUID}|[A-Z]?[a-z]+[0-9]{{0,3}}|[A-Z]+|[0-9]+(?:x[0-9]+)?)(?![A-Za-z0-9])[+/_-]*"
#: A character that hardly follows the one before it in words.
ODD = (
    "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z](?![a-z]{2})"
    "|(?<=[jqvxzJQVXZ])[bdfghjkmnqrsvwxzBDFGHJKMNQRSVWXZ]|(?<=[bcfghjkmpqtvwxzBCFGHJKMPQTVWXZ])[jqvxzJQVXZ]"
)
#: Not before a path with a part of plain words; it looks 200 characters ahead, so that long runs take linear time.
NO_PATH = "(?![A-Za-z0-9+/_-]{0,200}(?<![A-Za-z0-9+_-])[A-Z]?[a-z]{2}[a-z_-]*(?![A-Za-z0-9+_-]))"
BARE = (
    "(?<![A-Za-z0-9+_-])((?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])"
    f"(?:{NO_PATH}[A-Za-z0-9+/_-]{{20,}}|[A-Za-z0-9+_-]{{20,}}))"
)
#: Kinds in the order of spans that start together: pattern, group that holds the value, its least length.
KINDS = {
    "assign": (ASSIGN, 1, 12),
    "access": (r"(AKIA[A-Z0-9]{14,})", 1, 18),
    "hex": (r"([0-9a-f]{16,})", 1, 16),
    "live": (BARE, 1, 20),
}
NO_SPANS = "array<struct<start: int, rank: int, end: int, value: bigint>>"
ROW = ["_row_a", "_row_b"]


def _looks_random(value: Column) -> Column:
    rest = F.regexp_replace(value, PLAIN, "")
    return (F.char_length(rest) >= 16) & (F.regexp_count(rest, F.lit(ODD)) * 5 >= F.char_length(rest))


def _spans(rank: int, pattern: str, group: int, least: int) -> Column:
    """All matches of a kind in column ``text``, leftmost first and without overlap.

    SQL functions return matched strings but no places.  So each match is taken together with the
    text before it, from the end of the match before, and the lengths add up to the places.
    """
    step = F.lit(rf"(?s)\G(.*?)({pattern})")
    parts = [F.regexp_extract_all("text", step, F.lit(i)) for i in (1, 2, 2 + group)]
    pieces = F.arrays_zip(*[p.alias(n) for p, n in zip(parts, ("gap", "match", "value"), strict=True)])

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["match"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.xxhash64(piece["value"]).alias("value")
        )
        fits = F.char_length(piece["value"]) >= least
        fits = fits & _looks_random(piece["value"]) if pattern == BARE else fits
        kept = F.when(fits, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(NO_SPANS)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.col("text").rlike(pattern), found).otherwise(none)


def _row_key(repository: str, owner: str) -> list[Column]:
    """128 bits that tell rows apart by repository, owner and text."""
    return [F.xxhash64(F.lit(i), F.col(repository), F.lit(i), F.col(owner), F.lit(i), F.col("text")).alias(ROW[i]) for i in (0, 1)]


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", most_owners: int = 1) -> DataFrame:
    """Rows ``(doc_id, _row_a, _row_b, spans)`` for every row of ``docs``; ``spans`` are structs
    ``(start, kind, end, owners, repositories, live)`` in order of start and kind.

    ``repository`` and ``owner`` name the columns that say where a text lies and whose it is.
    """
    checkpoint_root(docs.sparkSession)
    every = reduce(F.concat, [_spans(rank, *kind) for rank, kind in enumerate(KINDS.values())])
    found = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), *_row_key(repository, owner), every.alias("spans"))
    found = found.checkpoint()

    single = found.where(F.size("spans") > 0).withColumn("span", F.explode("spans"))
    per_place = single.select("span.value", "owner", "repository").distinct()
    per_owner = per_place.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    spread = spread.checkpoint()  # so that the join below deals out both sides, and can split a widely copied value

    names = F.array(*map(F.lit, KINDS))
    judged = (
        single.select(*ROW, "span.*")
        .join(spread, "value")
        .withColumn("live", F.col("owners") <= most_owners)
        .where(F.col("live") | (F.col("rank") < len(KINDS) - 1))
    )
    span = F.struct("start", "rank", F.get(names, F.col("rank")).alias("kind"), "end", "owners", "repositories", "live")
    whole = judged.groupBy(*ROW).agg(F.sort_array(F.collect_set(span)).alias("spans"))
    return found.drop("spans", "repository", "owner").join(whole, ROW, "left").withColumn("spans", _without_repeats())


def _without_repeats() -> Column:
    """Drop ``live`` spans that overlap a span of another kind: they are the same secret."""
    last = len(KINDS) - 1
    other = lambda x: F.exists("spans", lambda y: (y["rank"] < last) & (y["start"] < x["end"]) & (x["start"] < y["end"]))
    return F.coalesce(F.filter("spans", lambda x: (x["rank"] < last) | ~other(x)), F.array())


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", **places) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; texts without secrets stay as they are.

    What more than one owner has is no secret, whatever its form: order numbers, checksums and the sample
    keys of manuals stay.
    """
    found = find_secrets(docs, **places).withColumn("spans", F.filter("spans", lambda span: span["live"]))
    found = found.where(F.size("spans") > 0).select(*ROW, F.col("spans").alias("_spans")).dropDuplicates(ROW)

    def add(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        text = F.when(span["start"] >= state["at"], F.concat(state["text"], before, F.lit(mask))).otherwise(state["text"])
        return F.struct(text.alias("text"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.char_length("text")))
    masked = F.aggregate("_spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), add, rest)
    keyed = docs.select("*", *_row_key(places.get("repository", "doc_id"), places.get("owner", "source")))
    joined = keyed.join(found, ROW, "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live)``, with the
    spans written as ``kind:start:end``, and a digest of those that stand by their form alone."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda x: x["kind"] != "live")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"),
    )
