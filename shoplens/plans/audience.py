"""User documents and audiences: decoding, searching, exporting and selecting members.

Audience selection is a filter built from ``Column`` predicates, so simple range
conditions on plain columns reach a Parquet scan as pushed filters; word matching runs
inside Spark on lower-cased word arrays.  Exports write one document per key and read
the documents back to check them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.json_fields import decode_user, integer_field, parse_body, string_field
from shoplens.functions.text import word_match
from shoplens.operators.workspace import lasting_folder
from shoplens.plans.tags import TAG_SCHEMA, read_member_tags
from shoplens.sources.documents import write_documents_checked
from shoplens.sources.tables import read_tables

USER_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)


def decode_user_docs(docs: DataFrame) -> DataFrame:
    """Each document as a typed record: validity, ``name`` (a JSON string) and ``age``."""
    return docs.select("doc_id", decode_user("body").alias("u")).select("doc_id", "u.valid", "u.name", "u.age")


def any_of(predicates: Sequence[Column]) -> Column:
    """OR of the predicates, NULL-safe: a NULL predicate counts as false."""
    if not predicates:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(p, F.lit(False)) for p in predicates])


def all_of(predicates: Sequence[Column]) -> Column:
    if not predicates:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.coalesce(p, F.lit(False)) for p in predicates])


def audience_search(
    docs: DataFrame,
    word: str = "Eric",
    field: str = "age",
    low: int = 30,
    high: int = 40,
    word_field: str = "name",
) -> DataFrame:
    """Raw documents whose ``word_field`` shares a word with ``word`` OR whose integer
    ``field`` lies in ``[low, high]``.  Bodies that are not JSON objects never match."""
    doc = parse_body("body")
    name = string_field(doc, word_field)
    value = integer_field(doc, field)
    return docs.where(any_of([word_match(name, word), value.between(low, high)])).select("doc_id", "body")


def user_records(docs: DataFrame) -> DataFrame:
    """Typed ``(doc_id, name, age)`` of the documents whose body is a JSON object."""
    return decode_user_docs(docs).where("valid").select("doc_id", "name", "age")


def select_audience(
    table: DataFrame,
    words: Mapping[str, str] | None = None,
    ranges: Mapping[str, tuple] | None = None,
    contains: Mapping[str, object] | None = None,
    match: str = "any",
) -> DataFrame:
    """Rows of ``table`` meeting caller-given conditions.

    ``words``: column -> word, true when the column's text shares a word with it;
    ``ranges``: column -> (low, high), inclusive, either bound may be None;
    ``contains``: array column -> value the array must hold.
    ``match="any"`` keeps rows meeting at least one condition, ``"all"`` rows meeting all.
    """
    preds: list[Column] = []
    for column, word in (words or {}).items():
        preds.append(word_match(F.col(column).cast("string"), word))
    for column, (low, high) in (ranges or {}).items():
        c = F.col(column)
        if low is not None and high is not None:
            preds.append(c.between(low, high))
        elif low is not None:
            preds.append(c >= low)
        elif high is not None:
            preds.append(c <= high)
    for column, value in (contains or {}).items():
        preds.append(F.array_contains(F.col(column), value))
    combine = any_of if match == "any" else all_of
    return table.where(combine(preds))


def audience_from_tags(tags: DataFrame, **conditions) -> DataFrame:
    """Members of the tag table meeting the conditions of :func:`select_audience`."""
    return select_audience(tags, **conditions)


def export_tags(
    tags: DataFrame, target: str, fmt: str = "json", options: dict[str, str] | None = None
) -> DataFrame:
    """Write the tag table as one document per member (document id ``member_id``) to an
    index or folder, and return the documents read back after checking them."""
    return write_documents_checked(tags, target, "member_id", TAG_SCHEMA, fmt, options)


# ---- runners over a folder of tables -------------------------------------------------


def run_decode_user_docs(spark: SparkSession, folder: str) -> DataFrame:
    return decode_user_docs(*read_tables(spark, folder, "user_docs"))


def run_audience_search(spark: SparkSession, folder: str) -> DataFrame:
    return audience_search(*read_tables(spark, folder, "user_docs"))


def run_write_user_docs(spark: SparkSession, folder: str, target: str | None = None, fmt: str = "json") -> DataFrame:
    """Write the typed user records keyed by ``doc_id`` and return them as read back.

    Without a ``target`` they go to one folder of the job, whose documents each run replaces.
    """
    records = user_records(*read_tables(spark, folder, "user_docs"))
    return write_documents_checked(
        records, target or lasting_folder(spark, "user_docs"), "doc_id", USER_SCHEMA, fmt
    )


def run_member_tags_export(spark: SparkSession, folder: str, target: str | None = None, fmt: str = "json") -> DataFrame:
    """Build the tag table, write one document per member and return the documents read back.

    Without a ``target`` they go to one folder of the job, whose documents each run replaces.
    """
    return export_tags(read_member_tags(spark, folder), target or lasting_folder(spark, "member_tags"), fmt)


def run_audience_from_tags(spark: SparkSession, folder: str) -> DataFrame:
    """A campaign audience: repeat buyers (2 to 10 orders) who also paid for recharge coupons."""
    tags = read_member_tags(spark, folder)
    return audience_from_tags(
        tags,
        ranges={"order_count": (2, 10), "charge_money": (0.01, None)},
        match="all",
    )


# ---- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------------

AUDIENCE_SEARCH_SQL = r"""
WITH d AS (
  SELECT doc_id, body, try(json(body)) AS j FROM user_docs
), f AS (
  SELECT doc_id, body,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
    CASE WHEN json_type(j) <> 'OBJECT' THEN NULL
         WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.age' AS INTEGER)
         WHEN json_type(j, '$.age') = 'DOUBLE' AND try_cast(j ->> '$.age' AS DOUBLE) = floor(try_cast(j ->> '$.age' AS DOUBLE))
           THEN try_cast(try_cast(j ->> '$.age' AS DOUBLE) AS INTEGER)
         WHEN json_type(j, '$.age') = 'VARCHAR' AND regexp_full_match(j ->> '$.age', '[+-]?[0-9]+')
           THEN try_cast(j ->> '$.age' AS INTEGER)
    END AS age
  FROM d
)
SELECT doc_id, body FROM f
WHERE list_has_any(
        list_filter(regexp_split_to_array(lower(name), '[^\p{L}\p{Nd}]+'), lambda w: w <> ''),
        ['eric'])
   OR age BETWEEN 30 AND 40
"""
