"""Documents: reading and writing keyed records in a search index or a folder.

A live search index is reached through its Spark connector by passing the connector's
format name (for example ``org.elasticsearch.spark.sql``) and its options; the
document id column is handed to the connector as ``es.mapping.id`` so that a rerun
replaces documents instead of adding copies, and the index is created when absent.
A folder target takes any Spark file format (JSON lines by default) and is written with
``overwrite``: the folder is created when absent and a rerun, or a restart after a
failed run, replaces the previous documents, so each id is present once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_FORMATS = ("json", "parquet", "orc", "avro")
INDEX_FORMAT = "org.elasticsearch.spark.sql"


def write_documents(
    df: DataFrame,
    target: str,
    id_column: str,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> str:
    """Write one document per row of ``df``, keyed by ``id_column``; return ``target``.

    Rows must be unique on ``id_column``.  For an index the connector upserts by id; for
    a folder the whole set is replaced atomically per file commit.
    """
    opts = dict(options or {})
    if fmt in FILE_FORMATS:
        df.write.mode("overwrite").format(fmt).options(**opts).save(target)
    else:
        opts = {"es.mapping.id": id_column, "es.index.auto.create": "true", "es.write.operation": "index"} | opts
        df.write.mode("append").format(fmt).options(**opts).save(target)
    return target


def delete_documents(
    ids: DataFrame, target: str, id_column: str, fmt: str = INDEX_FORMAT, options: dict[str, str] | None = None
) -> None:
    """Remove the documents of an index whose ids are in column ``id_column`` of ``ids``."""
    opts = {"es.mapping.id": id_column, "es.write.operation": "delete"} | (options or {})
    ids.select(id_column).write.mode("append").format(fmt).options(**opts).save(target)


def read_documents(
    spark: SparkSession,
    target: str,
    schema: T.StructType | None = None,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan all documents of a folder or index, typed by ``schema`` when given."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target)


def decode_documents(docs: DataFrame, schema: T.StructType, body: str = "body", id_column: str = "doc_id") -> DataFrame:
    """Loose JSON documents as typed records: ``id_column`` plus the fields of ``schema``.

    Fields that are absent or do not fit their type are NULL; a body that is not JSON
    gives a row of NULL fields instead of failing the job.
    """
    parsed = F.from_json(F.col(body), schema, {"mode": "PERMISSIVE"})
    return docs.select(F.col(id_column), parsed.alias("__doc")).select(id_column, "__doc.*")


def search_documents(docs: DataFrame, condition, id_column: str = "doc_id") -> DataFrame:
    """Documents meeting ``condition`` (a Column predicate) as ``(id, json)`` pairs, the
    JSON being the whole document row."""
    fields = [c for c in docs.columns if c != id_column]
    return docs.where(condition).select(
        F.col(id_column), F.to_json(F.struct(*[F.col(c) for c in fields])).alias("json")
    )


def _fingerprint_columns(columns: list[str]):
    h = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(2**31))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("checksum")]


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum of all column values.

    Two DataFrames with the same multiset of rows have the same fingerprint; it costs one
    pass and a global aggregate, without shuffling rows.
    """
    row = df.agg(*_fingerprint_columns(df.columns)).first()
    return int(row["rows"]), int(row["checksum"])


def write_documents_checked(
    df: DataFrame,
    target: str,
    id_column: str,
    schema: T.StructType,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write documents, read them back with ``schema`` and check they are the rows written.

    The written rows are fingerprinted while they are written (an observed metric of
    the write job), so the check costs one extra scan of the written documents only.
    An index may hold documents of other ids from before; only those written are compared.
    Returns these documents as read back.
    """
    observation = Observation()
    write_documents(df.observe(observation, *_fingerprint_columns(df.columns)), target, id_column, fmt, options)
    back = read_documents(df.sparkSession, target, schema, fmt, options).select(*df.columns)
    if fmt not in FILE_FORMATS:
        back = back.join(df.select(id_column), id_column, "left_semi").select(*df.columns)
    wrote = (int(observation.get["rows"]), int(observation.get["checksum"]))
    found = fingerprint(back)
    if wrote != found:
        raise RuntimeError(f"documents read back differ from those written: {found} != {wrote}")
    return back
