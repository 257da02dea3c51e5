"""Writers for report results: JSON lines, read back with their declared schema.

The dashboard reports are delivered as one JSON object per row.  Writing goes through
Spark's file commit protocol, so a rerun with ``mode="overwrite"`` replaces a previous
delivery instead of appending to it, and a failed task is retried without leaving
partial files in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# JSON text options that keep NULL fields and every microsecond of a timestamp, so a row
# turned into text and back is unchanged, and equal texts mean equal rows.
EXACT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def report_json(df: DataFrame) -> DataFrame:
    """One JSON object text per report row in column ``value``; NULL fields are left out."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as JSON lines under ``path`` and return the path."""
    df.write.mode(mode).json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines written by :func:`write_json_lines` back with the given schema."""
    return spark.read.schema(schema).json(path)


def deliver_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON lines and return the delivered rows, read back and typed."""
    write_json_lines(df, path)
    return read_json_lines(df.sparkSession, path, df.schema).select(*df.columns)
