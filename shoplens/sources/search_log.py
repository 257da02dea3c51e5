"""The raw search log: tab-separated text lines, one search per line.

Fields are ``time, user, query, rank, click order, url``; only the query (third field)
and the user (second field) are used.  A line with fewer than three fields, or with an
empty query, is kept and flagged instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import QUERY_FIELD, USER_FIELD, split_field
from shoplens.sources.tables import check_schema


#: Lines end here and nowhere else: a carriage return belongs to the field it stands in.
LINE_END = "\n"


def read_search_log(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Log lines from ``path`` as a one-column ``value`` DataFrame.

    ``fmt="text"`` reads a folder (or glob) of plain text files, one line per row;
    ``fmt="parquet"`` reads a table that already holds the lines in a ``value`` column.
    """
    if fmt == "text":
        return spark.read.option("lineSep", LINE_END).text(path)
    return check_schema(spark.read.format(fmt).load(path), "search_log")


def parse_search_log(log: DataFrame) -> DataFrame:
    """One row per line: the line, its query field (NULL when absent) and a validity flag."""
    term = split_field("value", QUERY_FIELD)
    return log.select("value", term.alias("term")).withColumn(
        "valid", F.col("term").isNotNull() & (F.col("term") != F.lit(""))
    )


def log_user(value: str = "value"):
    """The user field of a log line, NULL when absent."""
    return split_field(value, USER_FIELD)
