"""Search-term rankings over the raw search log.

A term is the log line's third tab-separated field taken whole and byte-exact; lines
without one are skipped.  Counting is a hash aggregate on the term with map-side
partial aggregation, so a query that makes up a tenth of the log (or a third) is
pre-counted inside every map task and crosses the shuffle as one row per task.  Top-k
results use ``orderBy(...).limit(k)``, which plans as a per-partition top-k merged on
one task (``TakeOrderedAndProject``), never a full sort; the per-day ranking uses a
row-number filter that Spark turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import dates as D
from shoplens.operators.distinct import approx_distinct_by
from shoplens.operators.workspace import checkpoint_root, new_run_folder
from shoplens.plans.datejobs import log_time_text
from shoplens.plans.trends import AS_OF, date_lit
from shoplens.sources.search_log import log_user, parse_search_log
from shoplens.sources.tables import read_table

TOP_K = 10


def _ranked(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(F.desc("count"), F.asc("term")).limit(k)


def valid_terms(log: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Terms of the lines that have one.  With ``observation``, the number of lines and of
    lines without a term are recorded as the job runs, without another pass."""
    parsed = parse_search_log(log)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(~F.col("valid"), 1)).alias("lines_without_term"),
        )
    return parsed.where("valid")


def term_counts(log: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Lines per term over the whole log, repeats counting."""
    return valid_terms(log, observation).groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def hot_terms(log: DataFrame, k: int = TOP_K, observation: Observation | None = None) -> DataFrame:
    """The ``k`` most frequent terms, ties by term in code-point order."""
    return _ranked(term_counts(log, observation), k)


def deliver_hot_terms(log: DataFrame, target: str, k: int = TOP_K) -> DataFrame:
    """:func:`hot_terms`, with the log's quality written to ``target`` as a JSON document.

    The document holds ``lines`` and ``lines_without_term``, counted in the pass that counts the terms.
    """
    spark = log.sparkSession
    checkpoint_root(spark)
    quality = Observation()
    terms = hot_terms(log, k, quality).checkpoint()
    found = quality.get
    report = [(found["lines"], found["lines_without_term"])]
    spark.createDataFrame(report, "lines long, lines_without_term long").coalesce(1).write.mode("overwrite").json(target)
    return _ranked(terms, k)


def log_top_lines(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` greatest raw lines in code-point order, repeats kept."""
    return log.select("value").orderBy(F.desc("value")).limit(k)


def term_days(log: DataFrame) -> DataFrame:
    """``(day, term)`` per valid line; ``day`` is the date of the line's time field when
    its layout has a year, month and day, else NULL.

    Rows without a day are kept and left out by conditional counts downstream: a filter
    on the parsed day would be pushed below the parsing projections and evaluate the
    whole parse inside the scan's filter.
    """
    full_dates = D.styles_with("yMd")
    lines = valid_terms(log).select("term", log_time_text().alias("t"))
    return D.with_normalized_dates(lines, "t", full_dates).select(F.to_date("parsed").alias("day"), "term")


def hot_terms_by_day(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent terms of each log day with their rank, ties by term."""
    counts = (
        term_days(log)
        .groupBy("day", "term")
        .agg(F.count(F.when(F.col("day").isNotNull(), 1)).alias("count"))
        .where(F.col("count") > 0)
    )
    order = Window.partitionBy("day").orderBy(F.desc("count"), F.asc("term"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("day", "term", "count", F.col("rank").cast("int").alias("rank"))
    )


def rising_terms(log: DataFrame, as_of: dt.date = AS_OF, k: int = 20, period_days: int = 7) -> DataFrame:
    """Terms whose line count grew most from the previous to the last period before ``as_of``."""
    split = date_lit(as_of - dt.timedelta(days=period_days))
    start = date_lit(as_of - dt.timedelta(days=2 * period_days))
    day = F.col("day")
    # Lines of other days fall into one group without a term, before anything is shuffled.
    recent = F.when((day >= start) & (day < date_lit(as_of)), F.col("term"))
    counts = term_days(log).groupBy(recent.alias("term")).agg(
        F.count(F.when((day >= start) & (day < split), 1)).alias("previous_count"),
        F.count(F.when((day >= split) & (day < date_lit(as_of)), 1)).alias("current_count"),
    )
    return (
        counts.where(F.col("current_count") > 0)
        .withColumn("increase", F.col("current_count") - F.col("previous_count"))
        .orderBy(F.desc("increase"), F.asc("term"))
        .limit(k)
    )


def approx_heavy_terms(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Terms that make up at least ``share`` of the valid lines, with their counts.

    Counts are exact (a hash aggregate is as cheap as a sketch here and needs no error
    budget).  The per-term counts are checkpointed to the shared checkpoint folder, so the
    log is scanned once: the number of valid lines is the sum of the counts, and the
    threshold filter reads the checkpointed counts.
    """
    checkpoint_root(log.sparkSession)
    counts = term_counts(log).checkpoint(eager=True)
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(share * total))


def approx_distinct_searchers(log: DataFrame, k: int = 100) -> DataFrame:
    """For the ``k`` most searched terms (exact), an estimate of their distinct users.

    The top ``k`` terms are computed first and brought to the driver (``k`` rows, a
    bound set by the caller); only the lines of those terms then feed a sketch per
    term, so sketch memory is bounded by ``k`` and not by the number of distinct terms.
    """
    spark = log.sparkSession
    top = hot_terms(log, k).collect()
    ranked = spark.createDataFrame([(r["term"], r["count"]) for r in top], "term string, lines bigint")
    lines = (
        valid_terms(log)
        .where(F.col("term").isin([r["term"] for r in top]))
        .select("term", log_user().alias("user"))
    )
    users = approx_distinct_by(lines, ["term"], F.when(F.col("user") != "", F.col("user")), "users")
    return ranked.join(users, "term", "left").select(
        "term", "lines", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )


# ---- runners over a folder of tables -------------------------------------------------


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_log")


def run_parse_search_log(spark: SparkSession, folder: str) -> DataFrame:
    return parse_search_log(_log(spark, folder))


def run_hot_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The hottest terms of a log table or, for a folder ``text:<path>``, of text files; the numbers of
    lines with and without a term go to a document under the checkpoint folder."""
    return deliver_hot_terms(_log(spark, folder), new_run_folder(spark, "hot_terms"))


def run_log_top_lines(spark: SparkSession, folder: str) -> DataFrame:
    return log_top_lines(_log(spark, folder))


def run_hot_terms_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return hot_terms_by_day(_log(spark, folder))


def run_rising_terms(spark: SparkSession, folder: str) -> DataFrame:
    return rising_terms(_log(spark, folder))


def run_approx_heavy_terms(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_terms(_log(spark, folder))


def run_approx_distinct_searchers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_searchers(_log(spark, folder))


# ---- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------------

PARSE_SEARCH_LOG_SQL = """
SELECT value, string_split(value, chr(9))[3] AS term,
       coalesce(string_split(value, chr(9))[3] <> '', false) AS valid
FROM search_log
"""

HOT_TERMS_SQL = """
SELECT term, count(*)::BIGINT AS count FROM (
  SELECT string_split(value, chr(9))[3] AS term FROM search_log
) WHERE term IS NOT NULL AND term <> '' GROUP BY term ORDER BY count DESC, term LIMIT 10
"""

LOG_TOP_LINES_SQL = """
SELECT value FROM search_log ORDER BY value DESC LIMIT 10
"""
