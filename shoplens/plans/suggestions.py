"""Suggestions beside a search box: what the same people also searched, and likely misspellings.

Terms are those of :mod:`shoplens.plans.search`: the third field of a log line, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.workspace import checkpoint_root
from shoplens.plans.search import term_counts, valid_terms
from shoplens.sources.search_log import log_user
from shoplens.sources.tables import read_table


def related_searches(log: DataFrame, k: int = 5, min_users: int = 2, most_terms: int = 200) -> DataFrame:
    """For each term, the ``k`` other terms that most of its users also searched, at least ``min_users``.

    Pairs are formed within each user's terms, but only for users with up to ``most_terms`` of them.  A
    crawler that searched everything would form all pairs there are.  The terms of such heavy users are
    put into classes instead: terms that exactly the same heavy users searched.  Two classes share the
    same heavy users whichever of their terms are taken, so a term without other common users can only be
    among the best ``k`` if it is one of the first ``k + 1`` of its class in the order of names.  So every
    class offers that few candidates, and the counts stay exact.

    Terms have numbers on the way, as pairs of texts would be most of what is moved.
    """
    checkpoint_root(log.sparkSession)
    searched = valid_terms(log).select(log_user().alias("user"), "term").where("user <> ''").distinct().checkpoint()
    # A term with fewer users than asked for is related to nothing.  The others are numbered in the order of names.
    common = searched.groupBy("term").agg(F.count("*").alias("users")).where(F.col("users") >= min_users)
    names = common.select("term").orderBy("term").select(F.monotonically_increasing_id().alias("id"), "term").checkpoint()
    searched = searched.join(names, "term").select("user", F.col("id").alias("term"))

    # One row for a light user with all terms, and one for each term of a heavy user.
    terms = F.count("*").over(Window.partitionBy("user"))
    heavy_term = F.when(F.col("terms") > most_terms, F.col("term"))
    users = searched.withColumn("terms", terms).groupBy("user", heavy_term.alias("heavy_term"))
    users = users.agg(F.sort_array(F.collect_list("term")).alias("terms")).checkpoint()

    own = users.where("heavy_term is null").select("terms", F.posexplode("terms").alias("at", "term"))
    pairs = own.select("term", F.explode(F.slice("terms", F.col("at") + 2, F.size("terms"))).alias("other"))
    light = pairs.groupBy("term", "other").agg(F.count("*").alias("light"))

    searched = users.where("heavy_term is not null").select(F.col("heavy_term").alias("term"), "user")
    members = searched.groupBy("term").agg(F.sort_array(F.collect_list("user")).alias("users"))
    members = members.select("term", "users", F.sha2(F.to_json("users"), 256).alias("class")).checkpoint()
    first = F.row_number().over(Window.partitionBy("class").orderBy("term")) <= k + 1
    offers = members.withColumn("first", first).where("first").select(F.col("class").alias("near"), F.col("term").alias("other"))
    holders = members.groupBy("class").agg(F.first("users").alias("users")).select("class", F.explode("users").alias("user"))
    shared = (
        holders.join(holders.withColumnRenamed("class", "near"), "user")
        .groupBy("class", "near")
        .agg(F.count("*").alias("heavy"))
        .checkpoint()
    )
    best = Window.partitionBy("class").orderBy(F.desc("heavy"), "other")
    best_offers = shared.join(offers, "near").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    offered = members.join(best_offers, "class").where("term <> other")
    offered = offered.select(F.least("term", "other").alias("term"), F.greatest("term", "other").alias("other"), F.lit(0).cast("long").alias("light"))

    # Each pair is counted once, with the first name first, and then stands for both directions.
    classes = members.select("term", "class")
    found = light.unionByName(offered).groupBy("term", "other").agg(F.sum("light").alias("light"))
    found = found.join(classes, "term", "left").join(classes.toDF("other", "near"), "other", "left")
    found = found.join(shared, ["class", "near"], "left")
    found = found.select("term", "other", (F.col("light") + F.coalesce("heavy", F.lit(0))).alias("users")).where(F.col("users") >= min_users)
    both = F.array(F.struct("term", "other"), F.struct(F.col("other").alias("term"), F.col("term").alias("other")))
    rank = F.row_number().over(Window.partitionBy("term").orderBy(F.desc("users"), "other"))
    ranked = found.select("users", F.inline(both)).withColumn("rank", rank).where(F.col("rank") <= k)
    named = ranked.join(names.toDF("term", "name"), "term").join(names.toDF("other", "related_term"), "other")
    return named.select(F.col("name").alias("term"), "related_term", "users", "rank")


def term_variants(log: DataFrame) -> DataFrame:
    """Terms that are one typing error away from a more frequent one, with the most frequent of these.

    An error is one character inserted, left out or replaced.  Terms are never compared with each other:
    two of them are one replacement apart if leaving out the character at the same place makes them equal,
    and one insertion apart if leaving out a character of one gives the other.  So each term is filed under
    two hashes of every text that is left without one of its characters, and only the most frequent
    term of each file is looked at.  Ties go to the first term in code-point order.
    """
    checkpoint_root(log.sparkSession)
    counts = term_counts(log).checkpoint()

    def filed(text):
        return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(7), text).alias("b"))

    rank = F.struct((-F.col("count")).alias("minus"), F.col("term").alias("term"))
    places = F.sequence(F.lit(1), F.char_length("term"))
    without = F.transform(places, lambda at: filed(F.concat(F.expr("term").substr(F.lit(1), at - 1), F.expr("term").substr(at + 1, F.char_length("term")))))
    shorter = counts.select("term", "count", rank.alias("rank"), F.posexplode(without).alias("at", "file"))

    replaced = shorter.groupBy("file", "at").agg(F.min("rank").alias("best"), F.count("*").alias("terms")).where("terms > 1")
    replaced = shorter.join(replaced.drop("terms"), ["file", "at"]).select("term", "count", "best")
    whole = counts.select(filed(F.col("term")).alias("file"), F.col("term").alias("short"), F.col("count").alias("short_count"))
    inserted = shorter.join(whole, "file")
    longer = inserted.select("term", "count", F.struct((-F.col("short_count")).alias("minus"), F.col("short").alias("term")).alias("best"))
    short = inserted.select(F.col("short").alias("term"), F.col("short_count").alias("count"), F.col("rank").alias("best"))
    found = replaced.unionByName(longer).unionByName(short).where(-F.col("best.minus") > F.col("count"))
    found = found.groupBy("term", "count").agg(F.min("best").alias("best"))
    return found.select("term", "count", F.col("best.term").alias("variant_of"), (-F.col("best.minus")).alias("variant_of_count"))


def run_related_searches(spark: SparkSession, folder: str) -> DataFrame:
    return related_searches(read_table(spark, folder, "search_log"))


def run_term_variants(spark: SparkSession, folder: str) -> DataFrame:
    return term_variants(read_table(spark, folder, "search_log"))


# ---- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------------

RELATED_SEARCHES_SQL = """
WITH s AS (
  SELECT DISTINCT string_split(value, chr(9))[2] AS u, string_split(value, chr(9))[3] AS term FROM search_log
), p AS (
  SELECT a.term, b.term AS related_term, count(*)::BIGINT AS users
  FROM s a JOIN s b ON a.u = b.u AND a.term <> b.term
  WHERE a.u <> '' AND a.term <> '' AND b.term <> '' GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT term, related_term, users, rank::INTEGER FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY users DESC, related_term) AS rank FROM p
) WHERE rank <= 5
"""
