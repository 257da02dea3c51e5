"""Structured Streaming jobs that keep the daily reports and rankings current.

Every job reads its table as a stream of Parquet files, keeps its running aggregates in
Spark's checkpointed state store and writes changed keys into a keyed output table
(:mod:`shoplens.streaming.upserts`).  A stopped job restarted on the same checkpoint
resumes after the last committed micro-batch, and a replayed batch replaces its own
output, so rows are neither lost nor counted twice.

The ``run_*`` functions process everything available (``availableNow``) and return the final
table.  Given a folder ``state``, they keep their output and progress there, and the next run
handles only the files that are new; without it, each run starts afresh in a folder of its
own under the session's checkpoint folder.  The
``start_*`` functions take explicit output and checkpoint folders and can keep running.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import dates as D
from shoplens.functions.text import action_stage
from shoplens.operators.workspace import new_run_folder
from shoplens.plans.datejobs import log_time_text
from shoplens.plans.reports import FUNNEL_STAGES
from shoplens.plans.trends import FREE_CHANNEL, FREE_COUPON_ID
from shoplens.sources.search_log import parse_search_log
from shoplens.streaming.sessions import update_sessions
from shoplens.streaming.tags import run_member_tags_stream
from shoplens.streaming.upserts import is_unwritten, read_upserts, start_upserts, stream_table

# Funnel events received more than this long after they happened are ignored.
MAX_DELAY_SECONDS = 24 * 3600


def daily_registration_updates(members: DataFrame) -> DataFrame:
    return (
        members.where(F.col("create_time").isNotNull())
        .groupBy(F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("reg_count"))
    )


def daily_order_updates(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.to_date("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("origin_price").cast("decimal(28,2)").alias("gmv")
    )


def coupon_reminder_updates(grants: DataFrame) -> DataFrame:
    kind = F.when((F.col("coupon_id") == FREE_COUPON_ID) & (F.col("coupon_channel") == FREE_CHANNEL), "free").when(
        F.col("coupon_id") != FREE_COUPON_ID, "other"
    )
    return (
        grants.where(F.col("member_id").isNotNull())
        .select(F.to_date("create_time").alias("day"), kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("day", "kind")
        .agg(F.count(F.lit(1)).alias("grants"))
    )


def term_count_updates(log: DataFrame) -> DataFrame:
    return parse_search_log(log).where("valid").groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def hourly_term_updates(log: DataFrame) -> DataFrame:
    hourly = D.styles_with("yMdH")
    lines = parse_search_log(log).where("valid").select("term", log_time_text().alias("t"))
    return (
        D.with_normalized_dates(lines, "t", hourly)
        .select(D.hour_start("parsed").alias("hour_start"), "term")
        # Lines without an hour share one state entry.
        .withColumn("term", F.when(F.col("hour_start").isNotNull(), F.col("term")))
        .groupBy("hour_start", "term")
        .agg(F.count(F.when(F.col("hour_start").isNotNull(), 1)).alias("count"))
        .where(F.col("count") > 0)
    )


def _bounded(df: DataFrame, retention: str | None) -> DataFrame:
    """Event time for the state, with an optional watermark that lets finished keys go."""
    df = df.withColumn("event_time", F.col("ts").cast("timestamp"))
    return df.withWatermark("event_time", retention) if retention else df


def earliest_copies(actions: DataFrame, retention: str | None = None) -> DataFrame:
    """Per event id, its earliest-received copy.

    Without ``retention`` every event id stays in the state store, which makes the result
    exact whatever the redelivery delay.  With ``retention`` (longer than any redelivery
    or arrival delay), state of events older than that behind the newest event is
    dropped, bounding the state of an endless stream; copies that state another event time are then
    kept as events of their own.
    """
    copies = _bounded(actions, retention)
    keys = ["action_id", "event_time"] if retention else ["action_id"]
    return copies.groupBy(*keys).agg(
        F.min_by(F.struct("member_id", "stage", "ts", "received_time"), "received_time").alias("first")
    ).select("action_id", "first.member_id", "first.stage", "first.ts", "first.received_time")


def timely_funnel_events(actions: DataFrame) -> DataFrame:
    """Funnel events with a member and a known stage that arrived within 24 hours."""
    lag = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_time"))
    stage = action_stage("stage")
    return actions.where(
        F.col("member_id").isNotNull() & (lag <= F.lit(MAX_DELAY_SECONDS * 1_000_000)) & stage.isin(*FUNNEL_STAGES)
    ).select(F.to_date("ts").alias("day"), stage.alias("stage"), "member_id", "ts")


def funnel_member_updates(actions: DataFrame, retention: str | None = None) -> DataFrame:
    """Distinct (day, stage, member) triples of timely funnel events.

    The state holds one row per triple, the same size as the output table.  With
    ``retention`` (longer than the 24-hour arrival limit) the state of past days is dropped.
    """
    timely = _bounded(timely_funnel_events(actions), retention)
    keys = ["day", "stage", "member_id"] + ([F.window("event_time", "1 day")] if retention else [])
    return timely.groupBy(*keys).agg(F.min("ts").alias("first_seen")).select("day", "stage", "member_id")


# ---- starting and reading the jobs ---------------------------------------------------

DAILY_REGISTRATIONS = (["day"], ["day", "reg_count"])
DAILY_ORDERS = (["day"], ["day", "order_count", "gmv"])
COUPON_REMINDERS = (["day", "kind"], ["day", "kind", "grants"])
HOT_TERMS = (["term"], ["term", "count"])
TERM_COUNTS_HOURLY = (["hour_start", "term"], ["hour_start", "term", "count"])
ACTION_COPIES = (["action_id"], ["action_id", "member_id", "stage", "ts", "received_time"])
FUNNEL_MEMBERS = (["day", "stage", "member_id"], ["day", "stage", "member_id"])


def start_stream(updates: DataFrame, output: str, checkpoint: str, **kwargs) -> StreamingQuery:
    return start_upserts(updates, output, checkpoint, **kwargs)


def _current(spark: SparkSession, output: str, layout, schema: str) -> DataFrame:
    keys, columns = layout
    try:
        return read_upserts(spark, output, keys, columns)
    except AnalysisException as error:
        if not is_unwritten(error):
            raise
        return spark.createDataFrame([], schema)


def _run(spark: SparkSession, folder: str, table: str, build, layout, schema: str, job: str, state: str | None) -> DataFrame:
    run = os.path.join(state, job) if state else new_run_folder(spark, job)
    output, checkpoint = os.path.join(run, "table"), os.path.join(run, "checkpoint")
    query = start_stream(build(stream_table(spark, folder, table)), output, checkpoint, name=None)
    query.awaitTermination()
    return _current(spark, output, layout, schema)


def run_stream_daily_registrations(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Registrations per day, kept current from the members stream."""
    return _run(
        spark, folder, "members", daily_registration_updates, DAILY_REGISTRATIONS,
        "day date, reg_count bigint", "stream_daily_registrations", state,
    )


def run_stream_daily_orders(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Orders and list value per day, kept current from the orders stream (backfills included)."""
    return _run(
        spark, folder, "shop_orders", daily_order_updates, DAILY_ORDERS,
        "day date, order_count bigint, gmv decimal(28,2)", "stream_daily_orders", state,
    )


def run_stream_coupon_reminders(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Free and other coupon grants per day, kept current from the grants stream."""
    return _run(
        spark, folder, "coupon_grants", coupon_reminder_updates, COUPON_REMINDERS,
        "day date, kind string, grants bigint", "stream_coupon_reminders", state,
    )


def run_stream_hot_terms(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running line count of every search term; the top terms are read from it."""
    return _run(
        spark, folder, "search_log", term_count_updates, HOT_TERMS,
        "term string, count bigint", "stream_hot_terms", state,
    )


def run_stream_term_counts_hourly(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Search term counts per hour of log time, late lines included."""
    return _run(
        spark, folder, "search_log", hourly_term_updates, TERM_COUNTS_HOURLY,
        "hour_start timestamp_ntz, term string, count bigint", "stream_term_counts_hourly", state,
    )


def run_stream_action_dedup(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Funnel events without redeliveries: the earliest-received copy of every event."""
    return _run(
        spark, folder, "member_actions", earliest_copies, ACTION_COPIES,
        "action_id bigint, member_id bigint, stage string, ts timestamp_ntz, received_time timestamp_ntz",
        "stream_action_dedup", state,
    )


def run_stream_funnel_daily(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Distinct members per event day and funnel stage, late events (over 24 hours) ignored."""
    triples = _run(
        spark, folder, "member_actions", funnel_member_updates, FUNNEL_MEMBERS,
        "day date, stage string, member_id bigint", "stream_funnel_daily", state,
    )
    return triples.groupBy("day", "stage").agg(F.count(F.lit(1)).alias("members"))


def run_stream_action_sessions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Sessions of every member's funnel events, kept current from the deduplicated action stream."""
    run = state or new_run_folder(spark, "stream_action_sessions")
    copies = run_stream_action_dedup(spark, folder, run)
    if copies.isEmpty():
        return spark.createDataFrame([], "member_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint")
    events = os.path.join(run, "stream_action_dedup", "table")
    return update_sessions(spark, events, os.path.join(run, "stream_action_sessions"))


def run_stream_member_tags_upsert(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The member tag table kept current from streams of all fact tables."""
    return run_member_tags_stream(spark, folder, state)


# ---- reference SQL (DuckDB dialect): each job's final table equals a batch query -------

STREAM_DAILY_REGISTRATIONS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*)::BIGINT AS reg_count FROM members
WHERE create_time IS NOT NULL GROUP BY 1
"""

STREAM_DAILY_ORDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*)::BIGINT AS order_count, sum(origin_price)::DECIMAL(28,2) AS gmv
FROM shop_orders GROUP BY 1
"""

STREAM_COUPON_REMINDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, kind, count(*)::BIGINT AS grants FROM (
  SELECT create_time, CASE WHEN coupon_id = 1 AND coupon_channel = 2 THEN 'free'
                           WHEN coupon_id <> 1 THEN 'other' END AS kind
  FROM coupon_grants WHERE member_id IS NOT NULL
) WHERE kind IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOT_TERMS_SQL = """
SELECT term, count(*)::BIGINT AS count FROM (
  SELECT string_split(value, chr(9))[3] AS term FROM search_log
) WHERE term IS NOT NULL AND term <> '' GROUP BY term
"""

STREAM_ACTION_DEDUP_SQL = """
SELECT action_id, member_id, stage, ts, received_time FROM (
  SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_time) AS rn FROM member_actions
) WHERE rn = 1
"""

STREAM_FUNNEL_DAILY_SQL = """
SELECT CAST(ts AS DATE) AS day, lower(trim(stage)) AS stage, count(DISTINCT member_id)::BIGINT AS members
FROM member_actions
WHERE member_id IS NOT NULL AND lower(trim(stage)) IN ('present', 'click', 'add_cart')
  AND epoch_us(received_time) - epoch_us(ts) <= 86400000000
GROUP BY 1, 2
"""
