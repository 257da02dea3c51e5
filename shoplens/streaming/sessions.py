"""Visits: each member's funnel events grouped into sessions.

The action stream is first reduced to one row per event (its earliest-received copy) by
the deduplicating stream of :mod:`shoplens.streaming.jobs`, whose output table is exact
whatever the order or delay of redeliveries.  Sessions are then cut from the current
deduplicated events with window functions: per member, events ordered by time start a
new session when they follow the previous event by more than the gap.  The cut runs per
member and hour first and joins the hour pieces afterwards, so no task holds all events
of one member.  Events that arrived more than ``max_delay`` after they happened, or without
a member, are left out.

:func:`update_sessions` keeps a table of sessions current.  Each run takes the events that changed since
the last one, and cuts only the sessions that lie within the gap of these events, or of the place that they
had before; all others stay as written.

Spark's streaming ``session_window`` only emits a session once the watermark has passed
it (``append``) and cannot update sessions (``update`` is not supported for session
windows), so a finite run would withhold the last sessions; cutting sessions from the
exact event table keeps the result whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import hour_start
from shoplens.operators.workspace import checkpoint_root
from shoplens.streaming.upserts import BATCH_COLUMN, is_unwritten, latest_rows, read_upserts, write_batch

GAP_MINUTES = 30
MAX_DELAY_SECONDS = 24 * 3600

SESSION_COLUMNS = ["member_id", "session_start", "session_end", "events"]


def _cut(rows: DataFrame, keys: list[str], start: str, end: str, gap_us: int, label: str) -> DataFrame:
    """Number the runs of ``rows`` within ``keys``, ordered by ``start``: a run breaks where
    a row starts more than the gap after the previous row ended."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    step = F.timestamp_diff("MICROSECOND", F.lag(end).over(order), F.col(start))
    breaks = F.when(step.isNull() | (step > gap_us), 1).otherwise(0)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(label, F.sum(breaks).over(running))


def sessions_from_events(
    events: DataFrame, gap_minutes: int = GAP_MINUTES, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Sessions of events with one row per ``action_id`` (``member_id``, ``ts``, ``received_time``).

    Events are first cut into pieces within each member and hour, so a member with a huge
    number of events is spread over its hours; the pieces (at most one more per hour than
    there are visits) are then joined across hour boundaries where they lie within the
    gap of each other.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    lag = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_time"))
    kept = events.where(F.col("member_id").isNotNull() & (lag <= F.lit(max_delay_seconds * 1_000_000)))
    hourly = _cut(kept.withColumn("hour", hour_start("ts")), ["member_id", "hour"], "ts", "ts", gap_us, "piece")
    pieces = hourly.groupBy("member_id", "hour", "piece").agg(
        F.min("ts").alias("piece_start"), F.max("ts").alias("piece_end"), F.count(F.lit(1)).alias("piece_events")
    )
    joined = _cut(pieces, ["member_id"], "piece_start", "piece_end", gap_us, "session")
    return joined.groupBy("member_id", "session").agg(
        F.min("piece_start").alias("session_start"),
        F.max("piece_end").alias("session_end"),
        F.sum("piece_events").alias("events"),
    ).select(*SESSION_COLUMNS)


def _days(rows: DataFrame, start: str, end: str) -> DataFrame:
    """``rows`` once for each day that they touch, in column ``day``."""
    return rows.withColumn("day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))


def _changes(log: DataFrame, current: DataFrame, done: int, gap_minutes: int, max_delay_seconds: int) -> DataFrame:
    """The sessions that events from batches after ``done`` change; those that are gone have no ``events``."""
    gap = F.expr(f"interval '{gap_minutes}' minute")
    fresh = log.where(F.col(BATCH_COLUMN) > done).select("action_id").distinct()
    # An earlier copy of an event may have moved it, so both its old and its new place count.
    places = log.join(fresh, "action_id", "left_semi").where("member_id is not null")
    places = places.select("member_id", "ts", F.to_date("ts").alias("day")).distinct()
    reach = current.withColumn("low", F.col("session_start") - gap).withColumn("high", F.col("session_end") + gap)
    touched = (
        _days(reach, "low", "high")
        .join(places, ["member_id", "day"])
        .where("ts between low and high")
        .select(*SESSION_COLUMNS)
        .distinct()
        .checkpoint()
    )

    spans = _days(touched, "session_start", "session_end").drop("events")
    dated = log.withColumn("day", F.to_date("ts"))

    def within(events: DataFrame) -> DataFrame:
        e, s = events.alias("e"), spans.alias("s")
        same = (F.col("e.member_id") == F.col("s.member_id")) & (F.col("e.day") == F.col("s.day"))
        return e.join(s, same & F.col("e.ts").between(F.col("s.session_start"), F.col("s.session_end")), "left_semi")

    ids = within(dated).select("action_id").union(fresh).distinct()
    latest = latest_rows(dated.join(ids, "action_id", "left_semi"), ["action_id"], ["action_id", "member_id", "ts", "received_time", "day"])
    events = within(latest).union(latest.join(fresh, "action_id", "left_semi")).dropDuplicates(["action_id"])
    cut = sessions_from_events(events, gap_minutes, max_delay_seconds).checkpoint()
    gone = touched.join(cut, ["member_id", "session_start"], "left_anti").withColumn("events", F.lit(None).cast("long"))
    return cut.union(gone.select(*SESSION_COLUMNS))


def _last_batch(table: DataFrame) -> int:
    return table.agg(F.max(BATCH_COLUMN)).first()[0]


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """All sessions of the table in ``output``, each once."""
    return read_upserts(spark, output, SESSION_COLUMNS[:2], SESSION_COLUMNS).where("events is not null")


def update_sessions(
    spark: SparkSession,
    events: str,
    output: str,
    gap_minutes: int = GAP_MINUTES,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Bring the session table in ``output`` up to date with the event table in ``events``, and return it.

    Both are keyed tables of batches (:mod:`shoplens.streaming.upserts`).  What a run changes is stored under
    the number of the last batch of events that it took, which is where the next run goes on; a run that
    fails leaves no trace and is repeated.
    """
    checkpoint_root(spark)
    log = spark.read.parquet(events)
    newest = _last_batch(log)
    try:
        done = _last_batch(spark.read.parquet(output))
    except AnalysisException as error:
        if not is_unwritten(error):
            raise
        latest = latest_rows(log, ["action_id"], ["action_id", "member_id", "ts", "received_time"])
        sessions = sessions_from_events(latest, gap_minutes, max_delay_seconds).checkpoint()
        if sessions.isEmpty():
            return sessions
        write_batch(sessions, newest, output)
    else:
        if newest > done:
            changes = _changes(log, read_sessions(spark, output), done, gap_minutes, max_delay_seconds)
            write_batch(changes.checkpoint(), newest, output)
    return read_sessions(spark, output)
