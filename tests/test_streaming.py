"""Streaming jobs: final tables equal the batch results, also across a restart."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from shoplens.plans import tags
from shoplens.streaming import jobs, sessions
from shoplens.streaming import tags as stream_tags
from shoplens.streaming.upserts import read_upserts, start_upserts, stream_table, write_batch
from tests.oracle import assert_same, duck, spark_rows

SQL_CASES = [
    ("stream_daily_registrations", jobs.run_stream_daily_registrations, jobs.STREAM_DAILY_REGISTRATIONS_SQL),
    ("stream_daily_orders", jobs.run_stream_daily_orders, jobs.STREAM_DAILY_ORDERS_SQL),
    ("stream_coupon_reminders", jobs.run_stream_coupon_reminders, jobs.STREAM_COUPON_REMINDERS_SQL),
    ("stream_hot_terms", jobs.run_stream_hot_terms, jobs.STREAM_HOT_TERMS_SQL),
    ("stream_action_dedup", jobs.run_stream_action_dedup, jobs.STREAM_ACTION_DEDUP_SQL),
    ("stream_funnel_daily", jobs.run_stream_funnel_daily, jobs.STREAM_FUNNEL_DAILY_SQL),
]


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_equals_batch(request, spark, name, run, sql, which):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), duck(folder), sql)


def test_a_run_with_state_goes_on_from_the_last_one(spark, sf001, scratch):
    incoming, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    for part in (0, 1):
        orders.where(f"pmod(hash(order_id), 2) = {part}").write.mode("append").parquet(f"{incoming}/shop_orders.parquet")
        got = jobs.run_stream_daily_orders(spark, incoming, state)
    assert_same(got, duck(sf001), jobs.STREAM_DAILY_ORDERS_SQL)
    batches = spark.read.parquet(f"{state}/stream_daily_orders/table").select("batch_id").distinct().count()
    assert batches == 2


def test_a_replayed_batch_replaces_its_own_rows(spark, scratch):
    rows = spark.createDataFrame([(1, 5), (2, 7)], "key long, n long")
    for _ in range(2):
        write_batch(rows, 0, f"{scratch}/out")
    write_batch(spark.createDataFrame([(1, 6)], "key long, n long"), 1, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 3
    assert sorted(map(tuple, read_upserts(spark, f"{scratch}/out", ["key"], ["key", "n"]).collect())) == [(1, 6), (2, 7)]


def _split_copy(spark, folder, name, target, parts):
    """Copy a table into ``parts`` files inside its own folder, in stored order."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{folder}/{name}.parquet").withColumn("__i", F.monotonically_increasing_id())
    n = df.count()
    paths = []
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        chunk = df.orderBy("__i").limit(hi).subtract(df.orderBy("__i").limit(lo)) if lo else df.orderBy("__i").limit(hi)
        path = os.path.join(target, f"part{p}")
        chunk.drop("__i").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_restart_neither_loses_nor_double_counts(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    paths = _split_copy(spark, sf001, "shop_orders", staged, 3)
    live = os.path.join(scratch, "in", "shop_orders.parquet")
    os.makedirs(live)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def move(i):
        for f in os.listdir(paths[i]):
            if f.endswith(".parquet"):
                os.rename(os.path.join(paths[i], f), os.path.join(live, f"p{i}-{f}"))

    for i in range(3):
        move(i)
        q = start_upserts(jobs.daily_order_updates(stream_table(spark, os.path.join(scratch, "in"), "shop_orders")), out, ck)
        q.awaitTermination()
    got = read_upserts(spark, out, *jobs.DAILY_ORDERS)
    assert_same(got, duck(sf001), jobs.STREAM_DAILY_ORDERS_SQL)


def _batch_sessions(spark, folder):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    a = spark.read.parquet(f"{folder}/member_actions.parquet")
    lag = F.timestamp_diff("MICROSECOND", "ts", "received_time")
    first = (
        a.groupBy("action_id")
        .agg(F.min_by(F.struct("member_id", "ts", "received_time"), "received_time").alias("e"))
        .select("action_id", "e.*")
        .where(F.col("member_id").isNotNull() & (F.timestamp_diff("MICROSECOND", "ts", "received_time") <= 86_400_000_000))
    )
    w = Window.partitionBy("member_id").orderBy("ts", "action_id")
    gap = F.timestamp_diff("MICROSECOND", F.lag("ts").over(w), F.col("ts"))
    marked = first.withColumn("new", F.when(gap.isNull() | (gap > 1_800_000_000), 1).otherwise(0))
    marked = marked.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    del lag
    return marked.groupBy("member_id", "sid").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.countDistinct("action_id").alias("events")
    ).drop("sid")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sessions_equal_batch(request, spark, which):
    folder = request.getfixturevalue(which)
    got = jobs.run_stream_action_sessions(spark, folder)
    assert spark_rows(got) == spark_rows(_batch_sessions(spark, folder))


def test_dedup_and_sessions_across_out_of_order_restarts(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    paths = _split_copy(spark, sf001, "member_actions", staged, 4)
    live = os.path.join(scratch, "in", "member_actions.parquet")
    os.makedirs(live)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i in (2, 0, 3, 1):
        for f in os.listdir(paths[i]):
            if f.endswith(".parquet"):
                os.rename(os.path.join(paths[i], f), os.path.join(live, f"p{i}-{f}"))
        q = start_upserts(jobs.earliest_copies(stream_table(spark, os.path.join(scratch, "in"), "member_actions")), out, ck)
        q.awaitTermination()
    copies = read_upserts(spark, out, *jobs.ACTION_COPIES)
    from pyspark.sql import functions as F

    events = copies.groupBy("action_id").agg(
        F.min_by(F.struct("member_id", "stage", "ts", "received_time"), "received_time").alias("e")
    ).select("action_id", "e.*")
    assert_same(events, duck(sf001), jobs.STREAM_ACTION_DEDUP_SQL)
    assert spark_rows(sessions.sessions_from_events(events)) == spark_rows(_batch_sessions(spark, sf001))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_new_events_change_only_the_sessions_near_them(request, spark, scratch, which):
    """Events arrive in four parts and any order; copies of one event may state other members and times."""
    paths = _split_copy(spark, request.getfixturevalue(which), "member_actions", os.path.join(scratch, "staged"), 4)
    live, state = os.path.join(scratch, "in", "member_actions.parquet"), os.path.join(scratch, "state")
    os.makedirs(live)
    for i in (2, 0, 3, 1):
        for f in os.listdir(paths[i]):
            if f.endswith(".parquet"):
                os.rename(os.path.join(paths[i], f), os.path.join(live, f"p{i}-{f}"))
        got = jobs.run_stream_action_sessions(spark, os.path.join(scratch, "in"), state)
        assert spark_rows(got) == spark_rows(_batch_sessions(spark, os.path.join(scratch, "in")))
    assert spark_rows(jobs.run_stream_action_sessions(spark, os.path.join(scratch, "in"), state)) == spark_rows(got)


def test_sessions_grow_join_and_move(spark, scratch):
    def at(minute, day=1):
        return dt.datetime(2019, 11, day) + dt.timedelta(minutes=minute)

    def add(batch, *rows):
        table = spark.createDataFrame(rows, "action_id long, member_id long, ts timestamp_ntz, received_time timestamp_ntz")
        write_batch(table, batch, events)
        return sorted(tuple(r) for r in sessions.update_sessions(spark, events, output).collect())

    events, output = os.path.join(scratch, "events"), os.path.join(scratch, "sessions")
    first = [(i, 1, at(m), at(m)) for i, m in enumerate((0, 50, 600, 1430))]
    assert len(add(0, *first, (9, 2, at(0), at(0)))) == 5
    # One event joins two sessions, one extends a session past midnight.
    got = add(1, (4, 1, at(25), at(25)), (5, 1, at(10, 2), at(10, 2)))
    assert got == [(1, at(0), at(50), 3), (1, at(600), at(600), 1), (1, at(1430), at(10, 2), 2), (2, at(0), at(0), 1)]
    written = spark.read.parquet(output).where("batch_id = 1").select("member_id", "session_start").collect()
    assert sorted(map(tuple, written)) == [(1, at(0)), (1, at(50)), (1, at(1430))]
    # An earlier copy gives the joining event to another member: the session falls apart again.
    got = add(2, (4, 2, at(25), at(20)))
    assert got == [(1, at(0), at(0), 1), (1, at(50), at(50), 1), (1, at(600), at(600), 1), (1, at(1430), at(10, 2), 2), (2, at(0), at(25), 2)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_member_tags_stream_equals_batch(request, spark, which):
    folder = request.getfixturevalue(which)
    got = jobs.run_stream_member_tags_upsert(spark, folder)
    assert spark_rows(got) == spark_rows(tags.run_member_tags(spark, folder))


def test_member_tags_stream_facts_before_members(spark, sf001, scratch):
    """Facts arrive first and members last, over several restarts; parts are merged on the way."""
    incoming = os.path.join(scratch, "in")
    out = os.path.join(scratch, "run")
    coupons = spark.read.parquet(f"{sf001}/coupons.parquet")
    order = ["order_goods", "shop_orders", "feedback", "coupon_grants", "deliveries", "members"]
    for name in stream_tags.FACT_TABLES:
        os.makedirs(os.path.join(incoming, f"{name}.parquet"))
    for step, name in enumerate(order):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(os.path.join(scratch, "src", name))
        src = os.path.join(scratch, "src", name)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.rename(os.path.join(src, f), os.path.join(incoming, f"{name}.parquet", f"s{step}-{f}"))
        q = stream_tags.start_member_tags_stream(
            spark, incoming, coupons, os.path.join(out, "links"), os.path.join(out, "tags"), os.path.join(out, "ck"),
            merge_every=4,
        )
        q.awaitTermination()
    assert os.path.isdir(os.path.join(out, "tags", "merged", "batch_id=3"))
    got = stream_tags.read_member_tags_table(spark, os.path.join(out, "tags"))
    assert spark_rows(got) == spark_rows(tags.run_member_tags(spark, sf001))


def test_member_tags_replayed_batch_counts_once(spark, odd, scratch):
    """A batch that failed after it was stored, or after it was merged, is applied again without effect."""
    links, out = os.path.join(scratch, "links"), os.path.join(scratch, "tags")
    coupons = spark.read.parquet(f"{odd}/coupons.parquet")
    facts = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in stream_tags.FACT_TABLES}
    batches = [{n: t.where(f"pmod(xxhash64(*), 2) = {half}") for n, t in facts.items()} for half in (0, 1)]
    for batch_id in (0, 0, 1, 1):
        stream_tags.apply_batch(stream_tags.change_envelopes(batches[batch_id]), batch_id, links, out, coupons, merge_every=2)
    got = stream_tags.read_member_tags_table(spark, out)
    assert spark_rows(got) == spark_rows(tags.run_member_tags(spark, odd))


def test_member_tags_batch_does_not_read_back_its_own_links(spark, odd, scratch, monkeypatch):
    """Links are stored for later batches only: without them, one batch with all facts still has every tag."""
    links, out = os.path.join(scratch, "links"), os.path.join(scratch, "tags")
    monkeypatch.setattr(stream_tags, "write_batch", lambda df, i, path, *by: None if path == links else write_batch(df, i, path, *by))
    facts = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in stream_tags.FACT_TABLES}
    coupons = spark.read.parquet(f"{odd}/coupons.parquet")
    stream_tags.apply_batch(stream_tags.change_envelopes(facts), 0, links, out, coupons)
    assert spark_rows(stream_tags.read_member_tags_table(spark, out)) == spark_rows(tags.run_member_tags(spark, odd))
