"""Campaign and path jobs against SQL or a plain walk over the rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.operators.asof import asof_join
from shoplens.plans import campaigns, identity, journeys
from shoplens.plans.tags import read_member_tags
from shoplens.sources.tables import read_tables
from tests.oracle import assert_same, duck

SQL = {
    campaigns.run_coupon_uplift: campaigns.COUPON_UPLIFT_SQL,
    journeys.run_funnel_late_events: journeys.FUNNEL_LATE_EVENTS_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_root, job, tables):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), duck(folder), SQL[job])


def test_nearest_events_on_either_side(spark):
    day = lambda d, h=0: dt.datetime(2019, 11, d, h)
    events = [("a", day(1), 5), ("a", day(1, 9), 7), ("a", day(1, 9), 6), (None, day(3), 1), ("b", None, 2), ("a", day(8), 9)]
    points = [("a", day(1, 9)), ("a", day(1, 3)), ("a", day(5)), (None, day(2)), (None, day(4)), ("b", day(1)), ("a", None)]
    events = spark.createDataFrame(events, "k string, t timestamp_ntz, v int")
    points = spark.createDataFrame(points, "k string, t timestamp_ntz")
    last = {(r.k, r.t): r.found and r.found.value for r in asof_join(points, events, ["k"], "t", F.col("v")).collect()}
    assert last == {
        ("a", day(1, 9)): 6, ("a", day(1, 3)): 5, ("a", day(5)): 6, (None, day(2)): None, (None, day(4)): 1, ("b", day(1)): None, ("a", None): None
    }
    first = {(r.k, r.t): r.found and r.found.value for r in asof_join(points, events, ["k"], "t", F.col("v"), after=True).collect()}
    assert first == {
        ("a", day(1, 9)): 6, ("a", day(1, 3)): 6, ("a", day(5)): 9, (None, day(2)): 1, (None, day(4)): None, ("b", day(1)): None, ("a", None): None
    }


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_paths(spark, data_root, tables):
    actions, orders = read_tables(spark, os.path.join(data_root, tables), "member_actions", "shop_orders")
    first = {}
    for r in actions.collect():
        if r.action_id not in first or r.received_time < first[r.action_id].received_time:
            first[r.action_id] = r
    events = defaultdict(set)
    for r in first.values():
        stage = (r.stage or "").strip(" ").lower()
        if r.member_id is not None and stage in ("present", "click", "add_cart"):
            events[r.member_id].add((r.ts, stage))
    sold = [r for r in orders.collect() if r.order_status == 2 and r.member_id is not None]
    counts = Counter()
    for order in sold:
        seen = sorted(e for e in events[order.member_id] if order.create_time - dt.timedelta(days=7) <= e[0] <= order.create_time)
        for steps in range(1, 5):
            for path in itertools.product(("present", "click", "add_cart"), repeat=steps):
                at, left = dt.datetime.min, list(path)
                for ts, stage in seen:
                    if left and ts > at and stage == left[0]:
                        at = ts
                        left.pop(0)
                counts[path] += not left
    want = {" > ".join(p): (len(p), n, n / len(sold)) for p, n in counts.items() if n}
    found = {r.path: (r.steps, r.orders, r.order_share) for r in journeys.paths_to_order(actions, orders).collect()}
    assert found == want


def test_segments(spark, data_root):
    folder = os.path.join(data_root, "odd")
    inside = defaultdict(set)
    for i, r in enumerate(read_member_tags(spark, folder).collect()):
        for tag, value in r.asDict().items():
            if value is not None and tag != "member_id":
                inside[f"{tag}={value}" if tag in ("sex", "channel", "feedback") else tag].add(i)
    want = {(a, b): (len(inside[a]), len(inside[b]), len(inside[a] & inside[b])) for a in inside for b in inside if a < b}
    assert {(r[0], r[1]): tuple(r[2:]) for r in campaigns.run_audience_overlap(spark, folder).collect()} == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_repeated_free_coupons(spark, data_root, tables):
    members, grants = read_tables(spark, os.path.join(data_root, tables), "members", "coupon_grants")
    owner = {r.id: r.id for r in members.collect()} | {r.member_id: r.group_id for r in identity.member_identity_groups(members).collect()}
    free = defaultdict(list)
    for r in {tuple(r): r for r in grants.collect()}.values():
        if r.coupon_id == 1 and r.member_id in owner:
            free[owner[r.member_id]].append(r)
    want = {
        (c, len({r.member_id for r in rows}), len(rows), min(r.create_time for r in rows), max(r.create_time for r in rows))
        for c, rows in free.items()
        if len(rows) > 1
    }
    assert set(map(tuple, campaigns.free_coupon_repeats(members, grants).collect())) == want
