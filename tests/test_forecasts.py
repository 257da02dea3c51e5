"""Unusual days and the second-order curve against a plain computation in exact fractions."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.plans import forecasts
from shoplens.sources.tables import read_tables

AS_OF = dt.date(2019, 11, 30)
DAY = dt.timedelta(days=1)


def _median(values):
    values = sorted(v for v in values if v is not None)
    return (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2 if values else None


def _alerts(times):
    counts = Counter(t.date() for t in times if t and t.date() < AS_OF)
    first, found = min(counts), {}
    base = lambda d: sum(counts[d - k * DAY] for k in range(1, 8))
    level = lambda d: Fraction(counts[d], base(d)) if base(d) else None
    day = first + 56 * DAY
    while day < AS_OF:
        past = [day - k * DAY for k in range(1, 50)]
        usual = {w: _median(level(d) for d in past if d.weekday() == w) for w in range(7)}
        off = _median(abs(level(d) - usual[d.weekday()]) for d in past if level(d) is not None)
        expected = None if usual[day.weekday()] is None else base(day) * usual[day.weekday()]
        spread = None if off is None else base(day) * off
        alert = None not in (expected, spread) and abs(counts[day] - expected) > max(5 * spread, expected / 2)
        found[day] = (counts[day], expected, spread, alert)
        day += DAY
    return found


def _same(found, want):
    assert set(found) == set(want)
    for day, (count, expected, spread, alert) in want.items():
        got = found[day]
        assert (got.count_, got.alert) == (count, alert), day
        for a, b in ((got.expected, expected), (got.spread, spread)):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_alerts(spark, data_root, tables):
    members, orders = read_tables(spark, os.path.join(data_root, tables), "members", "shop_orders")
    found = forecasts.daily_alerts(members, orders).withColumnRenamed("count", "count_").collect()
    for metric, table in (("registrations", members), ("orders", orders)):
        _same({r.day: r for r in found if r.metric == metric}, _alerts([r.create_time for r in table.select("create_time").collect()]))


def test_planted_days_are_flagged_and_weekends_are_not(spark):
    """Made-up counts: quiet weekends, growth, a day without orders and one with three times as many."""
    times, odd = [], {dt.date(2019, 11, 5): 0, dt.date(2019, 11, 20): 3}
    for i in range(120):
        day = AS_OF - (i + 1) * DAY
        usual = (12 if day.weekday() > 4 else 30) + (120 - i) // 10
        times += [dt.datetime.combine(day, dt.time(k % 24)) for k in range(usual * odd.get(day, 1))]
    table = spark.createDataFrame([(t,) for t in times], "create_time timestamp_ntz")
    flagged = forecasts.daily_alerts(table, table).where("alert AND metric = 'orders'").collect()
    assert {r.day for r in flagged} == set(odd)


def _curve(rows):
    orders = defaultdict(list)
    for r in rows:
        if r.member_id is not None and r.create_time.date() < AS_OF:
            orders[r.member_id].append(r.create_time)
    waits = []
    for times in orders.values():
        days = [t.date() for t in sorted(times)]
        waits.append((days[0], (days[1] - days[0]).days if len(days) > 1 else None))
    found, share, day = [], 1.0, 0
    while True:
        risk = [w for first, w in waits if (w is None or w >= day) and first + day * DAY < AS_OF]
        if not risk:
            return found
        again = sum(w == day for w in risk)
        share *= 1 - again / len(risk)
        found.append((day, len(risk), again, share))
        day += 1


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_second_orders(spark, data_root, tables):
    (orders,) = read_tables(spark, os.path.join(data_root, tables), "shop_orders")
    found = forecasts.second_order_curve(orders).orderBy("days").collect()
    want = _curve(orders.collect())
    assert [tuple(r[:3]) for r in found] == [w[:3] for w in want]
    assert all(math.isclose(r.waiting_share, w[3], abs_tol=1e-9) for r, w in zip(found, want, strict=True))
    assert forecasts.second_order_curve(orders.limit(0)).count() == 0


def test_second_orders_by_hand(spark):
    """Made-up: buyers wait 0 and 2 days; one was observed for two days only, one waits still."""
    day = lambda d, h=0: dt.datetime(2019, 11, d, h)
    rows = [(1, day(1)), (1, day(1, 5)), (2, day(10)), (2, day(12)), (3, day(28)), (4, day(26)), (None, day(1)), (2, day(30))]
    orders = spark.createDataFrame(rows, "member_id long, create_time timestamp_ntz")
    found = [tuple(r) for r in forecasts.second_order_curve(orders).orderBy("days").collect()]
    assert [f[:3] for f in found] == [(0, 4, 1), (1, 3, 0), (2, 2, 1), (3, 1, 0)]
    assert [round(f[3], 9) for f in found] == [0.75, 0.75, 0.375, 0.375]


def test_fitted_rates_are_those_that_made_the_orders():
    """Made-up buyers whose rates follow a known gamma distribution."""
    draw = np.random.default_rng(8)
    days = draw.integers(50, 500, 40_000)
    repeats = draw.poisson(draw.gamma(0.8, 1 / 60, len(days)) * days)
    by_days = {int(d): (int((days == d).sum()), int(repeats[days == d].sum())) for d in np.unique(days)}
    shape, rate = forecasts.fit_rates(dict(Counter(repeats.tolist())), by_days)
    assert abs(shape - 0.8) < 0.03 and abs(rate - 60) < 3


def test_later_orders_are_foreseen_better_than_by_the_average(spark, data_root):
    (orders,) = read_tables(spark, os.path.join(data_root, "sf0.1"), "shop_orders")
    cutoff = AS_OF - 90 * DAY
    found = forecasts.member_lifetime_value(orders).toPandas().set_index("member_id")
    rows = orders.where("order_status = 2 AND member_id IS NOT NULL").select("member_id", "create_time", "pay_price").toPandas()
    rows["pay_price"] = rows["pay_price"].fillna(0).astype(float)
    before = rows[rows["create_time"].dt.date < cutoff].groupby("member_id").size()
    later = rows[(rows["create_time"].dt.date >= cutoff) & (rows["create_time"].dt.date < AS_OF)].groupby("member_id")["pay_price"]
    assert set(found.index) == set(before.index) and (found >= 0).all(axis=None)
    found = found.drop(before.idxmax())
    for column, real in (("expected_orders", later.size()), ("expected_money", later.sum())):
        real = real.reindex(found.index).fillna(0)
        error, average = ((found[column] - real) ** 2).mean(), ((real.mean() - real) ** 2).mean()
        assert error <= 0.85 * average, (column, error / average)
    changed = orders.where(F.col("create_time") < F.lit(cutoff.isoformat()).cast("timestamp_ntz"))
    assert forecasts.member_lifetime_value(changed).toPandas().set_index("member_id").drop(before.idxmax()).equals(found)
    assert forecasts.member_lifetime_value(orders.limit(0)).count() == 0
