"""Hand-worked examples on a tiny shop: both kinds of missing value, midnight bounds,
gaps in ids, an order without goods, a half cent, an undelivered parcel.

All rows here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from shoplens.plans import reports, tags, trends
from shoplens.sources.tables import SCHEMAS


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


def D(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    members = [
        (1, "p1", 1, 1, "o1", 11, T("2019-11-15 23:59:59")),
        (2, "null", 2, 1, "null", 12, T("2019-11-16 00:00:00")),
        (3, "p3", 1, 2, "o3", 13, T("2019-11-22 00:00:00")),
        (4, None, None, 2, None, None, T("2019-11-23 09:00:00")),
        (7, "p7", 2, 3, "null", 17, T("2019-11-30 00:00:00")),
    ]
    orders = [
        (1, 1, 2, Decimal("100.00"), Decimal("90.00"), T("2019-11-16 10:00:00")),
        (2, 1, 2, Decimal("50.00"), Decimal("40.00"), T("2019-11-22 10:00:00")),
        (3, 2, 2, Decimal("30.00"), Decimal("30.00"), T("2019-11-23 10:00:00")),
        (4, 2, 1, Decimal("20.00"), Decimal("20.00"), T("2019-11-24 10:00:00")),
        (6, 3, 2, Decimal("10.00"), Decimal("10.00"), T("2019-11-30 10:00:00")),
    ]
    goods = [(1, 501), (1, 502), (2, 501), (3, 503), (6, 504)]
    grants = [
        (1, 1, 2, T("2019-11-22 23:59:59")),
        (1, 1, 2, T("2019-11-23 00:00:00")),
        (1, 2, 1, T("2019-11-24 08:00:00")),
        (1, 3, 1, T("2019-11-24 09:00:00")),
        (2, 1, 3, T("2019-11-25 08:00:00")),
        (3, 9, 1, T("2019-12-01 08:00:00")),
    ]
    coupons = [(1, Decimal("10.00")), (2, Decimal("100.00")), (3, Decimal("25.01"))]
    deliveries = [
        (1, T("2019-11-16 11:00:00"), T("2019-11-16 11:30:00")),
        (1, T("2019-11-22 11:00:00"), None),
        (2, T("2019-11-23 11:00:00"), T("2019-11-23 11:45:00")),
    ]
    feedback = [(1, 1, 3), (2, 1, 1), (3, 2, 2)]
    data = {
        "members": members,
        "shop_orders": orders,
        "order_goods": goods,
        "coupon_grants": grants,
        "coupons": coupons,
        "deliveries": deliveries,
        "feedback": feedback,
        "member_actions": [],
    }
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in data.items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_member_reports(shop):
    m, o, g = shop["members"], shop["shop_orders"], shop["coupon_grants"]
    assert rows(reports.member_sex_breakdown(m)) == rows_of([(1, 2), (2, 2), (None, 1)])
    assert rows(reports.member_channel_breakdown(m)) == rows_of([(1, 2), (2, 2), (3, 1)])
    assert rows(reports.member_subscription_split(m)) == [(2, 3)]
    assert rows(reports.member_heat(m, o, g)) == [(2, 3, 1, 2, 3)]
    report = json.loads(reports.member_overview(m, o, g).first().report)
    assert report["memberHeat"] == {"reg": 2, "complete": 3, "order": 1, "orderAgain": 2, "coupon": 3}


def rows_of(values):
    return sorted((tuple(v) for v in values), key=repr)


def test_funnel(shop):
    got = reports.conversion_funnel(shop["member_actions"], shop["shop_orders"], shop["coupon_grants"]).first()
    assert tuple(got) == (0, 0, 0, 3, 1, 1)


def test_trends(shop):
    m, o, g = shop["members"], shop["shop_orders"], shop["coupon_grants"]
    assert rows(trends.daily_registrations(m)) == [(D("2019-11-16"), 1), (D("2019-11-22"), 1), (D("2019-11-23"), 1)]
    assert [r[0] for r in rows(trends.daily_orders(o))] == [D(x) for x in ("2019-11-16", "2019-11-22", "2019-11-23", "2019-11-24")]
    wow = {r.metric: (r.previous_count, r.current_count, r.change) for r in trends.week_over_week(trends.daily_series(m, o)).collect()}
    assert wow == {"registrations": (2, 1, -0.5), "orders": (2, 2, 0.0)}
    assert rows(trends.free_coupon_reminders(g)) == [(D("2019-11-23"), 1)]
    assert rows(trends.coupon_reminders(g)) == [(D("2019-11-24"), 2)]


def test_growth_curve(shop):
    curve = {r.day: (r.reg_count, r.member_count, r.order_count, r.gmv) for r in trends.growth_curve(shop["members"], shop["shop_orders"]).collect()}
    assert len(curve) == 9
    assert curve[D("2019-11-22")] == (1, 3, 2, Decimal("150.00"))
    assert curve[D("2019-11-23")] == (1, 4, 3, Decimal("180.00"))
    for d in range(24, 30):
        assert curve[D(f"2019-11-{d}")] == (0, 4, 4, Decimal("200.00"))
    assert curve[D("2019-11-30")] == (1, 5, 5, Decimal("210.00"))


def test_growth_curve_without_history(spark, shop):
    empty = spark.createDataFrame([], SCHEMAS["shop_orders"])
    curve = trends.growth_curve(shop["members"].limit(0), empty).collect()
    assert len(curve) == 9 and all(tuple(r)[1:] == (0, 0, 0, Decimal("0.00")) for r in curve)


def test_tags(shop):
    s = shop
    t = {r.member_id: r for r in tags.member_tags(
        s["members"], s["shop_orders"], s["order_goods"], s["coupon_grants"], s["coupons"], s["deliveries"], s["feedback"]
    ).collect()}
    assert sorted(t) == [1, 2, 3, 4, 7]
    m1, m2, m3 = t[1], t[2], t[3]
    assert (m1.order_count, m1.order_money, m1.fav_goods, m1.order_time) == (2, Decimal("130.00"), [501, 502], D("2019-11-22"))
    assert (m2.order_count, m2.order_money, m2.fav_goods, m2.order_time) == (2, Decimal("50.00"), [503], D("2019-11-24"))
    assert (m3.order_count, m3.order_money, m3.fav_goods) == (1, Decimal("10.00"), [504])
    assert m1.free_coupon_time == D("2019-11-22") and m2.free_coupon_time == D("2019-11-25")
    assert m1.coupon_times == [D("2019-11-24"), D("2019-11-24")] and m3.coupon_times == [D("2019-12-01")]
    assert m1.charge_money == Decimal("62.505000") and m3.charge_money is None
    assert (m1.over_time, m2.over_time) == (1800, 2700)
    assert (m1.feedback, m2.feedback) == (1, 2)
    assert t[2].phone is None and t[2].sub_open_id is None and t[4].phone is None
    for k in (4, 7):
        r = t[k]
        assert all(getattr(r, c) is None for c in tags.TAG_COLUMNS[7:])


def test_tags_ignore_unknown_members_and_null_members(spark, shop):
    s = shop
    extra = spark.createDataFrame(
        [(9, 99, 2, Decimal("5.00"), Decimal("5.00"), T("2019-11-20 10:00:00")),
         (10, None, 2, Decimal("5.00"), Decimal("5.00"), T("2019-11-20 10:00:00"))],
        SCHEMAS["shop_orders"],
    )
    out = tags.member_tags(
        s["members"], s["shop_orders"].unionByName(extra), s["order_goods"], s["coupon_grants"], s["coupons"],
        s["deliveries"], s["feedback"],
    )
    assert out.count() == 5 and out.select("member_id").distinct().count() == 5


def test_as_written_reports(shop):
    m, o, g = shop["members"], shop["shop_orders"], shop["coupon_grants"]
    assert rows(reports.member_subscription_split(m, as_written=True)) == [(2, 2)]
    assert rows(reports.member_heat(m, o, g, as_written=True)) == [(1, 3, 1, 2, 3)]
    assert rows(trends.coupon_reminders(g, as_written=True)) == [(D("2019-11-24"), 2), (D("2019-12-01"), 1)]
    assert rows(trends.free_coupon_reminders(g, as_written=True)) == [(D("2019-11-23"), 1)]
    curve = rows(trends.growth_curve_as_written(m, o))
    assert curve == [
        (D("2019-11-22"), 1, 3, 2, Decimal("150.00")),
        (D("2019-11-23"), 1, 4, 3, Decimal("180.00")),
        (D("2019-11-30"), 1, 7, 6, Decimal("190.00")),
    ]


def test_as_written_tags(shop):
    s = shop
    t = {r.member_id: r for r in tags.tag_orders(s["shop_orders"], s["order_goods"], as_written=True).collect()}
    assert (t[1].order_count, t[1].order_money) == (3, Decimal("220.00"))
    assert rows(tags.tag_free_coupon(s["coupon_grants"], as_written=True)) == [
        (1, D("2019-11-22")), (1, D("2019-11-23")), (2, D("2019-11-25"))
    ]
    assert dict(rows(tags.tag_delivery_time(s["deliveries"], as_written=True))) == {1: -516600, 2: 2700}
    assert sorted(rows(tags.tag_feedback(s["feedback"], as_written=True))) == [(1, 1), (1, 3), (2, 2)]
    assert rows(tags.tag_profile(s["members"], as_written=True))[1][1] == "null"
    wide = tags.member_tags(
        s["members"], s["shop_orders"], s["order_goods"], s["coupon_grants"], s["coupons"], s["deliveries"],
        s["feedback"], as_written=True,
    ).collect()
    assert len(wide) == 8 and sum(1 for r in wide if r.member_id == 1) == 4
