"""Laws the reports must satisfy on any input, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.plans import orders, reports, tags, trends
from shoplens.sources.tables import read_tables
from tests.oracle import spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_laws(request, spark, which):
    folder = request.getfixturevalue(which)
    members, shop_orders, grants, actions = read_tables(
        spark, folder, "members", "shop_orders", "coupon_grants", "member_actions"
    )
    n = members.count()
    assert sum(r.channel_count for r in reports.member_channel_breakdown(members).collect()) == n
    split = reports.member_subscription_split(members).first()
    assert split.mp_sub_count + split.un_sub_count == n
    heat = reports.member_heat(members, shop_orders, grants).first()
    assert heat.reg + heat.complete == n
    funnel = reports.conversion_funnel(actions, shop_orders, grants).first()
    assert funnel.ordered >= funnel.order_again >= funnel.charge_coupon
    hist = orders.order_count_histogram(shop_orders).collect()
    assert sum(r.order_count * r.buyers for r in hist) == shop_orders.where("member_id IS NOT NULL").count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tag_laws(request, spark, which):
    folder = request.getfixturevalue(which)
    tables = read_tables(spark, folder, *tags.TAG_TABLES)
    wide = tags.member_tags(*tables)
    assert wide.count() == tables[0].count() == wide.select("member_id").distinct().count()
    by_member = tags.tag_orders(tables[1], tables[2])
    money = by_member.agg({"order_money": "sum"}).first()[0] or Decimal(0)
    paid = tables[1].where("member_id IS NOT NULL").agg({"pay_price": "sum"}).first()[0] or Decimal(0)
    assert money == paid


def test_growth_curve_laws(spark, sf001):
    members, shop_orders = read_tables(spark, sf001, "members", "shop_orders")
    curve = sorted(trends.growth_curve(members, shop_orders).collect())
    for before, after in zip(curve, curve[1:]):
        assert after.member_count - before.member_count == after.reg_count
        assert after.order_count >= before.order_count and after.gmv >= before.gmv
    end = dt.datetime(2019, 12, 1)
    assert curve[-1].order_count == shop_orders.where(shop_orders.create_time < end).count()


def test_repartitioning_changes_nothing(spark, sf001):
    tables = read_tables(spark, sf001, *tags.TAG_TABLES)
    shuffled = [t.repartition(7) for t in tables]
    assert spark_rows(tags.member_tags(*tables)) == spark_rows(tags.member_tags(*shuffled))


ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(["p1", "null", "", "p2"])),
    st.one_of(st.none(), st.integers(0, 3)),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=12))
def test_heat_counts_members_once(spark, rows):
    # Made-up members and orders for the test: ids may repeat in orders, phones are odd.
    members = spark.createDataFrame(
        [(i, phone, None, None, None, None, None) for i, (_, phone, _) in enumerate(rows)],
        "id bigint, phone string, sex int, member_channel int, mp_open_id string, address_default_id bigint, "
        "create_time timestamp_ntz",
    )
    order_rows = [(k, m, s, None, None, dt.datetime(2019, 11, 1)) for k, (m, _, s) in enumerate(rows)]
    shop_orders = spark.createDataFrame(
        order_rows,
        "order_id bigint, member_id bigint, order_status int, origin_price decimal(18,2), pay_price decimal(18,2), "
        "create_time timestamp_ntz",
    )
    grants = spark.createDataFrame([], "member_id bigint, coupon_id bigint, coupon_channel int, create_time timestamp_ntz")
    heat = reports.member_heat(members, shop_orders, grants).first()
    assert heat.reg + heat.complete == len(rows)
    per_member = {}
    for m, _, _ in rows:
        if m is not None:
            per_member[m] = per_member.get(m, 0) + 1
    assert heat.ordered == sum(1 for c in per_member.values() if c == 1)
    assert heat.order_again == sum(1 for c in per_member.values() if c >= 2)
