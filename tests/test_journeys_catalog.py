"""Jobs that match members' events by time, merged customers, rewritten text dates and the catalog."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shoplens.plans import approx, identity, journeys, orders, reports
from shoplens.sources import catalog
from shoplens.sources.tables import CATALOG, SCHEMAS, read_table, read_tables
from tests.oracle import assert_same, duck, spark_rows

SQL = {
    journeys.run_cart_reminders: journeys.CART_REMINDERS_SQL,
    journeys.run_funnel_by_day: journeys.FUNNEL_BY_DAY_SQL,
    journeys.run_order_attribution: journeys.ORDER_ATTRIBUTION_SQL,
    journeys.run_coupon_response: journeys.COUPON_RESPONSE_SQL,
    orders.run_delivery_sla_breaches: orders.DELIVERY_SLA_BREACHES_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_root, job, tables):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), duck(folder), SQL[job])


def test_coupon_response_near_the_ends_of_validity(spark, scratch):
    """Made-up grants and orders of few members at few times, with missing values and repeated rows."""
    draw = random.Random(5)
    times = [dt.datetime(1969, 12, 20) + dt.timedelta(days=4 * i, microseconds=j) for i in range(12) for j in (-1, 0, 1)]
    members = [1, 1, 1, 2, 3, None]
    given = [(draw.choice(members), draw.choice((1, 1, 2, 3)), draw.choice((1, 2, None)), draw.choice(times)) for _ in range(150)]
    sold = [
        (i, draw.choice(members), draw.choice((2, 2, 1, None)), None, draw.choice((Decimal(5), Decimal(7), None)), draw.choice([*times, None]))
        for i in range(60)
    ]
    grants = spark.createDataFrame(given + given[:40], SCHEMAS["coupon_grants"])
    sold = spark.createDataFrame(sold, SCHEMAS["shop_orders"])
    pq.write_table(grants.toArrow(), os.path.join(scratch, "coupon_grants.parquet"))
    pq.write_table(sold.toArrow(), os.path.join(scratch, "shop_orders.parquet"))
    # Grants without a coupon or a time count nowhere.
    grants = grants.union(spark.createDataFrame([(1, None, 1, times[5]), (1, 1, 1, None)], SCHEMAS["coupon_grants"]))
    assert_same(journeys.coupon_response(grants, sold), duck(scratch), journeys.COUPON_RESPONSE_SQL)


def test_coupon_response_moves_orders_once(spark, sf001):
    """Grants are moved to find repeated rows, by coupon, and with the orders by member; then the sums."""
    plan = journeys.run_coupon_response(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 4


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_customers_hold_every_account_and_order(spark, data_root, tables):
    members, shop_orders = read_tables(spark, os.path.join(data_root, tables), "members", "shop_orders")
    found = identity.customer_master(members, shop_orders).toPandas()
    known = shop_orders.join(members, shop_orders["member_id"] == members["id"], "left_semi")
    assert found["customer_id"].is_unique
    assert found["accounts"].sum() == members.count()
    assert found["order_count"].sum() == known.count()


def test_recommendations_are_the_first_new_ones_of_the_ranking(spark, sf001):
    found = {}
    for r in orders.run_commodity_recommendations(spark, sf001).orderBy("rank").collect():
        found.setdefault(r.member_id, []).append(r.commodity_id)
    bought = duck(sf001).execute(
        """SELECT DISTINCT member_id, commodity_id FROM shop_orders JOIN order_goods USING (order_id)
        WHERE member_id IS NOT NULL AND commodity_id IS NOT NULL AND create_time < '2019-10-31'"""
    ).fetchall()
    own, buyers = {}, {}
    for member, commodity in bought:
        own.setdefault(member, set()).add(commodity)
        buyers[commodity] = buyers.get(commodity, 0) + 1
    ranking = sorted(buyers, key=lambda c: (-buyers[c], c))
    want = {m: [c for c in ranking if c not in goods][:10] for m, goods in own.items()}
    assert found == {m: goods for m, goods in want.items() if goods}


def test_warehouse_tables_equal_the_raw_ones_and_are_replaced(spark, data_root, sf0001):
    first = catalog.run_warehouse_load(spark, os.path.join(data_root, "odd"), "shop_test")
    assert first.count() > 0
    stored = spark_rows(catalog.run_warehouse_load(spark, sf0001, "shop_test"))
    raw = {name: read_table(spark, sf0001, name) for name in catalog.WAREHOUSE_TABLES}
    assert stored == spark_rows(catalog.profile(raw))
    assert spark_rows(reports.run_member_sex_breakdown(spark, CATALOG + "shop_test")) == spark_rows(
        reports.run_member_sex_breakdown(spark, sf0001)
    )


def test_distinct_buyers_are_exact_for_small_groups_in_one_scan(spark):
    # Made-up orders.
    day = dt.datetime(2019, 11, 1)
    rows = [(day, i % 700) for i in range(2000)] + [(day + dt.timedelta(days=1), None)]
    made = spark.createDataFrame(rows, "create_time timestamp_ntz, member_id long")
    found = approx.approx_daily_buyers(made)
    assert {r.day.day: r.buyers for r in found.collect()} == {1: 700, 2: 0}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
