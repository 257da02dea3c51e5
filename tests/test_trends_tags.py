"""Daily trends and member tags against reference SQL, on the generated tables and odd rows."""

from __future__ import annotations

import pytest

from shoplens.plans import tags, trends
from tests.oracle import assert_same, duck

CASES = [
    ("daily_registrations", trends.run_daily_registrations, trends.DAILY_REGISTRATIONS_SQL),
    ("daily_orders", trends.run_daily_orders, trends.DAILY_ORDERS_SQL),
    ("week_over_week", trends.run_week_over_week, trends.WEEK_OVER_WEEK_SQL),
    ("free_coupon_reminders", trends.run_free_coupon_reminders, trends.FREE_COUPON_REMINDERS_SQL),
    ("coupon_reminders", trends.run_coupon_reminders, trends.COUPON_REMINDERS_SQL),
    ("growth_curve", trends.run_growth_curve, trends.GROWTH_CURVE_SQL),
    ("tag_profile", tags.run_tag_profile, tags.TAG_PROFILE_SQL),
    ("tag_orders", tags.run_tag_orders, tags.TAG_ORDERS_SQL),
    ("tag_free_coupon", tags.run_tag_free_coupon, tags.TAG_FREE_COUPON_SQL),
    ("tag_coupon_dates", tags.run_tag_coupon_dates, tags.TAG_COUPON_DATES_SQL),
    ("tag_recharge", tags.run_tag_recharge, tags.TAG_RECHARGE_SQL),
    ("tag_delivery_time", tags.run_tag_delivery_time, tags.TAG_DELIVERY_TIME_SQL),
    ("tag_feedback", tags.run_tag_feedback, tags.TAG_FEEDBACK_SQL),
    ("member_tags", tags.run_member_tags, tags.MEMBER_TAGS_SQL),
    ("tag_coverage", tags.run_tag_coverage, tags.TAG_COVERAGE_SQL),
    ("coupon_grant_repeats", trends.run_coupon_grant_repeats, trends.COUPON_GRANT_REPEATS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(request, spark, name, run, sql, which):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), duck(folder), sql)
