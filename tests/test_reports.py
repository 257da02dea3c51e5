"""Member reports and the funnel against reference SQL, on the generated tables and odd rows."""

from __future__ import annotations

import json

import pytest

from shoplens.plans import reports
from tests.oracle import assert_same, duck

CASES = [
    ("member_sex_breakdown", reports.run_member_sex_breakdown, reports.MEMBER_SEX_BREAKDOWN_SQL),
    ("member_channel_breakdown", reports.run_member_channel_breakdown, reports.MEMBER_CHANNEL_BREAKDOWN_SQL),
    ("member_subscription_split", reports.run_member_subscription_split, reports.MEMBER_SUBSCRIPTION_SPLIT_SQL),
    ("member_heat", reports.run_member_heat, reports.MEMBER_HEAT_SQL),
    ("conversion_funnel", reports.run_conversion_funnel, reports.CONVERSION_FUNNEL_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(request, spark, name, run, sql, which):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), duck(folder), sql)


def test_overview_document_matches_parts(spark, sf001):
    report = json.loads(reports.run_member_overview(spark, sf001).collect()[0]["report"])
    assert set(report) == {"memberSexes", "memberChannels", "memberMpSubs", "memberHeat"}
    heat = reports.run_member_heat(spark, sf001).collect()[0]
    assert report["memberHeat"] == {
        "reg": heat.reg,
        "complete": heat.complete,
        "order": heat.ordered,
        "orderAgain": heat.order_again,
        "coupon": heat.coupon,
    }
    members = spark.read.parquet(f"{sf001}/members.parquet").count()
    assert sum(e["sexCount"] for e in report["memberSexes"]) == members
    assert sum(e["channelCount"] for e in report["memberChannels"]) == members
    assert report["memberMpSubs"]["mpSubCount"] + report["memberMpSubs"]["unSubCount"] == members
    sexes = {e.get("memberSex"): e["sexCount"] for e in report["memberSexes"]}
    want = {r.sex: r.sex_count for r in reports.run_member_sex_breakdown(spark, sf001).collect()}
    assert sexes == want
