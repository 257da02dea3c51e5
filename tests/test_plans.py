"""Physical plans: top-k without a full sort, time filters in the scan, no Python per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from shoplens.plans import audience, orders, reports, search, tags, trends
from shoplens.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_hot_terms_uses_top_k(spark, sf001):
    text = plan_text(search.hot_terms(read_table(spark, sf001, "search_log")))
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text


def test_time_range_reaches_the_scan(spark, sf001):
    text = plan_text(trends.run_free_coupon_reminders(spark, sf001))
    text += plan_text(trends.free_coupon_reminders(spark.read.parquet(f"{sf001}/coupon_grants.parquet")))
    assert "GreaterThanOrEqual(create_time" in text and "LessThan(create_time" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(reports.run_member_sex_breakdown(spark, sf001))
    assert "ReadSchema: struct<sex:int>" in text


@pytest.mark.parametrize(
    "run",
    [
        tags.run_member_tags,
        reports.run_member_overview,
        search.run_hot_terms_by_day,
        audience.run_audience_search,
        orders.run_commodity_pairs,
    ],
)
def test_no_python_evaluation(spark, sf001, run):
    text = plan_text(run(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_command_line_lists_every_job():
    from shoplens.__main__ import jobs

    names = jobs()
    for name in ("member_tags", "hot_terms", "growth_curve", "stream_member_tags_upsert", "shop_table_validation"):
        assert name in names
    assert all(callable(fn) for fn in names.values())
