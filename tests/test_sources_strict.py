"""Text logs and exact schemas."""

from __future__ import annotations

import pytest

from shoplens.plans import search
from shoplens.sources.tables import SchemaMismatch
from shoplens.sources.validation import read_validated


def test_hot_terms_of_text_files_report_lines_without_a_term(spark, scratch):
    # Log lines made up for the test: two have no term.
    lines = ["t\tu\ttea", "t\tu\ttea\t1", "t\tv\tcup", "t\tu", "t\tu\t"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/log")
    log = search._log(spark, f"text:{scratch}/log")
    got = search.deliver_hot_terms(log, f"{scratch}/quality")
    assert [tuple(r) for r in got.collect()] == [("tea", 2), ("cup", 1)]
    assert [r.asDict() for r in spark.read.json(f"{scratch}/quality").collect()] == [{"lines": 5, "lines_without_term": 2}]
    assert search.run_hot_terms(spark, f"text:{scratch}/log").count() == 2


@pytest.mark.parametrize("columns", ["id, coupon_price, 1 AS extra", "id, CAST(coupon_price AS double) AS coupon_price", "id"])
def test_validation_stops_at_any_other_schema(spark, sf0001, scratch, columns):
    spark.read.parquet(f"{sf0001}/coupons.parquet").selectExpr(*columns.split(", ")).write.parquet(f"{scratch}/coupons.parquet")
    with pytest.raises(SchemaMismatch):
        read_validated(spark, scratch, ["coupons"])
