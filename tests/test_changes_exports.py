"""Changes between loads, repeatable exports to an index or folder, and loads that are stored whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators.workspace import lasting_folder
from shoplens.plans import audience, reports, search, tags
from shoplens.sources import catalog, changes, documents
from shoplens.sources.search_log import read_search_log
from shoplens.sources.tables import SchemaMismatch, read_table
from tests.fake_index import FakeIndex
from tests.oracle import spark_rows


@pytest.fixture()
def index(spark, scratch):
    spark.dataSource.register(FakeIndex)
    return os.path.join(scratch, "index")


def _loads(spark):
    """Made-up loads with every kind of difference."""
    schema = "id long, name string, `odd.name` int, tags array<int>"
    old = [(1, "a", 1, [1]), (2, None, 2, []), (3, "c", None, None), (4, "d", 4, [4]), (5, "x ", 5, None)]
    new = [(1, "a", 1, [1]), (2, "b", 3, []), (3, "c", None, []), (5, "x", 5, None), (6, None, None, None)]
    return spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)


def test_changes_lead_from_the_old_load_to_the_new_one(spark):
    old, new = _loads(spark)
    found = changes.changes_between(old, new)
    kinds = {r.id: (r.change, r.changed_columns) for r in found.collect()}
    assert kinds == {
        2: ("changed", ["name", "odd.name"]),
        3: ("changed", ["tags"]),
        4: ("deleted", []),
        5: ("changed", ["name"]),
        6: ("added", []),
    }
    assert spark_rows(changes.apply_changes(old, found)) == spark_rows(new)
    assert changes.changes_between(new, new).count() == 0


def test_changes_bring_an_index_up_to_date(spark, index):
    old, new = (df.withColumnRenamed("odd.name", "odd") for df in _loads(spark))
    documents.write_documents(old, index, "id", "fake_index")
    changes.publish_changes(changes.changes_between(old, new), index, fmt="fake_index")
    assert spark_rows(documents.read_documents(spark, index, new.schema, "fake_index")) == spark_rows(new)


def test_a_rerun_replaces_documents_and_leaves_older_ones_of_an_index(spark, index, sf0001):
    gone = spark.createDataFrame([("gone", "Made Up", 1)], audience.USER_SCHEMA)
    documents.write_documents(gone, index, "doc_id", "fake_index")
    records = audience.run_write_user_docs(spark, sf0001, index, "fake_index")
    again = audience.run_write_user_docs(spark, sf0001, index, "fake_index")
    assert spark_rows(again) == spark_rows(records)
    assert len(os.listdir(index)) == records.count() + 1


@pytest.mark.parametrize(
    "job, name", [(audience.run_write_user_docs, "user_docs"), (audience.run_member_tags_export, "member_tags")]
)
def test_a_rerun_without_a_target_replaces_documents(spark, sf0001, job, name):
    wanted = spark_rows(job(spark, sf0001))
    again = job(spark, sf0001)
    assert spark_rows(again) == wanted
    assert spark.read.schema(again.schema).json(lasting_folder(spark, name)).count() == len(wanted)


def test_a_column_that_is_not_declared_fails_the_load(spark, scratch, sf0001):
    for name in catalog.WAREHOUSE_TABLES:
        extra = {"extra": F.lit(1)} if name == "coupons" else {}
        read_table(spark, sf0001, name).withColumns(extra).write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="undeclared column extra"):
        catalog.run_warehouse_load(spark, scratch, "shop_extra")


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_tables_stored_by_member_join_without_a_shuffle(spark, data_root):
    folder = os.path.join(data_root, "odd")
    catalog.run_bucketed_shop_tables(spark, os.path.join(data_root, "sf0.001"), "shop_buckets")
    found = {r.table_name: r for r in catalog.run_bucketed_shop_tables(spark, folder, "shop_buckets").collect()}
    raw = {name: read_table(spark, folder, name) for name in catalog.MEMBER_TABLES}
    stored = {name: read_table(spark, "catalog:shop_buckets", name) for name in raw}
    for name, df in raw.items():
        assert spark_rows(stored[name]) == spark_rows(df)
        assert found[name].row_count == df.count() >= found[name].largest_bucket > 0
    goods, coupons = (read_table(spark, folder, name) for name in ("order_goods", "coupons"))

    def built(t):
        return tags.member_tags(t["members"], t["shop_orders"], goods, t["coupon_grants"], coupons, t["deliveries"], t["feedback"])

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        per_member = [stored[n].groupBy("member_id").agg(F.count("*").alias(n)) for n in ("coupon_grants", "deliveries", "feedback", "member_actions")]
        joined = stored["members"].withColumnRenamed("id", "member_id")
        for part in per_member:
            joined = joined.join(part, "member_id", "left")
        assert _exchanges(joined) == 0
        # What is left are the joins by order and by coupon, and the groupings that follow them.
        assert _exchanges(built(stored)) < _exchanges(built(raw))
        assert spark_rows(built(stored)) == spark_rows(built(raw))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_carriage_return_is_part_of_a_term(spark, scratch):
    log = spark.createDataFrame([("0\tu\tred\rshoes\t1",), ("0\tu\tred\rshoes\t1",), ("0\tu\tred\t1",)], "value string")
    log.write.option("lineSep", "\n").text(scratch + "/log")
    for back in (read_search_log(spark, scratch + "/log"), read_table(spark, f"text:{scratch}/log", "search_log")):
        assert [tuple(r) for r in search.hot_terms(back).collect()] == [("red\rshoes", 2), ("red", 1)]


def test_legacy_funnel_counts_orders_without_a_member_as_one_buyer(spark):
    # Made-up rows.
    actions = spark.createDataFrame([(None, "click")], "member_id long, stage string")
    orders = spark.createDataFrame([(None, 2), (None, 2), (1, 2), (1, 2), (2, 2)], "member_id long, order_status int")
    grants = spark.createDataFrame([(None, 1), (1, 1)], "member_id long, coupon_channel int")
    assert reports.conversion_funnel(actions, orders, grants).first()[3:] == (2, 1, 1)
    assert reports.conversion_funnel(actions, orders, grants, as_written=True).first()[3:] == (3, 2, 1)
