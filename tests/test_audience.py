"""User documents, audiences and exports: SQL, brute force and write/read round trips."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from shoplens.plans import audience, tags
from tests.oracle import assert_same, duck, spark_rows


def py_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, float):
        return int(v) if v == int(v) and -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None
    return None


def py_decode(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None, None
    if not isinstance(doc, dict):
        return False, None, None
    name = doc.get("name")
    return True, name if isinstance(name, str) else None, py_int(doc.get("age"))


def docs(folder):
    return duckdb.sql(f"SELECT doc_id, body FROM '{folder}/user_docs.parquet'").fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_brute_force(request, spark, which):
    folder = request.getfixturevalue(which)
    want = sorted((d, *py_decode(b)) for d, b in docs(folder))
    got = sorted(tuple(r) for r in audience.run_decode_user_docs(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audience_search_sql_and_brute_force(request, spark, which):
    folder = request.getfixturevalue(which)
    df = audience.run_audience_search(spark, folder)
    assert_same(df, duck(folder), audience.AUDIENCE_SEARCH_SQL)
    want = set()
    for d, b in docs(folder):
        valid, name, age = py_decode(b)
        words = set(w for w in re.split(r"[^\w]+|_", (name or "").lower()) if w)
        if valid and ("eric" in words or (age is not None and 30 <= age <= 40)):
            want.add((d, b))
    assert {tuple(r) for r in df.collect()} == want


def test_audience_search_worked_example(spark):
    # Made-up user documents for the test, with a truncated and a non-object body.
    rows = [
        ("a", '{"name": "Jack", "age": 18}'),
        ("b", '{"name": "Eric", "age": 28}'),
        ("c", '{"name": "Ann", "age": 30}'),
        ("d", '{"name": "Bo", "age": "40"}'),
        ("e", '{"name": "Erica", "age": 41}'),
        ("f", '{"name": "eric b.", "age": null}'),
        ("g", '{"name": "Eric", "age": 35'),
        ("h", '["Eric", 35]'),
    ]
    df = spark.createDataFrame(rows, "doc_id string, body string")
    assert sorted(r.doc_id for r in audience.audience_search(df).collect()) == ["b", "c", "d", "f"]


def test_write_user_docs_round_trip_and_rerun(spark, sf001, scratch):
    target = f"{scratch}/users"
    first = audience.run_write_user_docs(spark, sf001, target).count()
    again = audience.run_write_user_docs(spark, sf001, target)
    want = sorted((d, n, a) for d, b in docs(sf001) for v, n, a in [py_decode(b)] if v)
    assert sorted(tuple(r) for r in again.collect()) == want
    assert first == again.count() == len(want)
    back = spark.read.schema(audience.USER_SCHEMA).json(target)
    assert back.groupBy("doc_id").count().where("count > 1").count() == 0


def test_member_tags_export_round_trip(spark, sf001, scratch):
    target = f"{scratch}/tags"
    audience.run_member_tags_export(spark, sf001, target)
    out = audience.run_member_tags_export(spark, sf001, target)
    assert spark_rows(out) == spark_rows(tags.run_member_tags(spark, sf001))
    assert out.select("member_id").distinct().count() == out.count()


def test_audience_from_tags_is_a_filter_of_tags(spark, sf001):
    t = tags.run_member_tags(spark, sf001).collect()
    want = sorted(
        r.member_id
        for r in t
        if r.order_count is not None and 2 <= r.order_count <= 10 and r.charge_money is not None and r.charge_money >= 0.01
    )
    got = sorted(r.member_id for r in audience.run_audience_from_tags(spark, sf001).collect())
    assert got == want


def test_select_audience_words_ranges_contains(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [(1, "green tea shop", 5, [1, 2]), (2, "Coffee", 50, [3]), (3, None, None, None)],
        "id long, note string, n int, goods array<bigint>",
    )
    def pick(**kw):
        return sorted(r.id for r in audience.select_audience(df, **kw).collect())

    assert pick(words={"note": "TEA"}) == [1]
    assert pick(ranges={"n": (10, None)}) == [2]
    assert pick(contains={"goods": 3}) == [2]
    assert pick(words={"note": "tea"}, ranges={"n": (40, 60)}) == [1, 2]
    assert pick(words={"note": "tea"}, ranges={"n": (40, 60)}, match="all") == []


def test_document_helpers(spark, scratch):
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType

    from shoplens.sources.documents import decode_documents, read_documents, search_documents, write_documents
    from shoplens.sources.sinks import report_json

    # Made-up documents for the test, one of them truncated.
    docs = spark.createDataFrame(
        [("a", '{"name": "Ann", "age": 30}'), ("b", '{"name": "Bo", "age": "x"}'), ("c", '{"name": "Cy"')],
        "doc_id string, body string",
    )
    fields = StructType(audience.USER_SCHEMA.fields[1:])
    typed = {r.doc_id: (r.name, r.age) for r in decode_documents(docs, fields).collect()}
    assert typed["a"] == ("Ann", 30) and typed["c"] == (None, None)
    records = spark.createDataFrame([("a", "Ann", 30), ("b", "Bo", None)], audience.USER_SCHEMA)
    target = f"{scratch}/docs"
    write_documents(records, target, "doc_id")
    write_documents(records, target, "doc_id")
    back = read_documents(spark, target, audience.USER_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == [("a", "Ann", 30), ("b", "Bo", None)]
    found = search_documents(back, F.col("age") >= 18).collect()
    assert [(r.doc_id, r.json) for r in found] == [("a", '{"name":"Ann","age":30}')]
    assert report_json(records).orderBy("value").first().value == '{"doc_id":"a","name":"Ann","age":30}'
