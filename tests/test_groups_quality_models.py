"""Identity groups against union-find, table validation against SQL, learned scores by AUC."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest

from shoplens.operators.components import connected_components
from shoplens.plans import identity, models, quality


def union_find_groups(members):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for mid, phone, mp, addr in members:
        keys = []
        p = phone.replace(" ", "") if phone is not None else None
        if p and p != "null":
            keys.append(("p", p))
        if mp is not None and mp != "null":
            keys.append(("m", mp))
        if addr is not None:
            keys.append(("a", addr))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(mid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = mid
                find(mid)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    out = set()
    for members_ in comps.values():
        if len(members_) >= 2:
            out |= {(m, min(members_), len(members_)) for m in members_}
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_identity_groups_union_find(request, spark, which):
    folder = request.getfixturevalue(which)
    rows = duckdb.sql(
        f"SELECT id, phone, mp_open_id, address_default_id FROM '{folder}/members.parquet'"
    ).fetchall()
    got = {tuple(r) for r in identity.run_member_identity_groups(spark, folder).collect()}
    assert got == union_find_groups(rows)


def test_components_long_chain(spark):
    # A made-up chain 1-2-...-40 through keys shared by neighbours, plus an isolated pair.
    links = [(i, f"k{i}") for i in range(1, 41)] + [(i + 1, f"k{i}") for i in range(1, 40)] + [(100, "z"), (101, "z")]
    df = spark.createDataFrame(links, "node long, key string")
    got = {tuple(r) for r in connected_components(df).collect()}
    assert got == {(i, 1) for i in range(1, 41)} | {(100, 100), (101, 100)}


@pytest.mark.parametrize("order", ["rising", "falling", "shuffled"])
def test_components_need_few_rounds(spark, order):
    """The ids along a made-up chain of 600 nodes decide nothing: the rounds grow with its logarithm."""
    ids = list(range(600))
    if order == "falling":
        ids = [0, *range(599, 0, -1)]
    elif order == "shuffled":
        random.Random(4).shuffle(ids)
    links = [(node, place + side) for place, node in enumerate(ids) for side in (0, 1)]
    rounds = []
    found = connected_components(
        spark.createDataFrame(links, "node long, key long"), on_round=lambda: rounds.append(1)
    ).collect()
    assert {r.component for r in found} == {0} and len(found) == 600
    assert len(rounds) <= 12


VALIDATION_SQL = """
SELECT 'members', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)),
  count(*) FILTER (WHERE id IS NULL), 0 FROM members
UNION ALL SELECT 'shop_orders', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
  count(*) FILTER (WHERE order_id IS NULL),
  count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL))
  FROM shop_orders
UNION ALL SELECT 'order_goods', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_goods)),
  count(*) FILTER (WHERE order_id IS NULL),
  count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
  FROM order_goods
UNION ALL SELECT 'coupons', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coupons)),
  count(*) FILTER (WHERE id IS NULL), 0 FROM coupons
UNION ALL SELECT 'coupon_grants', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coupon_grants)),
  count(*) FILTER (WHERE member_id IS NULL),
  count(*) FILTER (WHERE (member_id IS NOT NULL AND member_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL))
                      OR (coupon_id IS NOT NULL AND coupon_id NOT IN (SELECT id FROM coupons WHERE id IS NOT NULL)))
  FROM coupon_grants
UNION ALL SELECT 'deliveries', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)),
  count(*) FILTER (WHERE member_id IS NULL),
  count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL))
  FROM deliveries
UNION ALL SELECT 'feedback', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feedback)),
  count(*) FILTER (WHERE id IS NULL),
  count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL))
  FROM feedback
UNION ALL SELECT 'member_actions', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM member_actions)),
  count(*) FILTER (WHERE action_id IS NULL),
  count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL))
  FROM member_actions
UNION ALL SELECT 'search_log', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM search_log)),
  count(*) FILTER (WHERE value IS NULL), 0 FROM search_log
UNION ALL SELECT 'user_docs', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_docs)),
  count(*) FILTER (WHERE doc_id IS NULL), 0 FROM user_docs
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_counts_and_quarantine(request, spark, which, scratch):
    from tests.oracle import duck

    folder = request.getfixturevalue(which)
    got = {r.table_name: tuple(r)[1:] for r in quality.run_shop_table_validation(spark, folder, scratch).collect()}
    want = {r[0]: tuple(int(x) for x in r[1:]) for r in duck(folder).execute(VALIDATION_SQL).fetchall()}
    assert got == want
    orphans = spark.read.parquet(os.path.join(scratch, "shop_orders")).count()
    assert orphans == want["shop_orders"][3]


def test_validation_rejects_wrong_schema(spark, scratch):
    from shoplens.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([("x", 1)], "id string, phone int").write.parquet(os.path.join(scratch, "members.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "members")


def auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    allv = sorted((s, y) for s, y in pairs)
    rank, i = {}, 0
    while i < len(allv):
        j = i
        while j < len(allv) and allv[j][0] == allv[i][0]:
            j += 1
        for t in range(i, j):
            rank.setdefault(allv[t][0], (i + j + 1) / 2)
        i = j
    r = sum(rank[s] for s in pos)
    return (r - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_propensity_auc(spark, sf001):
    scores = {r.member_id: r.score for r in models.run_repeat_buyer_propensity(spark, sf001).collect()}
    members = duckdb.sql(
        f"SELECT id FROM '{sf001}/members.parquet' WHERE create_time < TIMESTAMP '2019-10-31'"
    ).fetchall()
    buyers = {
        r[0]
        for r in duckdb.sql(
            f"""SELECT DISTINCT member_id FROM '{sf001}/shop_orders.parquet'
                WHERE create_time >= TIMESTAMP '2019-10-31' AND create_time < TIMESTAMP '2019-11-30'"""
        ).fetchall()
    }
    assert set(scores) == {m[0] for m in members}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    assert auc([(s, m in buyers) for m, s in scores.items()]) >= 0.70


def test_propensity_ignores_facts_after_cutoff(spark, sf001):
    from shoplens.sources.tables import read_tables

    tables = read_tables(
        spark, sf001, "members", "shop_orders", "order_goods", "coupon_grants", "deliveries", "member_actions"
    )
    cutoff = dt.datetime(2019, 10, 31)
    lit = __import__("pyspark.sql.functions", fromlist=["lit"]).lit
    cut = [
        tables[0],
        tables[1].where(tables[1].create_time < lit(cutoff).cast("timestamp_ntz")),
        tables[2],
        tables[3].where(tables[3].create_time < lit(cutoff).cast("timestamp_ntz")),
        tables[4].where(tables[4].pick_time < lit(cutoff).cast("timestamp_ntz")),
        tables[5].where(tables[5].ts < lit(cutoff).cast("timestamp_ntz")),
    ]
    a = {r.member_id: r.score for r in models.repeat_buyer_propensity(*tables).collect()}
    b = {r.member_id: r.score for r in models.repeat_buyer_propensity(*cut).collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[m] - b[m]) for m in a) < 1e-6


def test_segments_cover_members(spark, sf001):
    seg = models.run_member_segments_kmeans(spark, sf001)
    n = duckdb.sql(f"SELECT count(*) FROM '{sf001}/members.parquet'").fetchall()[0][0]
    rows = seg.collect()
    assert len(rows) == n and len({r.member_id for r in rows}) == n
    assert {r.segment for r in rows} <= set(range(5)) and len({r.segment for r in rows}) > 1
