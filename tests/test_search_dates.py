"""Search-log rankings and date jobs: reference SQL where it exists, brute force elsewhere."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest
from shoplens.plans import search
from tests.oracle import assert_same, duck

SQL_CASES = [
    ("parse_search_log", search.run_parse_search_log, search.PARSE_SEARCH_LOG_SQL),
    ("hot_terms", search.run_hot_terms, search.HOT_TERMS_SQL),
    ("log_top_lines", search.run_log_top_lines, search.LOG_TOP_LINES_SQL),
]


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(request, spark, name, run, sql, which):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), duck(folder), sql)


# ---- brute-force twins -------------------------------------------------------------

_PY = {"yyyy": "%Y", "MM": "%m", "dd": "%d", "HH": "%H", "mm": "%M", "ss": "%S"}


def log_lines(folder):
    import duckdb

    return [r[0] for r in duckdb.sql(f"SELECT value FROM '{folder}/search_log.parquet'").fetchall()]


def py_term(line):
    f = line.split("\t")
    return f[2] if len(f) >= 3 else None


def test_heavy_terms_bounds(spark, sf001):
    counts = collections.Counter(t for t in map(py_term, log_lines(sf001)) if t)
    n = sum(counts.values())
    got = {r.term: r["count"] for r in search.run_approx_heavy_terms(spark, sf001).collect()}
    for term, c in counts.items():
        if c >= 0.01 * n:
            assert term in got
        if c < 0.009 * n:
            assert term not in got
    for term, c in got.items():
        assert abs(c - counts[term]) <= 0.001 * n


def test_distinct_searchers_bounds(spark, sf001):
    lines = collections.Counter()
    users = collections.defaultdict(set)
    for line in log_lines(sf001):
        term = py_term(line)
        if not term:
            continue
        lines[term] += 1
        user = line.split("\t")[1]
        if user:
            users[term].add(user)
    top = sorted(lines.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = {r.term: (r.lines, r.users) for r in search.run_approx_distinct_searchers(spark, sf001).collect()}
    assert set(got) == {t for t, _ in top}
    for term, n in top:
        exact = len(users[term])
        assert got[term][0] == n
        if exact <= 10:
            assert got[term][1] == exact
        else:
            assert abs(got[term][1] - exact) <= 0.05 * exact


def test_hot_terms_text_folder_and_observation(spark, scratch):
    from pyspark.sql import Observation

    from shoplens.sources.search_log import read_search_log

    folder = f"{scratch}/log"
    # Made-up log lines for the test: a repeated term with an extra field, case variants,
    # an empty query and a line without fields.
    lines = ["t1\tu1\ttea", "t2\tu2\ttea\textra", "t3\tu1\tgreen tea", "t4\tu3\tTea", "t5\tu3\t", "broken"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(2).write.text(folder)
    obs = Observation("log")
    got = [tuple(r) for r in search.hot_terms(read_search_log(spark, folder), k=2, observation=obs).collect()]
    assert got == [("tea", 2), ("Tea", 1)]
    assert obs.get == {"lines": 6, "lines_without_term": 2}
