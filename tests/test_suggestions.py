"""Related searches against SQL over all pairs, and spelling variants against comparing all terms."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from shoplens.plans import suggestions
from shoplens.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("most_terms", [1, 3, 200])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_related_searches(spark, data_root, tables, most_terms):
    folder = os.path.join(data_root, tables)
    found = suggestions.related_searches(read_table(spark, folder, "search_log"), most_terms=most_terms)
    assert_same(found, duck(folder), suggestions.RELATED_SEARCHES_SQL)


def _related(searches, k=5):
    """Count shared users of all pairs of terms."""
    users = defaultdict(set)
    for user, term in searches:
        users[term].add(user)
    found = []
    for term in users:
        shared = sorted((-len(users[term] & users[other]), other) for other in users if other != term)
        found += [(term, other, -n, i + 1) for i, (n, other) in enumerate(x for x in shared[:k] if x[0] <= -2)]
    return sorted(found)


def test_a_user_who_searched_everything(spark):
    """Made-up log lines: two crawlers that search all terms, one that searches half, and ordinary users."""
    draw = random.Random(4)
    terms = [f"t{i:03d}" for i in range(150)]
    searches = [(bot, term) for bot in ("bot1", "bot2") for term in terms] + [("bot3", term) for term in terms[::2]]
    searches += [(f"u{i}", term) for i in range(60) for term in draw.choices(terms, k=draw.randint(1, 5))]
    lines = spark.createDataFrame([(f"2019-11-01 00:00:00\t{user}\t{term}\t1\t1\tx",) for user, term in searches], "value string")
    found = suggestions.related_searches(lines, most_terms=20)
    assert sorted(map(tuple, found.collect())) == _related(searches)


def _exchanged(plan):
    """Rows written by each exchange of a plan that ran."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _exchanged(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _exchanged(plan.plan())
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if kind == "ShuffleExchangeExec" else []
    return own + [n for i in range(plan.children().size()) for n in _exchanged(plan.children().apply(i))]


def test_each_pair_of_terms_is_moved_once(spark):
    """Made-up log lines: two users who searched the same 60 terms, which make 1770 pairs."""
    lines = spark.createDataFrame([(f"0\tu{i % 2}\tt{i // 2:02d}",) for i in range(120)], "value string").coalesce(1)
    found = suggestions.related_searches(lines)
    assert len(found.collect()) == 60 * 5
    assert max(_exchanged(found._jdf.queryExecution().executedPlan())) == 60 * 59 // 2


def test_rare_terms_and_lines_without_user_or_term(spark):
    """Made-up log lines; repeated ones count once."""
    lines = ["0\tu1\ta", "0\tu1\ta", "0\tu1\tB", "0\tu2\ta", "0\tu2\tB", "0\tu1\trare", "0\t\ta", "0\t\tB", "0\tu3\t", "0\tu3", "", None]
    found = suggestions.related_searches(spark.createDataFrame([(line,) for line in lines], "value string"))
    assert sorted(map(tuple, found.collect())) == [("B", "a", 2, 1), ("a", "B", 2, 1)]


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(counts):
    found = []
    for term, count in counts.items():
        near = [(-n, other) for other, n in counts.items() if n > count and _one_edit(term, other)]
        if near:
            found.append((term, count, min(near)[1], -min(near)[0]))
    return sorted(found)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_term_variants(spark, data_root, tables):
    log = read_table(spark, os.path.join(data_root, tables), "search_log")
    fields = [row.value.split("\t") for row in log.collect()]
    counts = Counter(f[2] for f in fields if len(f) > 2 and f[2])
    assert sorted(map(tuple, suggestions.term_variants(log).collect())) == _variants(counts)


def test_short_repeated_and_foreign_letters(spark):
    terms = ["a", "b", "b", "aa", "aa", "aa", "aab", "aba", "aba", "", "é", "é", "é", "茶", "茶", "茶", "茶叶", "Tea", "tea", "tea", "eta", "\U0001f600"]
    lines = spark.createDataFrame([(f"0\tu\t{term}",) for term in terms], "value string")
    assert sorted(map(tuple, suggestions.term_variants(lines).collect())) == _variants(Counter(t for t in terms if t))
