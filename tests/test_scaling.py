"""Steps whose rows must stay few or narrow on large tables, and their results against plain counts."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_plans import plan
from workledger.operators import find_keys
from workledger.operators.prefix import prefix_lookup
from workledger.operators.similar import similar_names
from workledger.plans import reports


def test_forms_of_names_are_never_broadcast(spark):
    accounts = spark.createDataFrame([(1, "Textil Norte"), (2, "Textil Nrote"), (3, "Otra")], "id long, legal_name string")
    found = similar_names(accounts)
    assert "SortMergeJoin" in plan(found)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2)]


@pytest.mark.parametrize("op, fold", [("sum", sum), ("max", lambda v: max(v, default=None))])
def test_prefix_lookup_sends_no_lists_with_the_queries(spark, op, fold):
    days = [None, *(dt.date(2024, 1, 30) + dt.timedelta(n) for n in range(0, 60, 7))]
    points = [(key, day, 3 * i + key) for key in (1, 2) for i, day in enumerate(days) if i % 3 != key]
    queries = [(key, day) for key in (1, 2, 3, None) for day in days] * 2
    found = prefix_lookup(spark.createDataFrame(points, "k long, day date, v int"), spark.createDataFrame(queries, "k long, d date"), "k", "d", op, "out")
    assert "collect_list" not in plan(found)
    expected = [(k, d, fold([v for key, day, v in points if key == k and day and day <= d]) if d else None) for k, d in queries]
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, (tuple(r) for r in map(tuple, expected))))


def test_sets_of_columns_are_counted_without_a_row_for_each(spark):
    rows = spark.createDataFrame([("x", None), (None, "x"), ("x", "x"), (None, None), ("x", None)], "a string, b string")
    sets = [("t", ("a",)), ("t", ("a", "b"))]
    assert "Generate" not in plan(find_keys.counts({"t": rows}, sets, find_keys.sketched))
    assert {s: round(n / find_keys.SKETCH_MARGIN) for s, n in find_keys.estimates({"t": rows}, sets).items()} == {sets[0]: 2, sets[1]: 4}
    assert find_keys.distinct_counts({"t": rows}, sets) == {sets[0]: 2, sets[1]: 4}


def test_back_pay_sums_rows_before_they_meet_collaborators(spark, sf001):
    name = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(name, "-1")
    try:
        assert plan(reports.back_pay(spark, sf001)).count("hashpartitioning(collaborator_id") == 2
    finally:
        spark.conf.unset(name)
