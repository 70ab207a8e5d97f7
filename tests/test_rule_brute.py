"""Insert rules against row-at-a-time Python statements of the same rules."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import brute
from tests.compare import spark_rows
from workledger.plans import rules


def _same(df, expected):
    left = Counter(spark_rows(df))
    right = Counter(brute.normalize(expected))
    assert left == right, (f"{sum(left.values())} vs {sum(right.values())}; "
                           f"missing {list((right - left).items())[:3]}; extra {list((left - right).items())[:3]}")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reject_overlaps(spark, request, folder):
    root = request.getfixturevalue(folder)
    _same(rules.reject_overlaps(spark, root), brute.reject_overlaps(root))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_collaborations(spark, request, folder):
    root = request.getfixturevalue(folder)
    _same(rules.ingest_collaborations(spark, root), brute.ingest_collaborations(root))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_tasks(spark, request, folder):
    root = request.getfixturevalue(folder)
    _same(rules.ingest_tasks(spark, root), brute.ingest_tasks(root))


@pytest.mark.parametrize("limit", [1, 2])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_with_small_quota(spark, request, folder, limit):
    """Months fill up, so rows are rejected for each of the three reasons."""
    from workledger.operators import rules as ops_rules
    from workledger.plans.common import load
    from workledger.plans.rules import COLLAB_TABLES

    root = request.getfixturevalue(folder)
    t = load(spark, root, *COLLAB_TABLES)
    everything = t["collaborations"]
    change = ops_rules.ingest_collaborations(t, everything.where("false"), everything, limit=limit)
    _same(change.result, brute.ingest_collaborations(root, all_new=True, limit=limit))


@pytest.mark.parametrize("limit, busy_rows", [(15, 0), (2, 0), (2, 40), (15, 40)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_of_busy_collaborators(spark, request, folder, limit, busy_rows):
    """Collaborators with many rows are judged by their calendar, with the same verdicts."""
    from workledger.operators import rules as ops_rules
    from workledger.plans.common import load

    root = request.getfixturevalue(folder)
    t = load(spark, root, *rules.COLLAB_TABLES)
    everything = t["collaborations"]
    change = ops_rules.ingest_collaborations(t, everything.where("false"), everything, limit=limit, busy_rows=busy_rows)
    _same(change.result, brute.ingest_collaborations(root, all_new=True, limit=limit))


def test_rows_of_a_collaborator_are_shuffled_once(spark, sf001):
    from tests.test_plans import plan
    from workledger.operators import rules as ops_rules
    from workledger.plans.common import load

    t = load(spark, sf001, *rules.COLLAB_TABLES)
    new, existing = t["collaborations"].where("task_id % 2 = 0"), t["collaborations"].where("task_id % 2 = 1")
    judged = plan(ops_rules.judge_whole(t, existing, new, 15, ops_rules.MARKUP, ["hours"]))
    assert judged.count("hashpartitioning(__group") == 1 and "Window" not in judged
