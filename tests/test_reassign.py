"""Bookings taken over by others, checked against the rules one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.conftest import data_dir
from tests.tables import tables, ts
from workledger.operators import reassign
from workledger.plans import rules


def check(root: str, found: list, limit: int) -> int:
    """Check every condition on the takeovers; returns how many there are."""
    tasks, verdicts = brute._tasks(root), brute.ingest_collaborations(root, limit=limit)
    stored = brute.read(root, "collaborations")
    rows = [(int(r.task_id), int(r.collaborator_id)) for r in stored[stored.entered_at < brute.CUT].itertuples()]
    rows += [v[:2] for v in verdicts if v[6]]
    assert sorted((r.task_id, r.collaborator_id) for r in found) == sorted({v[:2] for v in verdicts if v[7] in ("monthly quota", "overlap")})
    people = {int(i) for i in brute.read(root, "collaborators").id}
    owned, months, spans = Counter(rows), Counter(), defaultdict(list)

    def hold(task: int, person: int) -> None:
        start, end, _ = tasks.get(task, (None, None, None))
        if start is not None:
            months[person, start.year, start.month] += 1
        if start is not None and end is not None:
            spans[person].append((start, end))

    def free(task: int, person: int) -> bool:
        start, end, _ = tasks[task]
        return (not owned[task, person] and months[person, start.year, start.month] < limit
                and (end is None or not any(start <= e and s <= end for s, e in spans[person])))

    for row in rows:
        hold(*row)
    taken = [(r.task_id, r.new_collaborator_id) for r in found if r.new_collaborator_id is not None]
    for task, person in taken:  # the conditions are symmetric, so any order shows a breach
        assert person in people and free(task, person)
        owned[task, person] += 1
        hold(task, person)
    for r in found:
        if r.new_collaborator_id is None:
            assert not any(free(r.task_id, p) for p in people)
    return len(taken)


@pytest.mark.parametrize("folder, limit", [("sf001", 15), ("odd", 3)])
def test_takeovers_keep_the_rules_and_leave_nothing_possible(spark, request, folder, limit):
    root = request.getfixturevalue(folder)
    found = rules.reassign_rejected(spark, root, limit).collect()
    assert check(root, found, limit) > 0


def test_takeovers_do_not_depend_on_partitions(spark):
    small = data_dir("sf0.001")
    first = rules.reassign_rejected(spark, small).collect()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(rules.reassign_rejected(spark, small).collect(), key=str) == sorted(first, key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_steps_do_not_grow_with_the_bookings_of_a_month(spark, monkeypatch):
    days = [dt.date(2026, 3, d) for d in range(1, 29)]
    t = tables(spark, tasks=[{"id": i, "module_id": 1, "type_id": 1, "start_date": d, "end_date": d, "entered_at": ts(2026, 1, 1)} for i, d in enumerate(days)],
               collaborators=[{"id": 1, "first_name": "A", "last_name": "B"}])
    offers = t["tasks"].selectExpr("id AS task_id", "2L AS collaborator_id")
    steps, materialize = [], reassign.materialize
    monkeypatch.setattr(reassign, "materialize", lambda df: steps.append(df) or materialize(df))
    found = reassign.reassign(t, offers.limit(0), offers, limit=20).collect()
    assert sum(r.new_collaborator_id == 1 for r in found) == 20 and len(found) == 28
    assert len(steps) < 20


def test_nothing_on_offer(spark):
    t = tables(spark, tasks=[{"id": 1, "module_id": 1, "type_id": 1, "start_date": dt.date(2026, 3, 1), "end_date": dt.date(2026, 3, 2), "entered_at": ts(2026, 1, 1)}],
               collaborators=[{"id": 1, "first_name": "A", "last_name": "B"}])
    held = t["tasks"].selectExpr("id AS task_id", "1L AS collaborator_id")
    assert reassign.reassign(t, held, held.limit(0)).collect() == []
