"""Single changes by id (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import duck
from tests.tables import tables
from workledger.operators import calls
from workledger.plans.calls import call_procedures


def test_an_inactive_task_in_use_stays(spark):
    t = tables(spark, tasks=[{"id": 1, "active": False}, {"id": 2, "active": False}, {"id": 3}],
               collaborations=[{"task_id": 1, "collaborator_id": 5}])
    with pytest.raises(calls.InvalidCall, match="task 1"):
        calls.delete_task(t, 1)
    assert {r.id for r in calls.delete_task(t, 2).tables["tasks"].collect()} == {1, 3}
    assert calls.delete_task(t, 3).tables["tasks"].where("id = 3").first().active is False
    assert calls.delete_task(t, 4).rows == {"tasks": 0}


def test_calls_see_earlier_ones_and_errors_change_nothing(spark, sf001):
    con = duck(sf001)

    def count(sql):
        return con.sql(f"SELECT count(*) FROM {sql}").fetchall()[0][0]

    got = [tuple(r) for r in call_procedures(spark, sf001).orderBy("call_number").collect()]
    day = dt.date(2020, 7, 1)
    assert got[:5] == [
        (1, "done", count("client_accounts WHERE id = 1"), 0, 0), (2, "error", 0, 0, 0),
        (3, "done", 0, count("modules WHERE id = 8"),
         count(f"tasks WHERE module_id = 8 AND (start_date > DATE '{day}' OR end_date > DATE '{day}')")),
        (4, "error", 0, 0, 0), (5, "done", 0, count("modules WHERE id = 9"), count("tasks WHERE module_id = 9"))]
    used, there = count("collaborations WHERE task_id = 12"), count("tasks WHERE id = 12")
    assert got[6] == ((7, "error", 0, 0, 0) if used and there else (7, "done", 0, 0, there))
