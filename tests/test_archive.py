"""Archiving finished projects."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from tests.compare import assert_same, spark_rows
from tests.conftest import duck
from tests.tables import tables
from workledger.operators.archive import MOVED, archive_projects
from workledger.plans import archive
from workledger.plans.common import load
from workledger.plans.publish import Store
from workledger.plans.sql import statements

DAY = dt.date(2023, 1, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_archive_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(archive.archive_projects(spark, root), duck(root), statements()["archive_projects"])


def test_every_row_is_in_one_place_and_a_second_run_moves_nothing(spark, odd):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"), odd)
    assert archive_projects(store, DAY).count() > 0
    held = {name: Counter(spark_rows(store.read(name))) for name in MOVED}
    archived = {name: Counter(spark_rows(store.read(f"archived_{name}"))) for name in MOVED}
    for name, df in load(spark, odd, *MOVED).items():
        assert held[name] + archived[name] == Counter(spark_rows(df)) and archived[name]
    assert not {r[0] for r in held["modules"]} & {r[0] for r in archived["modules"]}
    assert not {r[1] for r in held["tasks"]} & {r[0] for r in archived["modules"]}
    assert not {r[0] for r in held["collaborations"]} & {r[0] for r in archived["tasks"]}
    assert archive_projects(store, DAY).count() == 0
    assert {name: Counter(spark_rows(store.read(name))) for name in MOVED} == held
    assert {name: Counter(spark_rows(store.read(f"archived_{name}"))) for name in MOVED} == archived


def test_later_task_or_missing_end_keeps_a_project(spark):
    """Made-up rows: "A" matches two projects, of which the smaller id counts."""
    old, new = dt.date(2022, 12, 31), DAY
    t = tables(
        spark,
        projects=[{"id": i, "end_date": end} for i, end in (("A", old), ("a ", old), ("B", old), ("C", None), ("D", new))],
        modules=[{"id": 1, "project_id": "a"}, {"id": 2, "project_id": "b "}, {"id": 3, "project_id": None}],
        tasks=[{"id": 10, "module_id": 1, "end_date": old}, {"id": 20, "module_id": 2, "start_date": new}],
        collaborations=[{"task_id": 10, "collaborator_id": 1}] * 2 + [{"task_id": None, "collaborator_id": 1}])
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish(t)
    assert sorted(map(tuple, archive_projects(store, DAY).collect())) == [("A", 1, 1, 2), ("a ", 0, 0, 0)]
    assert [store.read(name).count() for name in MOVED] == [3, 2, 1, 1]
