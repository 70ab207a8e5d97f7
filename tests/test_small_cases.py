"""Hand-worked cases for each rule's boundaries and NULL paths (made-up rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.tables import make, tables, ts
from workledger.operators import operations as ops
from workledger.operators import reports, rules
from workledger.operators.overlaps import overlap_counts
from workledger.sources import apply_defaults
from workledger.schema import TASKS

d = dt.date


def _collab(task, person, rate=None, hours=1, at=None, active=True):
    return {"task_id": task, "collaborator_id": person, "hours": hours, "hourly_rate": rate,
            "active": active, "entered_at": at or ts(2025, 1, 1)}


def test_mean_rate_truncates_and_merges_same_name_and_rate(spark):
    t = tables(
        spark,
        task_types=[{"id": 1, "name": "Diseño", "base_rate": D("3")},
                    {"id": 2, "name": "Diseño", "base_rate": D("3")},
                    {"id": 3, "name": "Sin uso", "base_rate": D("1")}],
        tasks=[{"id": 10, "module_id": 1, "type_id": 1}, {"id": 11, "module_id": 1, "type_id": 2}],
        collaborations=[_collab(10, 1, D("1")), _collab(10, 2, D("2")), _collab(11, 3, D("2"))],
    )
    rows = reports.task_type_rates(t).collect()
    assert [(r.name, r.avg_rate) for r in rows] == [("Diseño", D("1.6666"))]


@pytest.mark.parametrize("literal,expected", [
    (False, ["Poca", "Poca", "Mediana", "Mediana", "Alta", None]),
    (True, ["Alta", "Alta", "Alta", "Poca", "Poca", None]),
])
def test_rate_gap_labels(spark, literal, expected):
    gaps = [D("-10"), D("499"), D("500"), D("501"), D("1000"), None]
    types, tasks, collabs = [], [], []
    for i, gap in enumerate(gaps):
        base = D("1000") if gap is not None else None
        types.append({"id": i, "name": f"t{i}", "base_rate": base})
        tasks.append({"id": 100 + i, "module_id": 1, "type_id": i})
        collabs.append(_collab(100 + i, 1, D("1000") + (gap if gap is not None else 0)))
    t = tables(spark, task_types=types, tasks=tasks, collaborations=collabs)
    rows = {r.name: r.variation for r in reports.task_type_rate_variance(t, literal).collect()}
    assert [rows[f"t{i}"] for i in range(len(gaps))] == expected


def test_collaborations_of_refuses_bad_ids(spark):
    t = tables(spark, collaborations=[_collab(1, 5, D("1"), active=False)])
    assert reports.collaborations_of(t, 5).count() == 1
    assert reports.collaborations_of(t, 6).count() == 0
    for bad in (None, -1):
        with pytest.raises(ValueError):
            reports.collaborations_of(t, bad)


def test_projects_between_bounds(spark):
    t = tables(spark, projects=[
        {"id": "A", "client_id": 1, "name": "a", "estimated_cost": D("1"),
         "start_date": d(2021, 1, 1), "end_date": d(2023, 12, 31)},
        {"id": "B", "client_id": 1, "name": "b", "estimated_cost": D("1"),
         "start_date": d(2021, 1, 1), "end_date": None},
    ])

    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(reports.projects_between(t, d(2023, 12, 31), d(2021, 1, 1))) == ["A"]
    assert ids(reports.projects_between(t, d(2021, 1, 1), d(2023, 12, 31))) == ["A"]
    assert ids(reports.projects_between(t, None, d(2023, 12, 31))) == []


def test_contact_updates(spark):
    clients = make(spark, "client_accounts", [
        {"id": 1, "legal_name": "X", "tax_id": "1", "type_id": 1, "email": "old", "mobile": "m"}])
    log = make(spark, "change_requests", [
        {"request_id": 1, "requested_at": ts(2025, 1, 1), "action": "set_contact", "target_id": 1,
         "contact_type": 1, "value": "first"},
        {"request_id": 2, "requested_at": ts(2025, 1, 2), "action": "set_contact", "target_id": 1,
         "contact_type": 1, "value": "second"},
        {"request_id": 3, "requested_at": ts(2025, 1, 1), "action": "set_contact", "target_id": 1,
         "contact_type": 2, "value": "phone"},
        {"request_id": 4, "requested_at": ts(2025, 1, 1), "action": "set_contact", "target_id": 1,
         "contact_type": 3, "value": None},
        {"request_id": 5, "requested_at": ts(2025, 1, 1), "action": "set_contact", "target_id": 1,
         "contact_type": 4, "value": "bad"},
    ])
    change = ops.update_client_contacts(clients, log)
    row = change.tables["client_accounts"].collect()[0]
    assert (row.email, row.phone, row.mobile) == ("second", "phone", None)
    assert [r.request_id for r in change.rejected["change_requests"].collect()] == [5]


def _priced(spark, kind, base):
    t = tables(
        spark,
        tasks=[{"id": 1, "module_id": 1, "type_id": 1}],
        task_types=[{"id": 1, "name": "x", "base_rate": base}],
        collaborators=[{"id": 1, "first_name": "a", "last_name": "b", "kind": kind}],
    )
    new = make(spark, "collaborations", [_collab(1, 1, D("9"))])
    return rules.price_collaborations(t, new).collect()[0]


def test_pricing(spark):
    assert _priced(spark, "I", D("3000")).hourly_rate == D("3000.0000")
    assert _priced(spark, "e", D("3000")).hourly_rate == D("3600.0000")
    r = _priced(spark, "I", None)
    assert (r.accepted, r.reason, r.hourly_rate) == (False, "no base rate", None)


def _quota_tables(spark):
    tasks = [{"id": i, "module_id": 1, "type_id": 1, "start_date": d(2025, 3, i),
              "end_date": d(2025, 3, i)} for i in range(1, 21)]
    tasks.append({"id": 99, "module_id": 1, "type_id": 1, "start_date": d(2026, 3, 1),
                  "end_date": d(2026, 3, 1)})
    return tables(spark, tasks=tasks)


def test_monthly_quota(spark):
    t = _quota_tables(spark)
    existing = make(spark, "collaborations", [_collab(i, 7) for i in range(1, 15)])
    new = make(spark, "collaborations", [_collab(i, 7, at=ts(2026, 1, 2, i)) for i in (15, 16, 17)]
               + [_collab(99, 7, at=ts(2026, 1, 3))])
    out = {r.task_id: r.reason for r in rules.enforce_monthly_quota(t, existing, new).collect()}
    assert out == {15: None, 16: "monthly quota", 17: "monthly quota", 99: None}


def test_overlaps_only_the_middle_one(spark):
    t = tables(spark, tasks=[
        {"id": 1, "module_id": 1, "type_id": 1, "start_date": d(2026, 2, 1), "end_date": d(2026, 2, 3)},
        {"id": 2, "module_id": 1, "type_id": 1, "start_date": d(2026, 2, 3), "end_date": d(2026, 2, 5)},
        {"id": 3, "module_id": 1, "type_id": 1, "start_date": d(2026, 2, 5), "end_date": d(2026, 2, 7)},
        {"id": 4, "module_id": 1, "type_id": 1},
    ])
    existing = make(spark, "collaborations", [])
    new = make(spark, "collaborations", [_collab(i, 3, at=ts(2026, 1, 5, i)) for i in (1, 2, 3, 4)])
    out = {r.task_id: r.reason for r in rules.reject_overlaps(t, existing, new).collect()}
    assert out == {1: None, 2: "overlap", 3: None, 4: None}


def test_rejected_row_uses_neither_quota_nor_overlap(spark):
    tasks = [{"id": i, "module_id": 1, "type_id": 1, "start_date": d(2026, 3, i),
              "end_date": d(2026, 3, i)} for i in range(1, 15)]
    tasks += [{"id": 50, "module_id": 1, "type_id": 1, "start_date": d(2026, 3, 2),
               "end_date": d(2026, 3, 2)},
              {"id": 51, "module_id": 1, "type_id": 1, "start_date": d(2026, 3, 20),
               "end_date": d(2026, 3, 21)}]
    t = tables(spark, tasks=tasks, task_types=[{"id": 1, "name": "x", "base_rate": D("10")}],
               collaborators=[{"id": 7, "first_name": "a", "last_name": "b", "kind": "I"}])
    existing = make(spark, "collaborations", [_collab(i, 7, D("10")) for i in range(1, 15)])
    new = make(spark, "collaborations", [_collab(50, 7, D("1"), at=ts(2026, 4, 1)),
                                         _collab(51, 7, D("1"), at=ts(2026, 4, 2))])
    out = {r.task_id: (r.reason, r.hourly_rate)
           for r in rules.ingest_collaborations(t, existing, new).result.collect()}
    assert out == {50: ("overlap", D("1.0000")), 51: (None, D("10.0000"))}


def test_deadline_extension(spark):
    modules = make(spark, "modules", [
        {"id": 1, "name": "m", "estimated_cost": D("1"), "estimated_hours": 1, "project_id": "P",
         "estimated_end_date": d(2026, 6, 10)},
        {"id": 2, "name": "n", "estimated_cost": D("1"), "estimated_hours": 1, "project_id": "P"},
    ])
    new = make(spark, "tasks", [
        {"id": 1, "module_id": 1, "type_id": 1, "start_date": d(2026, 6, 12), "end_date": d(2026, 6, 20)},
        {"id": 2, "module_id": 2, "type_id": 1, "start_date": d(2026, 6, 12), "end_date": d(2026, 6, 20)},
    ])
    plain = {r.module_id: r.new_estimated_end_date
             for r in rules.extend_module_deadlines(modules, new).result.collect()}
    literal = {r.module_id: r.new_estimated_end_date
               for r in rules.extend_module_deadlines(modules, new, literal=True).result.collect()}
    assert plain == {1: d(2026, 6, 20), 2: None}
    assert literal == {1: d(2026, 6, 12), 2: None}


def test_two_stage_delete(spark):
    tasks = make(spark, "tasks", [{"id": 1, "module_id": 1, "type_id": 1, "active": True},
                                  {"id": 2, "module_id": 1, "type_id": 1, "active": False},
                                  {"id": 3, "module_id": 1, "type_id": 1, "active": False}])
    collabs = make(spark, "collaborations", [_collab(3, 1)])
    log = make(spark, "change_requests", [
        {"request_id": i, "requested_at": ts(2025, 1, i), "action": "delete_task", "target_id": tid}
        for i, tid in ((1, 1), (2, 2), (3, 3), (4, 1), (5, 2))])
    change = ops.delete_tasks(tasks, collabs, log)
    out = {r.request_id: r.outcome for r in change.result.collect()}
    assert out == {1: "deactivated", 2: "removed", 3: "rejected", 4: "removed", 5: "none"}
    assert sorted(r.id for r in change.tables["tasks"].collect()) == [3]


def test_rate_history_logs_real_changes_only(spark):
    types = make(spark, "task_types", [{"id": i, "name": f"t{i}", "base_rate": D("100")}
                                       for i in (1, 2, 3)] + [{"id": 4, "name": "t4", "base_rate": None}])
    log = make(spark, "change_requests", [
        {"request_id": 1, "requested_at": ts(2025, 1, 1), "action": "set_rate", "target_id": 1,
         "new_rate": D("120")},
        {"request_id": 2, "requested_at": ts(2025, 1, 2), "action": "set_rate", "target_id": 2,
         "new_rate": D("100")},
        {"request_id": 3, "requested_at": ts(2025, 1, 3), "action": "set_rate", "target_id": 4,
         "new_rate": D("100")},
        {"request_id": 4, "requested_at": ts(2025, 1, 4), "action": "set_rate", "target_id": 3,
         "new_rate": None},
    ])
    change = ops.rate_history(types, log)
    rows = [(r.id, r.task_type_id, r.old_rate) for r in change.result.collect()]
    assert rows == [(1, 1, D("100.0000"))]
    rates = {r.id: r.base_rate for r in change.tables["task_types"].collect()}
    assert rates == {1: D("120.0000"), 2: D("100.0000"), 3: None, 4: D("100.0000")}


def test_omitted_flag_defaults_but_explicit_null_stays(spark):
    omitted = spark.createDataFrame([(1, 2, 3)], "id bigint, module_id bigint, type_id bigint")
    explicit = spark.createDataFrame([(1, 2, 3, None)],
                                     "id bigint, module_id bigint, type_id bigint, active boolean")
    assert apply_defaults(omitted, TASKS).collect()[0].active is True
    assert apply_defaults(explicit, TASKS).collect()[0].active is None


def test_soft_delete_is_idempotent(spark):
    tasks = make(spark, "tasks", [{"id": i, "module_id": 1, "type_id": 1, "active": True}
                                  for i in (1, 2)])
    log = make(spark, "change_requests", [
        {"request_id": 1, "requested_at": ts(2025, 1, 1), "action": "delete_task", "target_id": 1}])
    once = ops.soft_delete_tasks(tasks, log).result
    twice = ops.soft_delete_tasks(once, log).result
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.active for r in once.collect()} == {1: False, 2: True}


def test_raise_mode_fails_the_whole_batch(spark):
    t = tables(spark, tasks=[{"id": 1, "module_id": 1, "type_id": 1}],
               task_types=[{"id": 1, "name": "x", "base_rate": None}],
               collaborators=[{"id": 1, "first_name": "a", "last_name": "b", "kind": "I"}])
    new = make(spark, "collaborations", [_collab(1, 1, D("5"), at=ts(2026, 2, 1))])
    existing = make(spark, "collaborations", [])
    with pytest.raises(ValueError, match="no base rate"):
        rules.ingest_collaborations(t, existing, new, on_error="raise")
    change = rules.ingest_collaborations(t, existing, new)
    assert change.rejected["collaborations"].count() == 1


def test_keyed_updates_and_restricted_delete(spark):
    from workledger.operators.changes import delete_restrict, update_by_key, update_where

    tasks = make(spark, "tasks", [{"id": i, "module_id": 1, "type_id": 1, "active": True}
                                  for i in (1, 2, 3)])
    moved = update_by_key(tasks, spark.createDataFrame([(2, 9)], "id bigint, module_id bigint"),
                          ["id"], ["module_id"])
    assert {r.id: r.module_id for r in moved.collect()} == {1: 1, 2: 9, 3: 1}
    cleared = update_where(tasks, F.col("id") >= 2, {"active": None})
    assert {r.id: r.active for r in cleared.collect()} == {1: True, 2: None, 3: None}
    collabs = make(spark, "collaborations", [_collab(3, 1)])
    ids = spark.createDataFrame([(2,), (3,)], "id bigint")
    kept, blocked = delete_restrict(tasks, ids, "id", [(collabs, "task_id")])
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    assert [r.id for r in blocked.collect()] == [3]


def test_inverted_intervals_are_counted_in_any_month(spark):
    """Made-up intervals, some reversed and one over centuries, against a plain count of all pairs."""
    days = [d(1000, 1, 1), d(2024, 1, 31), d(2024, 2, 1), d(2024, 2, 29), d(2024, 4, 15), d(2025, 1, 1), d(9000, 1, 1)]
    spans = [(key, s, e) for key in (1, 2) for s in days for e in days if key == 1 or s <= e]
    rows = [(key, i, s, e) for i, (key, s, e) in enumerate(spans)]
    found = overlap_counts(spark.createDataFrame(rows, "collaborator_id long, task_id long, s date, e date")).collect()
    expected = {i: sum(k == key and j != i and s2 <= e and s <= e2 for k, j, s2, e2 in rows) for key, i, s, e in rows}
    assert {i: n for i, n in expected.items() if n} == {r.task_id: r.overlap_count for r in found if r.overlap_count}
