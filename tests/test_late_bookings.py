"""Bookings that arrive out of entry order, against a plain replay of all that arrived so far."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.test_streaming import split_copy
from workledger.plans.publish import job_store
from workledger.streaming import jobs as streams


def replay(root: str, bookings: pd.DataFrame, limit: int = 15) -> dict[int, tuple]:
    """log_id: (accepted, reason, rate), judging one booking after the other."""
    tasks = brute._tasks(root)
    types = {int(r.id): brute._none(r.base_rate) for r in brute.read(root, "task_types").itertuples()}
    kinds = {int(r.id): brute._none(r.kind) for r in brute.read(root, "collaborators").itertuples()}
    keys, months, held, out = set(), {}, {}, {}
    for r in bookings.sort_values(["entered_at", "task_id", "collaborator_id", "log_id"]).itertuples():
        task, person, hours = int(r.task_id), int(r.collaborator_id), brute._none(r.hours)
        start, end, kind = tasks.get(task, (None, None, None))
        base = types.get(kind)
        month = (person, start.year, start.month) if start is not None else None
        spans = held.setdefault(person, [])
        dated = start is not None and end is not None
        reason = ("missing task" if task not in tasks else "missing collaborator" if person not in kinds
                  else "bad hours" if hours is None or not 0 < hours <= 32767 else "duplicate key" if (task, person) in keys
                  else "no base rate" if base is None else "monthly quota" if month and months.get(month, 0) >= limit
                  else "overlap" if dated and any(start <= e and s <= end for s, e in spans) else None)
        rate = brute._none(r.hourly_rate)
        if reason is None:
            external = "E" in (kinds[person] or "").upper()
            rate = (base * Decimal("1.2")).quantize(Decimal("0.0001"), ROUND_HALF_UP) if external else base
            keys.add((task, person))
            months[month] = months.get(month, 0) + 1
            if dated:
                spans.append((start, end))
        out[int(r.log_id)] = reason is None, reason, rate
    return out


@pytest.fixture(scope="module")
def arrived(sf001):
    """The tables with the first four files of the log."""
    folder = split_copy(sf001, "booking_log", 1)
    path = os.path.join(folder, "booking_log_000.parquet")
    log = pq.read_table(path).filter(pc.field("file_number") <= 4)
    os.remove(path)
    pq.write_table(log, os.path.join(folder, "booking_log.parquet"))
    return folder


@pytest.fixture(scope="module")
def verdicts(arrived):
    """First and last verdict on each booking."""
    log = brute.read(arrived, "booking_log")
    log = log[log.action == "book"]
    first = {}
    for number in sorted(log.file_number.unique()):
        now = replay(arrived, log[log.file_number <= number])
        first |= {i: now[i][:2] for i in log[log.file_number == number].log_id}
    return {i: (*first[i], *v) for i, v in now.items()}


def test_late_bookings_turn_earlier_verdicts(spark, arrived, verdicts):
    found = {r.log_id: (r.first_accepted, r.first_reason, r.accepted, r.reason, r.hourly_rate)
             for r in streams.stream_collaborations_late(spark, arrived).collect()}
    assert found == verdicts
    assert any(v[0] and not v[2] for v in verdicts.values())
    store = job_store(spark, arrived, "stream_collaborations_late")
    accepted, rejected = streams.current_bookings(store)
    assert {r.log_id for r in accepted.collect()} == {i for i, v in verdicts.items() if v[2]}
    assert rejected.count() == sum(not v[2] for v in verdicts.values())
    earlier, _ = streams.current_bookings(store, store.version(2))
    log = brute.read(arrived, "booking_log")
    second = replay(arrived, log[(log.action == "book") & (log.file_number <= 2)])
    assert {r.log_id for r in earlier.collect()} == {i for i, v in second.items() if v[0]}
    added = store.read("verdicts").groupBy("step").count().collect()
    assert sum(r["count"] for r in added) < 2 * len(verdicts)  # a file adds few verdicts on earlier bookings


def test_last_verdicts_do_not_depend_on_the_files(spark, arrived, verdicts):
    folder = split_copy(arrived, "booking_log", 2)  # later entries arrive first
    for _ in range(2):  # the second run finds nothing new
        found = {r.log_id: (r.accepted, r.reason, r.hourly_rate)
                 for r in streams.stream_collaborations_late(spark, folder, files_per_batch=1).collect()}
        assert found == {i: v[2:] for i, v in verdicts.items()}


def test_late_bookings_need_no_calendar(spark, monkeypatch):
    """What stands is found from entry times alone; the bookings are made up."""
    import datetime as dt

    from tests.tables import make, tables, ts
    from workledger.operators import admission, late

    monkeypatch.setattr(admission, "islands", None)
    t = tables(spark, tasks=[{"id": i, "module_id": 1, "type_id": 1, "start_date": dt.date(2025, 3, s), "end_date": dt.date(2025, 3, e)}
                             for i, s, e in ((1, 1, 2), (2, 5, 9), (3, 8, 12))],
               task_types=[{"id": 1, "name": "x", "base_rate": Decimal("10")}],
               collaborators=[{"id": 7, "first_name": "a", "last_name": "b", "kind": "I"}])
    log = [{"log_id": i, "file_number": f, "action": "book", "task_id": i, "collaborator_id": 7, "entered_at": ts(2025, 1, day), "hours": 1}
           for i, f, day in ((1, 0, 1), (2, 0, 9), (3, 1, 5))]
    first = late.judge_arrivals(t, None, make(spark, "booking_log", log[:2]))
    changed = late.judge_arrivals(t, first, make(spark, "booking_log", log[2:]))
    assert {r.log_id: r.reason for r in first.collect()} == {1: None, 2: None}
    assert {r.log_id: r.reason for r in changed.collect()} == {2: "overlap", 3: None}
