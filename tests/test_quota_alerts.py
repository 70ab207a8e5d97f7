"""Monthly limits reached, against a plain walk through the log."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests import brute
from tests.compare import spark_rows
from tests.test_streaming import split_copy
from workledger.streaming import jobs as streams


def walk(root: str) -> list[tuple]:
    tasks, loads, found = brute._tasks(root), defaultdict(set), []

    def month(r):
        start = tasks.get(int(r.task_id), (None,))[0]
        return None if start is None else (int(r.collaborator_id), start.replace(day=1))

    for r in brute.read(root, "collaborations").itertuples():
        if m := month(r):
            loads[m].add(int(r.task_id))
    log = brute.read(root, "booking_log")
    for r in log[log.action == "book"].sort_values(["file_number", "entered_at", "log_id"]).itertuples():
        if (m := month(r)) and int(r.task_id) not in loads[m]:
            loads[m].add(int(r.task_id))
            if len(loads[m]) == 15:
                found.append((*m, int(r.log_id), int(r.file_number), r.entered_at.to_pydatetime()))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alerts_name_the_booking_that_fills_a_month(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = sorted(map(str, brute.normalize(walk(root))))
    assert sorted(map(str, spark_rows(streams.quota_alerts(spark, root)))) == expected and expected


def test_alerts_come_once_over_several_batches_and_runs(spark, sf001):
    folder = split_copy(sf001, "booking_log", 3, order="log_id")
    batches = [spark_rows(streams.quota_alerts(spark, folder, files_per_batch=1)) for _ in range(2)]
    assert sorted(map(str, batches[0])) == sorted(map(str, batches[1]))
    months = [r[:2] for r in batches[0]]
    assert len(months) == len(set(months)) and set(months) == {r[:2] for r in walk(sf001)}
