"""Text deliveries with unreadable lines (all lines are made up for the tests)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.tables import make
from workledger.plans.publish import Store
from workledger.schema import BOOKING_LOG
from workledger.sources import deliveries

GOOD = "1\t1\t2025-01-02 03:04:05\tbo\\tok\t7\t8\t\\N\t1.5"
LINES = {
    GOOD: None,
    "2\t1\t2025-01-02\t\\\\N\t7\t8\t9\t\\N": None,
    "3\t1\t2025-02-30\tbook\t7\t8\t9\t1": "entered_at",
    "4\t1\t10:30\tbook\t7\t8\t9\t1": "entered_at",
    "5\t1\t2025-01-02\tbook\t7\t8\tocho\t1": "hours",
    "6\t1\t2025-01-02\tbook\t7\t8\t9": "short line",
    "7\t1\t2025-01-02\tbook\t7\t8\t9\t1\t1": "long line",
    "\\N\t1\t2025-01-02\tbook\t7\t8\t9\t1": "log_id",
    "": "short line",
}


def written(lines) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="delivery-"), "lines.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.writelines(line + "\n" for line in lines)
    return path


@pytest.fixture
def store(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    deliveries.start(store, make(spark, "booking_log", [{"log_id": 100}]), BOOKING_LOG)
    return store


def contents(store):
    rows = {r.log_id: r for r in store.read("booking_log").collect()}
    return rows, {r.line: r.fault for r in store.read("booking_log_set_aside").collect()}


def test_each_line_is_loaded_or_set_aside_once(store):
    path = written([*LINES, *LINES])
    for _ in range(2):
        deliveries.add_delivery(store, path, BOOKING_LOG)
        rows, bad = contents(store)
        assert bad == {line: fault for line, fault in LINES.items() if fault}
        assert set(rows) == {1, 2, 100} and store.read("booking_log").count() == 3
        assert store.read("booking_log_set_aside").count() == len(bad)
    assert (rows[1].action, rows[1].hours, str(rows[1].hourly_rate)) == ("bo\tok", None, "1.5000")
    assert (rows[2].action, rows[2].hourly_rate) == ("\\N", None)


def test_stored_files_stay_and_a_stopped_load_changes_nothing(spark, store, monkeypatch):
    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(store.root) for f in fs if f.endswith(".parquet")}

    deliveries.add_delivery(store, written([GOOD]), BOOKING_LOG)
    before, stored = contents(store), files()
    second = written([GOOD.replace("1", "9", 1), "x"])
    with monkeypatch.context() as m:
        m.setattr(deliveries, "fault", lambda line, spec: F.when(line == "x", F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            deliveries.add_delivery(store, second, BOOKING_LOG)
    assert contents(Store(spark, store.root)) == before
    deliveries.add_delivery(store, second, BOOKING_LOG)
    assert set(contents(store)[0]) == {1, 9, 100}
    assert stored.items() <= files().items()
