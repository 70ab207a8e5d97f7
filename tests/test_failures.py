"""Failure cases: a stopped publish and a replayed or retried micro-batch (made-up rows)."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.tables import make, ts
from workledger.operators import operations as ops
from workledger.plans.publish import Store
from workledger.streaming.runner import make_handler


def _store(spark, base=None):
    return Store(spark, tempfile.mkdtemp(prefix="store-"), base)


def test_stopped_publish_leaves_previous_version(spark):
    store = _store(spark)
    first = make(spark, "tasks", [{"id": 1, "module_id": 1, "type_id": 1, "active": True}])
    store.publish({"tasks": first, "modules": make(spark, "modules", [])})
    broken = first.withColumn("id", F.when(F.col("id") == 1, F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        store.publish({"modules": make(spark, "modules", []), "tasks": broken})
    assert store.latest().number == 1
    assert [r.id for r in store.read("tasks").collect()] == [1]
    assert os.path.isdir(os.path.join(store.root, "v000002"))


def _requests(spark, rows):
    return make(spark, "change_requests", [
        {"request_id": i, "requested_at": ts(2025, 1, i), "action": "set_rate", "target_id": 1,
         "new_rate": D(rate)} for i, rate in rows])


def test_replayed_and_retried_batches_are_applied_once(spark):
    types = make(spark, "task_types", [{"id": 1, "name": "t", "base_rate": D("100")}])
    store = _store(spark)
    calls = {"n": 0}

    def compute(everything, batch, previous):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped before publishing")
        return dict(ops.rate_history(types, everything).tables)

    handle = make_handler(store, "change_requests", compute)
    first, second = _requests(spark, [(1, "110")]), _requests(spark, [(2, "120")])
    handle(first, 0)
    handle(first, 0)          # replay of a published batch: skipped
    handle(second, 1)
    with pytest.raises(RuntimeError):
        handle(_requests(spark, [(3, "130")]), 2)   # stops after writing its rows
    handle(_requests(spark, [(3, "130")]), 2)       # retried after the restart
    history = sorted((r.id, r.old_rate) for r in store.read("rate_history").collect())
    assert history == [(1, D("100.0000")), (2, D("110.0000")), (3, D("120.0000"))]
    assert store.latest().meta["batch_id"] == 2
    assert len(store.latest().meta["received"]) == 3
