"""Single changes by id, each published as one version or not at all."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from workledger.operators import calls
from workledger.plans.common import load
from workledger.plans.publish import Store
from workledger.session import shared_root

AS_OF = dt.date(2020, 7, 1)
# The calls of the standard run, in order: function and arguments.
CALLS = [
    (calls.set_contact, (1, 1, "nuevo@correo.example")),
    (calls.set_contact, (1, 4, "nuevo@correo.example")),
    (calls.retire_module, (8, AS_OF)),
    (calls.retire_module, (-1, AS_OF)),
    (calls.delete_module, (9,)),
    (calls.delete_task, (12,)),
    (calls.delete_task, (12,)),
]


def call_procedures(spark: SparkSession, root: str) -> DataFrame:
    """Run the standard calls, each on the tables that the ones before it left, and report them."""
    t = load(spark, root, "client_accounts", "modules", "tasks", "collaborations")
    store = Store(spark, f"{shared_root(spark)}/workledger/calls-{uuid.uuid4().hex}", base=root)
    report = []
    for number, (call, arguments) in enumerate(CALLS, 1):
        outcome, rows = "done", {}
        try:
            done = call(t, *arguments)
        except calls.InvalidCall:
            outcome = "error"
        else:
            rows = done.rows
            if done.tables:
                version = store.publish(done.tables, {"call": call.__name__})
                t = t | store.tables(done.tables, version)
        report.append((number, outcome, *(rows.get(name, 0) for name in ("client_accounts", "modules", "tasks"))))
    return spark.createDataFrame(
        report, "call_number int, outcome string, client_rows bigint, module_rows bigint, task_rows bigint")
