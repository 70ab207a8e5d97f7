"""Jobs that apply the change-request log and publish the next tables.

Each job reads its tables from ``root``, computes the next versions,
publishes them together into its store (see ``workledger.plans.publish``)
and returns its result read back from the published files, so the result
no longer depends on the lineage that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workledger.operators import changes as ch
from workledger.operators import clients, corrections
from workledger.operators import operations as ops
from workledger.plans.common import load
from workledger.plans.publish import job_store
from workledger.schema import AS_OF, NEW_ROWS_FROM
from workledger.sources import rows_as_of


def publish_change(spark: SparkSession, root: str, job: str, change: ch.Change,
                   result_name: str = "result") -> DataFrame:
    """Publish a change's tables, its quarantined rows and its result; return the result."""
    store = job_store(spark, root, job)
    tables = dict(change.tables)
    for name, df in change.rejected.items():
        tables[f"{name}_quarantine"] = df
    if change.result is not None:
        tables[result_name] = change.result
    version = store.publish(tables, {"job": job})
    if change.result is None:
        return None
    return spark.read.parquet(version.tables[result_name])


def update_client_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "client_accounts", "change_requests")
    change = ops.update_client_contacts(t["client_accounts"], t["change_requests"])
    change.result = None
    publish_change(spark, root, "update_client_contacts", change)
    return job_store(spark, root, "update_client_contacts").read("client_accounts")


def clear_unknown_cities(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "client_accounts", "cities")
    change = ops.clear_unknown_cities(t["client_accounts"], t["cities"])
    change.result = None
    publish_change(spark, root, "clear_unknown_cities", change)
    return job_store(spark, root, "clear_unknown_cities").read("client_accounts").select("id", "city_id")


def retire_modules(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "modules", "tasks", "change_requests")
    change = ops.retire_modules(t, t["change_requests"], AS_OF)
    return publish_change(spark, root, "retire_modules", change)


def retire_modules_literal(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "modules", "tasks", "change_requests")
    change = ops.retire_modules(t, t["change_requests"], AS_OF, literal=True)
    return publish_change(spark, root, "retire_modules_literal", change)


def soft_delete_tasks(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "tasks", "change_requests")
    change = ops.soft_delete_tasks(t["tasks"], t["change_requests"])
    change.result = None
    publish_change(spark, root, "soft_delete_tasks", change)
    return job_store(spark, root, "soft_delete_tasks").read("tasks")


def soft_delete_modules(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "modules", "tasks", "change_requests")
    return publish_change(spark, root, "soft_delete_modules",
                          ops.soft_delete_modules(t, t["change_requests"]))


def delete_tasks(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "tasks", "collaborations", "change_requests")
    change = ops.delete_tasks(t["tasks"], t["collaborations"], t["change_requests"])
    return publish_change(spark, root, "delete_tasks", change)


def record_rate_history(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "task_types", "change_requests")
    change = ops.rate_history(t["task_types"], t["change_requests"])
    change.result = None
    publish_change(spark, root, "record_rate_history", change)
    return job_store(spark, root, "record_rate_history").read("rate_history")


def task_change_images(spark: SparkSession, root: str) -> DataFrame:
    """Images of tasks between the table as of the cut-over and after soft deletes."""
    t = load(spark, root, "tasks", "change_requests")
    before = rows_as_of(t["tasks"], NEW_ROWS_FROM)
    after = ops.soft_delete_tasks(t["tasks"], t["change_requests"]).tables["tasks"]
    return ch.change_images(before, after, ["id"])


def merge_client_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts of the same client; publish accounts and projects together."""
    return publish_change(spark, root, "merge_client_accounts", clients.merge_client_accounts(
        load(spark, root, "client_accounts", "projects")))


def apply_collaboration_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Apply the booking log's corrections to the stored collaborations and publish them."""
    t = load(spark, root, "collaborations", "booking_log")
    change = corrections.apply_collaboration_corrections(t["collaborations"], t["booking_log"])
    return publish_change(spark, root, "apply_collaboration_corrections", change, "collaborations")
