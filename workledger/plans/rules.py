"""Jobs that apply the insert rules to newly entered rows.

Rows recorded before the cut-over instant (``NEW_ROWS_FROM``) are the
existing state; the rest are the batch being inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators import reassign, rules
from workledger.plans.changes import publish_change
from workledger.plans.common import load
from workledger.schema import NEW_ROWS_FROM
from workledger.sources import rows_as_of, rows_entered_from

COLLAB_TABLES = ("collaborations", "tasks", "task_types", "collaborators")


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows_as_of(df, NEW_ROWS_FROM), rows_entered_from(df, NEW_ROWS_FROM)


def price_collaborations(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, *COLLAB_TABLES)
    _, new = _split(t["collaborations"])
    return rules.price_collaborations(t, new)


def enforce_monthly_quota(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "collaborations", "tasks")
    existing, new = _split(t["collaborations"])
    return rules.enforce_monthly_quota(t, existing, new)


def reject_overlaps(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "collaborations", "tasks")
    existing, new = _split(t["collaborations"])
    return rules.reject_overlaps(t, existing, new)


def ingest_collaborations(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """Judge, price and publish the new rows; ``on_error="raise"`` fails the job on any reject."""
    t = load(spark, root, *COLLAB_TABLES)
    existing, new = _split(t["collaborations"])
    change = rules.ingest_collaborations(t, existing, new, on_error=on_error)
    return publish_change(spark, root, "ingest_collaborations", change)


def reassign_rejected(spark: SparkSession, root: str, limit: int = rules.MONTHLY_LIMIT) -> DataFrame:
    """Offer the new bookings that quota or overlap rule out to other collaborators."""
    t = load(spark, root, *COLLAB_TABLES)
    existing, new = _split(t["collaborations"])
    verdicts = rules.ingest_collaborations(t, existing, new, limit).result
    held = existing.select(*reassign.OFFER).unionByName(verdicts.where("accepted").select(*reassign.OFFER))
    return reassign.reassign(t, held, verdicts.where(F.col("reason").isin("monthly quota", "overlap")), limit)


def spawn_testing_tasks(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "tasks", "task_types")
    existing, new = _split(t["tasks"])
    spawned = rules.spawn_testing_tasks(t, new)
    change = rules.Change({"tasks": existing.unionByName(new).unionByName(
        spawned.select(*existing.columns))}, {}, spawned)
    return publish_change(spark, root, "spawn_testing_tasks", change)


def extend_module_deadlines(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "modules", "tasks")
    _, new = _split(t["tasks"])
    return publish_change(spark, root, "extend_module_deadlines",
                          rules.extend_module_deadlines(t["modules"], new))


def extend_module_deadlines_literal(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "modules", "tasks")
    _, new = _split(t["tasks"])
    return rules.extend_module_deadlines(t["modules"], new, literal=True).result


def ingest_tasks(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """Judge and publish the new tasks; ``on_error="raise"`` fails the job on any reject."""
    t = load(spark, root, "tasks", "modules", "task_types")
    existing, new = _split(t["tasks"])
    return publish_change(spark, root, "ingest_tasks", rules.ingest_tasks(t, existing, new, on_error))
