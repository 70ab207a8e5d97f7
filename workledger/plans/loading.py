"""Loading, validating and publishing whole databases, and the nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators import operations as ops
from workledger.operators import quality, rules
from workledger.operators.changes import Change
from workledger.plans.changes import publish_change
from workledger.plans.common import load
from workledger.plans.publish import Store, job_store
from workledger.schema import AS_OF, LOAN_TABLES, NEW_ROWS_FROM, PROJECT_TABLES
from workledger.session import materialize
from workledger.sources import rows_as_of, rows_entered_from
from workledger.sources.loans import load_loans as loans_loader

LOAD_REPORT = "load_report"


def split_valid(t: dict[str, DataFrame], names, parents: dict[str, DataFrame] | None = None
                ) -> tuple[dict, dict, list]:
    """Annotate each table with its violations; return kept, quarantined, annotated.

    The annotated rows are computed once, into the shared checkpoint folder.

    References are judged against ``parents`` where given, else against ``t``.
    """
    kept, quarantined, held = {}, {}, []
    for name in names:
        annotated = materialize(quality.annotate({**(parents or t), name: t[name]}, name, AS_OF))
        held.append((name, annotated))
        kept[name] = annotated.where(F.size("violations") == 0).drop("violations")
        quarantined[f"{name}_quarantine"] = (annotated.where(F.size("violations") > 0)
                                             .withColumn("table_name", F.lit(name)))
    return kept, quarantined, held


def _report(held) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
                    F.count(F.when(F.size("violations") == 0, 1)).alias("rows_kept"))
             for name, df in held]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rows_quarantined", F.col("rows_read") - F.col("rows_kept"))


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the eight project tables, quarantine violating rows, publish a clean version.

    References are judged against the parents as read. Kept rows of every
    table, the quarantined rows with their constraint names and a per-table
    count are written together as one version.
    """
    t = load(spark, root, *PROJECT_TABLES)
    kept, quarantined, held = split_valid(t, PROJECT_TABLES)
    store = job_store(spark, root, "load_tables")
    version = store.publish({**kept, **quarantined, LOAD_REPORT: _report(held)},
                            {"job": "load_tables"})
    return spark.read.parquet(version.tables[LOAD_REPORT])


def load_loans(spark: SparkSession, root: str) -> DataFrame:
    """Load persons, banks and loans; number accepted loans; publish with the checks."""
    t = load(spark, root, *LOAN_TABLES)
    change = loans_loader(t)
    change.tables["loans_validation"] = quality.validate(
        {"persons": t["persons"], "banks": t["banks"]}, ("persons", "banks"))
    return publish_change(spark, root, "load_loans", change)


def nightly_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate the tables, ingest new tasks, then new collaborations, publish once.

    Rows entered before the cut-over are the existing state and are
    validated, their references against old and new rows together, since a
    task may be recorded after its collaborations; new tasks are judged
    against the validated tables, and new collaborations against the tasks
    as updated by that first step.
    Returns one row per step and verdict with its number of rows.
    """
    t = load(spark, root, *PROJECT_TABLES)
    existing_tasks, new_tasks = rows_as_of(t["tasks"], NEW_ROWS_FROM), rows_entered_from(
        t["tasks"], NEW_ROWS_FROM)
    existing_collabs = rows_as_of(t["collaborations"], NEW_ROWS_FROM)
    new_collabs = rows_entered_from(t["collaborations"], NEW_ROWS_FROM)
    state = dict(t)
    state["tasks"], state["collaborations"] = existing_tasks, existing_collabs
    kept, quarantined, _ = split_valid(state, PROJECT_TABLES, parents=t)
    task_change = rules.ingest_tasks({**kept, "tasks": t["tasks"]}, kept["tasks"], new_tasks)
    after_tasks = dict(kept)
    after_tasks.update(task_change.tables)
    collab_change = rules.ingest_collaborations(after_tasks, kept["collaborations"], new_collabs)
    summary = (
        task_change.result
        .groupBy(F.when(F.col("parent_id").isNull(), "tasks").otherwise("spawned tasks").alias("step"),
                 "accepted", "reason").count()
        .unionByName(collab_change.result.groupBy("accepted", "reason").count()
                     .withColumn("step", F.lit("collaborations")))
        .select("step", "accepted", "reason", F.col("count").alias("rows")))
    tables = {**kept, **quarantined, **task_change.tables, **collab_change.tables,
              "tasks_rejected": task_change.rejected["tasks"],
              "collaborations_rejected": collab_change.rejected["collaborations"],
              "nightly_summary": summary}
    version = job_store(spark, root, "nightly_ingest").publish(tables, {"job": "nightly_ingest"})
    return spark.read.parquet(version.tables["nightly_summary"])


def apply_change_requests(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole change-request log against the current tables and publish.

    Contact and rate changes touch their own tables. Module deletions and
    retirements (each judged on the UTC date of its request) only switch
    flags off. Task deletes see a task as inactive from the first earlier
    request that switched it off. Returns one outcome row per request.
    """
    names = ("change_requests", "client_accounts", "task_types", "modules", "tasks",
             "collaborations")
    t = load(spark, root, *names)
    change = replay_log(t, t["change_requests"])
    return publish_change(spark, root, "apply_change_requests", change)


def replay_log(t: dict[str, DataFrame], log: DataFrame) -> Change:
    """Next tables and per-request outcomes after replaying ``log`` in order."""
    contacts = ops.update_client_contacts(t["client_accounts"], log)
    rates = ops.rate_history(t["task_types"], log)
    flags = ops.module_flag_events(t, log)
    # Outcomes feed the next tasks, the quarantine and the result: compute once.
    deletes = materialize(ops.delete_outcomes(t["tasks"], t["collaborations"], log,
                                              flags.task_events))
    after_flags = ops.apply_module_events(t, flags)
    task_change = ops.apply_delete_outcomes(after_flags["tasks"], deletes)
    outcomes = ops.request_outcomes(t, log, contacts, flags, deletes)
    return Change({"client_accounts": contacts.tables["client_accounts"],
                   **rates.tables, "modules": after_flags["modules"],
                   "tasks": task_change.tables["tasks"]},
                  {"change_requests": outcomes.where(F.col("reason").isNotNull())}, outcomes)


def publish_version(spark: SparkSession, root: str) -> DataFrame:
    """Publish module deletions (modules and tasks) as one version and list it.

    Returns (version, table_name, rows) read back through the store, so a
    reader sees both tables of the same complete version.
    """
    t = load(spark, root, "modules", "tasks", "change_requests")
    change = ops.soft_delete_modules(t, t["change_requests"])
    store = job_store(spark, root, "publish_version")
    version = store.publish(change.tables, {"job": "publish_version"})
    latest = Store(spark, store.root, root).latest()
    parts = [store.read(name, latest).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(latest.number).alias("version"), F.lit(name).alias("table_name"), "rows")
             for name in sorted(change.tables)]
    assert latest.number == version.number
    return parts[0].unionByName(parts[1])


def loan_book(spark: SparkSession, root: str) -> DataFrame:
    """Accepted loans per bank and month, after the loan checks."""
    from workledger.sources.loans import loan_book as book

    return book(loans_loader(load(spark, root, *LOAN_TABLES)).result)
