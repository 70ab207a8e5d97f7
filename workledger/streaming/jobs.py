"""Stream jobs: each reads one table of ``root`` as a stream and publishes per micro-batch.

The other tables are read as static tables. Every job returns its final
result read from the last published version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators import alerts, late
from workledger.operators import operations as ops
from workledger.operators import rules
from workledger.plans.common import load
from workledger.plans.publish import Store, Version, job_store
from workledger.schema import TASKS
from workledger.session import materialize
from workledger.sources import typed_scan
from workledger.streaming.runner import run_stream, stream_to


def _stream_store(spark: SparkSession, root: str, job: str) -> Store:
    return job_store(spark, root, job)


def _result(store: Store, name: str) -> DataFrame:
    return store.read(name)


def stream_collaborations(spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Collaboration insert rules over the collaborations table read as a stream.

    Starts with no accepted rows; every received row is judged against the
    rows received before it in entered_at order, whatever the batch it
    arrived in.
    """
    static = load(spark, root, "tasks", "task_types", "collaborators")
    store = _stream_store(spark, root, "stream_collaborations")

    def compute(everything: DataFrame, batch: DataFrame, previous) -> dict[str, DataFrame]:
        # Verdicts of one collaborator depend only on that collaborator's
        # rows, so only collaborators present in this batch are judged again.
        rows, again = everything, previous is not None and "verdicts" in previous.tables
        if again:
            touched = batch.select("collaborator_id").distinct()
            rows = everything.join(touched, "collaborator_id", "left_semi")
        verdicts = rules.ingest_collaborations(static, everything.limit(0), rows).result
        if again:
            kept = store.read("verdicts", previous).join(touched, "collaborator_id", "left_anti")
            verdicts = materialize(kept.unionByName(verdicts).select(*verdicts.columns))
        accepted = verdicts.where(F.col("accepted")).select(*everything.columns)
        return {"collaborations": accepted,
                "collaborations_quarantine": verdicts.where(~F.col("accepted")),
                "verdicts": verdicts}

    run_stream(spark, root, "collaborations", store, compute, files_per_batch=files_per_batch)
    return _result(store, "verdicts")


def stream_collaborations_late(spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Collaboration insert rules over bookings whose files arrive out of entry order.

    After each file the accepted bookings are published, and a late booking
    withdraws those that it turns into rejects (``current_bookings``). A file
    adds only verdicts that are new or changed, so earlier ones aren't written
    again. Returns each booking with the verdict after its own file and the
    last one.
    """
    static = load(spark, root, "tasks", "task_types", "collaborators")
    store = _stream_store(spark, root, "stream_collaborations_late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch.where("action = 'book'"))
        for (number,) in sorted(rows.select("file_number").distinct().collect()):
            latest = store.latest()
            done = latest.meta["progress"] if latest is not None else [-1, 0]
            if done >= [batch_id, number]:
                continue  # published before the stream stopped
            held = None if latest is None else late.last_verdicts(store.read("verdicts", latest))
            changed = late.judge_arrivals(static, held, rows.where(F.col("file_number") == number))
            step = F.lit(latest.number + 1 if latest is not None else 1)
            store.publish({}, {"progress": [batch_id, number]}, {"verdicts": changed.withColumn("step", step)})

    stream_to(spark, root, "booking_log", store, handle, files_per_batch)
    return late.rated(late.last_verdicts(store.read("verdicts"))).select(
        *late.BOOKING, "first_accepted", "first_reason", "accepted", "reason")


def current_bookings(store: Store, version: Version | None = None) -> tuple[DataFrame, DataFrame]:
    """The accepted bookings and the rejected ones, as the newest version (or ``version``) has them."""
    found = late.rated(late.last_verdicts(store.read("verdicts", version))).drop("first_accepted", "first_reason")
    return found.where("accepted").drop("accepted", "reason"), found.where("not accepted").drop("accepted")


def quota_alerts(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Report the booking that brings a collaborator to the monthly limit, with the micro-batch that causes it.

    Each micro-batch adds the tasks it brings and its alerts to the store, in
    one version, so a restart neither loses nor repeats an alert.
    """
    static = load(spark, root, "collaborations", "tasks")
    stored = alerts.with_month(static["collaborations"].select("collaborator_id", "task_id"), static["tasks"]).select(*alerts.MONTH, "task_id")
    store = _stream_store(spark, root, "quota_alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = store.latest()
        if latest is not None and latest.meta["batch_id"] >= batch_id:
            return
        known = stored if latest is None else stored.unionByName(store.read("loads", latest))
        new = materialize(alerts.new_loads(known, alerts.with_month(batch.where("action = 'book'"), static["tasks"])))
        store.publish({}, {"batch_id": batch_id}, {"loads": new.select(*alerts.MONTH, "task_id"), "alerts": alerts.filled_months(known, new)})

    stream_to(spark, root, "booking_log", store, handle, files_per_batch)
    return store.read("alerts")


def stream_tasks(spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Task insert rules over the tasks table read as a stream.

    Every stored task is judged as new when it arrives; tasks are judged
    independently of each other, so a micro-batch judges only its own rows.
    Spawned testing tasks take ids above every stored task id and every id
    spawned by earlier batches. Module deadlines follow the latest end
    date of all accepted tasks so far, kept per module as state.
    """
    static = load(spark, root, "modules", "task_types")
    # Every stored task file, including those the stream has not read yet.
    static["tasks"] = typed_scan(spark, f"{root}/tasks*.parquet", TASKS)
    store = _stream_store(spark, root, "stream_tasks")

    def compute(everything: DataFrame, batch: DataFrame, previous) -> dict[str, DataFrame]:
        t = dict(static)
        old_tasks = _previous(store, previous, "tasks")
        if old_tasks is not None:
            # Highest id so far includes the testing tasks spawned earlier.
            t["tasks"] = static["tasks"].unionByName(old_tasks)
        change = rules.ingest_tasks(t, batch.limit(0), batch)
        verdicts = _kinds(change.result.select(
            F.coalesce("parent_id", "id").alias("task_id"), "parent_id", "type_id", "module_id",
            "accepted", "reason"), t)
        accepted = change.tables["tasks"]
        latest = accepted.where(F.col("end_date").isNotNull()).groupBy("module_id").agg(
            F.max("end_date").alias("end_date"))
        old_latest = _previous(store, previous, "module_latest")
        if old_latest is not None:
            latest = old_latest.unionByName(latest).groupBy("module_id").agg(
                F.max("end_date").alias("end_date"))
        latest = materialize(latest)
        modules = rules.extend_module_deadlines(static["modules"], latest).tables["modules"]
        rejected = change.rejected["tasks"]
        if old_tasks is not None:
            accepted = old_tasks.unionByName(accepted)
            verdicts = _previous(store, previous, "verdicts").unionByName(verdicts)
            rejected = _previous(store, previous, "tasks_quarantine").unionByName(rejected)
        return {"tasks": accepted, "modules": modules, "module_latest": latest,
                "tasks_quarantine": rejected, "verdicts": verdicts}

    run_stream(spark, root, "tasks", store, compute, files_per_batch=files_per_batch)
    return _result(store, "verdicts")


def _kinds(verdicts: DataFrame, t) -> DataFrame:
    integration = rules.testing_types(t).select(F.col("integration.id")).scalar()
    kind = (F.when(F.col("parent_id").isNull(), F.lit("task"))
            .when(F.col("type_id") == integration, F.lit("integration"))
            .otherwise(F.lit("unit")))
    return verdicts.select("task_id", kind.alias("kind"), "module_id", "accepted", "reason")


def _log_store(spark: SparkSession, root: str, job: str) -> Store:
    return _stream_store(spark, root, job)


def stream_rate_updates(spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Rate changes from the change-request log read as a stream, with history."""
    static = load(spark, root, "task_types")
    store = _log_store(spark, root, "stream_rate_updates")

    def compute(everything: DataFrame, batch: DataFrame, previous) -> dict[str, DataFrame]:
        change = ops.rate_history(static["task_types"], everything)
        return dict(change.tables)

    run_stream(spark, root, "change_requests", store, compute, files_per_batch=files_per_batch,
               keep=lambda b: b.where(F.col("action") == "set_rate"))
    return _result(store, "rate_history")


def _previous(store: Store, previous, name: str) -> DataFrame | None:
    if previous is None or name not in previous.tables:
        return None
    return store.read(name, previous)


def stream_contact_updates(spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Client contact changes from the change-request log read as a stream.

    The state is the latest valid request per (client, contact type); each
    micro-batch merges into it, whatever the arrival order.
    """
    static = load(spark, root, "client_accounts")
    store = _log_store(spark, root, "stream_contact_updates")

    def compute(everything: DataFrame, batch: DataFrame, previous) -> dict[str, DataFrame]:
        valid = F.coalesce(F.col("contact_type").isin(*ops.CONTACT_COLUMNS), F.lit(False))
        fresh = batch.where(valid & F.col("target_id").isNotNull())
        bad = batch.where(~valid).withColumn("reason", F.lit("invalid contact type"))
        state = fresh
        old_state = _previous(store, previous, "contact_state")
        if old_state is not None:
            state = old_state.select(*batch.columns).unionByName(fresh)
        latest = (state.groupBy("target_id", "contact_type")
                  .agg(F.max_by(F.struct(*batch.columns), F.struct("requested_at", "request_id"))
                       .alias("r"))
                  .select("r.*"))
        latest = materialize(latest)
        old_bad = _previous(store, previous, "change_requests_quarantine")
        if old_bad is not None:
            bad = old_bad.unionByName(bad)
        change = ops.update_client_contacts(static["client_accounts"], latest)
        return {"contact_state": latest, "client_accounts": change.tables["client_accounts"],
                "change_requests_quarantine": bad}

    run_stream(spark, root, "change_requests", store, compute, files_per_batch=files_per_batch,
               keep=lambda b: b.where(F.col("action") == "set_contact"))
    return _result(store, "client_accounts")


def stream_task_deletes(spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Two-stage task deletes from the change-request log read as a stream.

    Outcomes of one task depend only on the requests for that task, so a
    micro-batch re-judges only the tasks it names.
    """
    static = load(spark, root, "tasks", "collaborations")
    store = _log_store(spark, root, "stream_task_deletes")

    def compute(everything: DataFrame, batch: DataFrame, previous) -> dict[str, DataFrame]:
        touched = batch.select("target_id").where(F.col("target_id").isNotNull()).distinct()
        rows = (everything.join(touched, "target_id", "left_semi")
                .unionByName(batch.where(F.col("target_id").isNull())))
        outcomes = ops.delete_outcomes(static["tasks"], static["collaborations"], rows).select(
            "request_id", "task_id", "outcome")
        old = _previous(store, previous, "outcomes")
        if old is not None:
            kept = old.join(touched.withColumnRenamed("target_id", "task_id"), "task_id",
                            "left_anti")
            outcomes = kept.select(*outcomes.columns).unionByName(outcomes)
        outcomes = materialize(outcomes)
        change = ops.apply_delete_outcomes(static["tasks"], outcomes)
        return {"tasks": change.tables["tasks"], "outcomes": outcomes,
                "change_requests_quarantine": change.rejected["change_requests"]}

    run_stream(spark, root, "change_requests", store, compute, files_per_batch=files_per_batch,
               keep=lambda b: b.where(F.col("action") == "delete_task"))
    return _result(store, "outcomes")


def stream_module_retirements(spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Retire- and delete-module requests read as a stream; each judged on its own date.

    The state is the earliest delete and retire request per module; a
    micro-batch merges into it, and flags only ever switch off.
    """
    static = load(spark, root, "modules", "tasks")
    store = _log_store(spark, root, "stream_module_retirements")

    def compute(everything: DataFrame, batch: DataFrame, previous) -> dict[str, DataFrame]:
        per_module, rejected = ops.module_requests(batch)
        old_state = _previous(store, previous, "module_state")
        if old_state is not None:
            per_module = ops.merge_module_requests(old_state, per_module)
        per_module = materialize(per_module)
        old_bad = _previous(store, previous, "change_requests_quarantine")
        if old_bad is not None:
            rejected = old_bad.unionByName(rejected)
        events = ops.module_flag_events(static, batch, per_module=per_module)
        nxt = ops.apply_module_events(static, events)
        flags = (nxt["modules"].select(F.lit("modules").alias("table_name"), "id", "active")
                 .unionByName(nxt["tasks"].select(F.lit("tasks").alias("table_name"), "id", "active")))
        return {**nxt, "module_state": per_module, "change_requests_quarantine": rejected,
                "flags": flags}

    run_stream(spark, root, "change_requests", store, compute, files_per_batch=files_per_batch,
               keep=lambda b: b.where(F.col("action").isin("retire_module", "delete_module")))
    return _result(store, "flags")


def stream_change_requests(spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Every action of the change-request log read as a stream, replayed in order."""
    from workledger.plans.loading import replay_log

    static = load(spark, root, "client_accounts", "task_types", "modules", "tasks",
                  "collaborations")
    store = _log_store(spark, root, "stream_change_requests")

    def compute(everything: DataFrame, batch: DataFrame, previous) -> dict[str, DataFrame]:
        change = replay_log(static, everything)
        return {**change.tables, "outcomes": change.result,
                "change_requests_quarantine": change.rejected["change_requests"]}

    run_stream(spark, root, "change_requests", store, compute, files_per_batch=files_per_batch)
    return _result(store, "outcomes")
