"""Changes driven by the change-request log.

Each request names an action and a target. Requests are applied "one at a
time in order of requested_at, then request_id", but every action here
has a closed form over that order, so a whole log is applied with joins,
aggregations and per-key positions instead of a row-by-row loop:

* contact changes: per client and contact type the latest request wins;
* rate changes: the rate before a request is the previous request's rate
  for that type (or the stored one), found by position within the type;
* deactivations only move flags from true/NULL to false, so order among
  them does not matter;
* the two-stage task delete depends only on a request's position among
  the requests for its task and on whether the task was still active then.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.operators.changes import Change
from workledger.operators.sequence import assign_identity, ordered_index
from workledger.schema import MONEY

Tables = dict[str, DataFrame]

# Contact type codes of set_contact requests and the column each one sets.
CONTACT_COLUMNS = {1: "email", 2: "phone", 3: "mobile"}

# The table that holds the target of each action with no outcome of its own.
TARGETS = {"set_contact": "client_accounts", "set_rate": "task_types",
           "retire_module": "modules", "delete_module": "modules"}

REQUEST_ORDER = ["requested_at", "request_id"]


def requests_for(log: DataFrame, action: str) -> DataFrame:
    return log.where(F.col("action") == action)


def _order_struct() -> Column:
    return F.struct(F.col("requested_at"), F.col("request_id"))


def _day_chunk() -> Column:
    return F.to_date("requested_at")


def update_client_contacts(clients: DataFrame, log: DataFrame) -> Change:
    """Apply set_contact requests: type 1 email, 2 phone, 3 mobile.

    Per client and valid type the latest request wins and its value is
    stored as given (NULL clears). Other or NULL types are rejected with
    reason 'invalid contact type'. Unknown targets change nothing.
    """
    req = requests_for(log, "set_contact")
    valid = F.coalesce(F.col("contact_type").isin(*CONTACT_COLUMNS), F.lit(False))
    rejected = req.where(~valid).withColumn("reason", F.lit("invalid contact type"))
    ok = req.where(valid & F.col("target_id").isNotNull())
    aggs = []
    for code, column in CONTACT_COLUMNS.items():
        mine = F.col("contact_type") == code
        # The struct keeps "set to NULL" apart from "no request of this type".
        aggs.append(F.max_by(F.when(mine, F.struct(F.col("value").alias("v"))),
                             F.when(mine, _order_struct())).alias(f"__{column}"))
    latest = ok.groupBy(F.col("target_id").alias("id")).agg(*aggs)
    joined = clients.join(latest, "id", "left")
    nxt = joined.withColumns({
        c: F.when(F.col(f"__{c}").isNotNull(), F.col(f"__{c}.v")).otherwise(F.col(c))
        for c in CONTACT_COLUMNS.values()
    }).select(*clients.columns)
    return Change({"client_accounts": nxt}, {"change_requests": rejected}, nxt)


def clear_unknown_cities(clients: DataFrame, cities: DataFrame) -> Change:
    """Set city_id to NULL where it names no existing city."""
    known = cities.select(F.col("id").alias("city_id")).distinct().withColumn("__known", F.lit(True))
    nxt = (clients.join(known, "city_id", "left")
           .withColumn("city_id", F.when(F.col("__known"), F.col("city_id")))
           .select(*clients.columns))
    return Change({"client_accounts": nxt}, {}, nxt.select("id", "city_id"))


def _valid_retirements(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    req = requests_for(log, "retire_module")
    bad = F.col("target_id").isNull() | (F.col("target_id") <= 0)
    rejected = req.where(bad).withColumn("reason", F.lit("invalid id"))
    return req.where(~bad), rejected


def retire_modules(t: Tables, log: DataFrame, as_of: dt.date, literal: bool = False) -> Change:
    """Deactivate requested modules and their tasks starting or ending after ``as_of``.

    ``literal=True`` hits, when at least one id is valid, every task with
    (module requested and start > as_of) or end > as_of, whatever its
    module (the legacy predicate). Result rows:
    (table_name, id, request_id, reason) for hit modules, hit tasks and
    rejected requests.
    """
    valid, rejected = _valid_retirements(log)
    ids = valid.select(F.col("target_id").alias("module_id")).distinct()
    modules, tasks = t["modules"], t["tasks"]
    module_hit = modules.join(ids.withColumnRenamed("module_id", "id"), "id", "left_semi")
    in_module = tasks.join(ids.withColumn("__in", F.lit(True)), "module_id", "left")
    in_mod = F.coalesce(F.col("__in"), F.lit(False))

    def after(c: str) -> Column:
        return F.coalesce(F.col(c) > F.lit(as_of), F.lit(False))

    if literal:
        any_valid = ids.exists()
        hit = any_valid & ((in_mod & after("start_date")) | after("end_date"))
    else:
        hit = in_mod & (after("start_date") | after("end_date"))
    task_hit = in_module.where(hit).select(*tasks.columns)
    result = (
        module_hit.select(F.lit("modules").alias("table_name"), "id")
        .unionByName(task_hit.select(F.lit("tasks").alias("table_name"), "id"))
        .select("table_name", "id", F.lit(None).cast("bigint").alias("request_id"),
                F.lit(None).cast("string").alias("reason"))
        .unionByName(rejected.select(F.lit("rejected").alias("table_name"),
                                     F.col("target_id").alias("id"), "request_id", "reason"))
    )
    next_modules = _flag_off(modules, module_hit.select("id"))
    next_tasks = _flag_off(tasks, task_hit.select("id"))
    return Change({"modules": next_modules, "tasks": next_tasks},
                  {"change_requests": rejected}, result)


def _flag_off(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    hits = ids.select(key).distinct().withColumn("__off", F.lit(True))
    return (df.join(hits, key, "left")
            .withColumn("active", F.when(F.col("__off"), F.lit(False)).otherwise(F.col("active")))
            .select(*df.columns))


def soft_delete_tasks(tasks: DataFrame, log: DataFrame) -> Change:
    """Turn delete_task requests into deactivations that keep the row."""
    ids = requests_for(log, "delete_task").select(F.col("target_id").alias("id")).where(
        F.col("id").isNotNull())
    nxt = _flag_off(tasks, ids)
    return Change({"tasks": nxt}, {}, nxt)


def soft_delete_modules(t: Tables, log: DataFrame) -> Change:
    """Deactivate requested modules and all their tasks, whatever their dates."""
    ids = requests_for(log, "delete_module").select(F.col("target_id").alias("id")).where(
        F.col("id").isNotNull()).distinct()
    modules = _flag_off(t["modules"], ids)
    tasks = _flag_off(t["tasks"], t["tasks"].join(ids.withColumnRenamed("id", "module_id"),
                                                  "module_id", "left_semi").select("id"))
    result = (modules.select(F.lit("modules").alias("table_name"), "id", "active")
              .unionByName(tasks.select(F.lit("tasks").alias("table_name"), "id", "active")))
    return Change({"modules": modules, "tasks": tasks}, {}, result)


def delete_outcomes(tasks: DataFrame, collaborations: DataFrame, log: DataFrame,
                    deactivated_at: DataFrame | None = None) -> DataFrame:
    """Outcome of each delete_task request, applied in request order.

    An active (or NULL-flag) task is deactivated by its first request; a
    later request, or the first one on an inactive task, removes it unless
    a collaboration refers to it ('rejected'); after removal, or for an
    unknown or NULL target, the outcome is 'none'.

    ``deactivated_at`` optionally gives (task_id, at: struct of
    requested_at, request_id) when other actions deactivated a task; a
    delete request after that instant finds the task inactive.
    """
    req = requests_for(log, "delete_task").select("request_id", "requested_at",
                                                  F.col("target_id").alias("task_id"))
    req = ordered_index(req, ["task_id"], REQUEST_ORDER, _day_chunk(), "k")
    state = tasks.select(F.col("id").alias("task_id"),
                         F.coalesce(F.col("active"), F.lit(True)).alias("initially_active"))
    refs = collaborations.select("task_id").distinct().withColumn("referenced", F.lit(True))
    j = req.join(state, "task_id", "left").join(refs, "task_id", "left")
    active_before = F.col("initially_active") & (F.col("k") == 0)
    if deactivated_at is not None:
        j = j.join(deactivated_at, "task_id", "left")
        earlier = F.coalesce(F.col("at") < _order_struct(), F.lit(False))
        active_before = active_before & ~earlier
    j = j.withColumn("__active", active_before)
    referenced = F.coalesce(F.col("referenced"), F.lit(False))
    # Position of the first request that finds the task inactive: removal
    # happens there (when unreferenced) and later requests find nothing.
    first_inactive = (j.where(~F.col("__active")).groupBy("task_id")
                      .agg(F.min("k").alias("__first_inactive")))
    j = j.join(first_inactive, "task_id", "left")
    outcome = (F.when(F.col("task_id").isNull() | F.col("initially_active").isNull(), "none")
               .when(F.col("__active"), "deactivated")
               .when(referenced, "rejected")
               .when(F.col("k") == F.col("__first_inactive"), "removed")
               .otherwise("none"))
    return j.select("request_id", "task_id", outcome.alias("outcome"), "requested_at")


def delete_tasks(tasks: DataFrame, collaborations: DataFrame, log: DataFrame) -> Change:
    """Two-stage delete. Returns next tasks, rejected requests and the outcomes."""
    out = delete_outcomes(tasks, collaborations, log)
    return apply_delete_outcomes(tasks, out)


def apply_delete_outcomes(tasks: DataFrame, out: DataFrame) -> Change:
    removed = out.where(F.col("outcome") == "removed").select(F.col("task_id").alias("id"))
    deactivated = out.where(F.col("outcome") == "deactivated").select(F.col("task_id").alias("id"))
    nxt = _flag_off(tasks.join(removed, "id", "left_anti"), deactivated)
    rejected = (out.where(F.col("outcome") == "rejected")
                .withColumn("reason", F.lit("task still referenced by collaborations")))
    return Change({"tasks": nxt}, {"change_requests": rejected},
                  out.select("request_id", "task_id", "outcome"))


def rate_history(task_types: DataFrame, log: DataFrame, first_id: int = 1) -> Change:
    """Apply set_rate requests in order and log each real change of a type's rate.

    The rate before a request is the previous request's new_rate for that
    type, or the stored base_rate for the first. A change is logged when
    both rates are known and differ, with the UTC date of the request.
    History ids follow application order. Requests for unknown types are
    ignored.
    """
    types = task_types.select(F.col("id").alias("task_type_id"), "base_rate")
    req = (requests_for(log, "set_rate")
           .select("request_id", "requested_at", F.col("target_id").alias("task_type_id"),
                   "new_rate")
           .join(types.select("task_type_id"), "task_type_id", "left_semi"))
    req = ordered_index(req, ["task_type_id"], REQUEST_ORDER, _day_chunk(), "k")
    prev = req.select("task_type_id", (F.col("k") + 1).alias("k"),
                      F.col("new_rate").alias("__prev_rate"))
    j = req.join(prev, ["task_type_id", "k"], "left").join(types, "task_type_id")
    before = F.when(F.col("k") == 0, F.col("base_rate")).otherwise(F.col("__prev_rate"))
    j = j.withColumn("old_rate", before.cast(MONEY))
    logged = j.where(F.col("old_rate").isNotNull() & F.col("new_rate").isNotNull()
                     & (F.col("old_rate") != F.col("new_rate")))
    history = assign_identity(logged, REQUEST_ORDER, _day_chunk(), first_id).select(
        "id", "task_type_id", "old_rate", F.to_date("requested_at").alias("changed_on"))
    final = (req.groupBy("task_type_id")
             .agg(F.max_by(F.struct(F.col("new_rate").alias("r")), _order_struct()).alias("__last")))
    next_types = (task_types.join(final.withColumnRenamed("task_type_id", "id"), "id", "left")
                  .withColumn("base_rate", F.when(F.col("__last").isNotNull(), F.col("__last.r"))
                              .otherwise(F.col("base_rate")).cast(MONEY))
                  .select(*task_types.columns))
    return Change({"task_types": next_types, "rate_history": history}, {}, history)


class ModuleEvents:
    """When each module and task was first switched off by module requests.

    ``module_events``: (id, at); ``task_events``: (task_id, at), where ``at``
    is the (requested_at, request_id) of the earliest request that hit it.
    ``rejected``: retire requests with an invalid target.
    """

    def __init__(self, module_events: DataFrame, task_events: DataFrame, rejected: DataFrame):
        self.module_events = module_events
        self.task_events = task_events
        self.rejected = rejected


def module_requests(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per module, the earliest delete and the earliest valid retire request.

    Returns ((module_id, del_at, ret_at), rejected retire requests); the
    instants are (requested_at, request_id) structs. The per-module table
    merges with a later one by taking minima, so streams keep it as state.
    """
    deletes = (requests_for(log, "delete_module").where(F.col("target_id").isNotNull())
               .groupBy(F.col("target_id").alias("module_id"))
               .agg(F.min(_order_struct()).alias("del_at")))
    valid, rejected = _valid_retirements(log)
    retires = valid.groupBy(F.col("target_id").alias("module_id")).agg(
        F.min(_order_struct()).alias("ret_at"))
    return deletes.join(retires, "module_id", "full_outer"), rejected


def merge_module_requests(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two per-module request tables (earliest instants win)."""
    return a.unionByName(b).groupBy("module_id").agg(F.min("del_at").alias("del_at"),
                                                     F.min("ret_at").alias("ret_at"))


def module_flag_events(t: Tables, log: DataFrame, as_of: dt.date | None = None,
                       per_module: DataFrame | None = None) -> ModuleEvents:
    """Deactivations caused by delete_module and retire_module requests.

    A delete hits the module and all its tasks. A retire hits the module
    and its tasks that start or end after the UTC date of the request (or
    after ``as_of`` when given). Because a later retirement of the same
    module has a date at least as late, a task is hit by some retirement
    exactly when it is hit by the module's earliest one, so requests are
    reduced to one row per module (``module_requests``, or ``per_module``
    when given) before they meet the tasks.
    """
    computed, rejected = module_requests(log)
    if per_module is None:
        per_module = computed
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "module_id", "start_date", "end_date")
    j = tasks.join(per_module, "module_id")
    cutoff = F.lit(as_of) if as_of is not None else F.to_date(F.col("ret_at.requested_at"))
    later = (F.coalesce(F.col("start_date") > cutoff, F.lit(False))
             | F.coalesce(F.col("end_date") > cutoff, F.lit(False)))
    ret_hit = F.when(F.col("ret_at").isNotNull() & later, F.col("ret_at"))
    at = F.least(F.col("del_at"), ret_hit)
    task_events = j.select("task_id", at.alias("at")).where(F.col("at").isNotNull())
    module_events = per_module.select(F.col("module_id").alias("id"),
                                      F.least("del_at", "ret_at").alias("at"))
    return ModuleEvents(module_events, task_events, rejected)


def apply_module_events(t: Tables, events: ModuleEvents) -> dict[str, DataFrame]:
    """Next modules and tasks with the flags switched off by module requests."""
    return {"modules": _flag_off(t["modules"], events.module_events.select("id")),
            "tasks": _flag_off(t["tasks"], events.task_events.select(F.col("task_id").alias("id")))}


def request_outcomes(t: Tables, log: DataFrame, contacts: Change, events: ModuleEvents,
                     deletes: DataFrame) -> DataFrame:
    """One row per request: (request_id, action, target_id, outcome, reason).

    A contact, rate or module request whose target doesn't exist has the outcome 'none'.
    """
    known = ("set_contact", "set_rate", "retire_module", "delete_module", "delete_task")
    base = log.select("request_id", "action", "target_id")
    bad_contact = contacts.rejected["change_requests"].select(
        "request_id", F.lit("rejected").alias("__o"), F.col("reason").alias("__r"))
    bad_retire = events.rejected.select("request_id", F.lit("rejected").alias("__o"),
                                        F.col("reason").alias("__r"))
    task_out = deletes.select("request_id", F.col("outcome").alias("__o"),
                              F.when(F.col("outcome") == "rejected",
                                     F.lit("task still referenced by collaborations")).alias("__r"))
    marks = bad_contact.unionByName(bad_retire).unionByName(task_out)
    targets = [t[table].select(F.lit(action).alias("action"), F.col("id").alias("target_id"))
               for action, table in TARGETS.items()]
    found = reduce(DataFrame.unionByName, targets).distinct().withColumn("__found", F.lit(True))
    j = base.join(marks, "request_id", "left").join(found, ["action", "target_id"], "left")
    unknown = ~F.coalesce(F.col("action").isin(*known), F.lit(False))
    outcome = (F.when(unknown, "rejected").when(F.col("__o").isNotNull(), F.col("__o"))
               .when(F.col("__found"), "applied").otherwise("none"))
    reason = F.when(unknown, F.lit("unknown action")).otherwise(F.col("__r"))
    return j.select("request_id", "action", "target_id", outcome.alias("outcome"),
                    reason.alias("reason"))
