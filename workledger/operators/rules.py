"""Business rules applied to batches of newly entered rows.

Each rule takes the current tables and a batch of new rows and returns one
verdict per new row (``accepted`` and a ``reason`` for rejects) together
with the next versions of the tables it changes. Rules judge new rows as
if inserted one at a time in order of (entered_at, task_id,
collaborator_id); see ``workledger.operators.admission`` for how that
order is honoured without a row-by-row loop over a whole collaborator.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions import fold_key, round_money
from workledger.operators import admission
from workledger.operators.changes import Change
from workledger.operators.overlaps import overlaps_existing
from workledger.operators.quality import split_rejects
from workledger.operators.sequence import assign_identity, ordered_index
from workledger.schema import MONEY, SMALLINT_MAX
from workledger.session import materialize

Tables = dict[str, DataFrame]

MARKUP = Decimal("1.2")
MONTHLY_LIMIT = 15
BUSY_ROWS = 100_000  # of one collaborator that one task reads in order
# Task type names: a name containing PROGRAMMING (any case) marks programming
# work; the two testing types are spawned for each new programming task.
PROGRAMMING = "programación"
INTEGRATION_TESTING = "Testing de integración"
UNIT_TESTING = "Testing unitario"
TESTING_HOURS = 4

VERDICT = ["task_id", "collaborator_id", "entered_at", "accepted", "reason"]


def _first(*pairs: tuple[Column, str]) -> Column:
    """The reason of the first failing test, NULL when all pass."""
    out = None
    for failed, reason in reversed(pairs):
        out = F.when(failed, F.lit(reason)).otherwise(out if out is not None else F.lit(None))
    return out


def with_task_facts(t: Tables, new: DataFrame, markup: Decimal = MARKUP) -> DataFrame:
    """New collaborations with their task's dates, type rate and the priced rate."""
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "type_id", "start_date", "end_date",
                              F.lit(True).alias("task_found"))
    types = F.broadcast(t["task_types"].select(F.col("id").alias("type_id"), "base_rate"))
    people = t["collaborators"].select(
        F.col("id").alias("collaborator_id"), F.lit(True).alias("collaborator_found"),
        F.coalesce(F.upper("kind").contains("E"), F.lit(False)).alias("external"))
    j = (new.join(tasks, "task_id", "left").join(types, "type_id", "left")
         .join(people, "collaborator_id", "left"))
    external = F.coalesce(F.col("external"), F.lit(False))
    priced = F.when(external, round_money(F.col("base_rate") * F.lit(markup))).otherwise(
        F.col("base_rate"))
    return j.withColumn("priced_rate", priced.cast(MONEY)).drop("type_id", "base_rate", "external")


def price_collaborations(t: Tables, new: DataFrame, markup: Decimal = MARKUP) -> DataFrame:
    """Price each new collaboration from its task type's base rate.

    The supplied rate is ignored. External collaborators (kind containing
    an E) pay ``markup`` times the base rate, rounded half up. Rows whose
    task, type or base rate is missing are rejected with 'no base rate'.
    """
    j = with_task_facts(t, new, markup)
    ok = F.col("priced_rate").isNotNull()
    return j.select("task_id", "collaborator_id", "entered_at",
                    F.col("priced_rate").alias("hourly_rate"), ok.alias("accepted"),
                    F.when(~ok, F.lit("no base rate")).alias("reason"))


def monthly_counts(t: Tables, existing: DataFrame) -> DataFrame:
    """Existing collaborations per (collaborator, month of task start)."""
    tasks = (t["tasks"].where(F.col("start_date").isNotNull())
             .select(F.col("id").alias("task_id"),
                     admission.month_number("start_date").alias("__month")))
    return (existing.select("task_id", "collaborator_id").join(tasks, "task_id")
            .groupBy("collaborator_id", "__month").agg(F.count(F.lit(1)).alias("existing_count")))


def enforce_monthly_quota(t: Tables, existing: DataFrame, new: DataFrame,
                          limit: int = MONTHLY_LIMIT) -> DataFrame:
    """Reject a collaborator's new rows beyond ``limit`` per month of task start.

    With the quota as the only rule the k-th new row of a (collaborator,
    month) is accepted exactly when existing + k < limit, so this is a
    position within the group, computed in calendar-day chunks.
    """
    tasks = t["tasks"].select(F.col("id").alias("task_id"),
                              admission.month_number("start_date").alias("__month"))
    rows = new.select("task_id", "collaborator_id", "entered_at").join(tasks, "task_id", "left")
    dated = rows.where(F.col("__month").isNotNull())
    undated = rows.where(F.col("__month").isNull())
    dated = ordered_index(dated, ["collaborator_id", "__month"],
                          ["entered_at", "task_id", "collaborator_id"], F.to_date("entered_at"), "k")
    dated = dated.join(monthly_counts(t, existing), ["collaborator_id", "__month"], "left")
    full = (F.coalesce(F.col("existing_count"), F.lit(0)) + F.col("k")) >= limit
    judged = dated.select("task_id", "collaborator_id", "entered_at", (~full).alias("accepted"),
                          F.when(full, F.lit("monthly quota")).alias("reason"))
    passed = undated.select("task_id", "collaborator_id", "entered_at", F.lit(True).alias("accepted"),
                            F.lit(None).cast("string").alias("reason"))
    return judged.unionByName(passed)


def _interval_rows(t: Tables, df: DataFrame) -> DataFrame:
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "start_date", "end_date")
    return df.join(tasks, "task_id", "left")


def _existing_intervals(t: Tables, existing: DataFrame) -> DataFrame:
    tasks = t["tasks"].select(F.col("id").alias("task_id"), F.col("start_date").alias("s"),
                              F.col("end_date").alias("e"))
    return existing.select("task_id", "collaborator_id").join(tasks, "task_id")


def _mark_overlaps(t: Tables, rows: DataFrame, existing: DataFrame) -> DataFrame:
    q = rows.withColumn("s", F.col("start_date")).withColumn("e", F.col("end_date"))
    return overlaps_existing(q, _existing_intervals(t, existing), "over_existing").drop("s", "e")


def split_by_span(rows: DataFrame, order: list[str], open_rows: int | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Rows that the overlap rule could accept, and rows that it can't.

    Of a collaborator's rows that start on one day, a row can only be accepted
    when it ends before every earlier one: whatever blocked the earlier, shorter
    row blocks the longer one too. That leaves at most one row per start and
    end day, so their number is bounded by the calendar. Rows without an end
    date or with one before the start don't block each other this way. All of
    them may be accepted, or only the first ``open_rows`` of each start and end
    day when a quota of that size holds.
    """
    key = "collaborator_id"
    days = F.coalesce(F.datediff("end_date", "start_date"), F.lit(-(1 << 30)))
    ranked = materialize(ordered_index(rows.withColumn("__days", days), [key, "start_date", "__days"],
                                       order, F.to_date("entered_at"), "__k"))
    is_open = F.col("__days") < 0
    in_quota = F.lit(True) if open_rows is None else F.col("__k") < open_rows
    at = F.struct("entered_at", "task_id")
    shorter = (Window.partitionBy(key, "start_date").orderBy("__days")
               .rowsBetween(Window.unboundedPreceding, -1))
    firsts = ranked.where(~is_open & (F.col("__k") == 0)).withColumn("__before", F.min(at).over(shorter))
    ends_first = F.col("__before").isNull() | (at < F.col("__before"))
    able = firsts.where(ends_first).drop("__before").unionByName(ranked.where(is_open & in_quota))
    unable = firsts.where(~ends_first).drop("__before").unionByName(
        ranked.where(F.when(is_open, ~in_quota).otherwise(F.col("__k") > 0)))
    return able.drop("__days", "__k"), unable.drop("__days", "__k")


def reject_overlaps(t: Tables, existing: DataFrame, new: DataFrame) -> DataFrame:
    """Reject a new row whose task dates overlap an existing or earlier accepted row.

    Existing rows are never rejected and inactive ones count. Rows without
    an interval are accepted; rows overlapping an existing row are rejected
    without entering the in-order fold, and so are those that
    ``split_by_span`` rules out.
    """
    key = "collaborator_id"
    rows = _interval_rows(t, new.select("task_id", key, "entered_at"))
    has_interval = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    free = rows.where(~has_interval).withColumn("reason", F.lit(None).cast("string"))
    rows = _mark_overlaps(t, rows.where(has_interval), existing).withColumn(
        "existing_count", F.lit(0).cast("bigint"))
    able, unable = split_by_span(rows.where(~F.col("over_existing")), admission.ORDER)
    judged = admission.fold(able, MONTHLY_LIMIT, use_dup=False, use_quota=False, use_overlap=True)
    over = rows.where(F.col("over_existing")).unionByName(unable).withColumn("reason", F.lit("overlap"))
    cols = ["task_id", key, "entered_at", "reason"]
    out = judged.select(*cols).unionByName(over.select(*cols)).unionByName(free.select(*cols))
    return out.select("task_id", key, "entered_at", F.col("reason").isNull().alias("accepted"),
                      "reason")


def static_reason(j: DataFrame, in_use: Column | None = None) -> Column:
    """The first test that a row of ``with_task_facts`` fails whatever other new rows there are."""
    duplicate = [] if in_use is None else [(in_use, "duplicate key")]
    return _first(
        (F.col("task_found").isNull(), "missing task"),
        (F.col("collaborator_found").isNull(), "missing collaborator"),
        (F.col("hours").isNull() | (F.col("hours") <= 0) | (F.col("hours") > SMALLINT_MAX),
         "bad hours"),
        *duplicate,
        (F.col("priced_rate").isNull(), admission.NO_RATE),
    )


def judge_whole(t: Tables, existing: DataFrame, new: DataFrame, limit: int, markup: Decimal, ties: list[str]) -> DataFrame:
    """``with_task_facts`` of new rows and their ``reason``, by one pass over each collaborator's rows."""
    j = with_task_facts(t, new, markup)
    j = j.withColumn("reason", static_reason(j)).drop("task_found", "collaborator_found")
    return admission.fold_whole(j, _interval_rows(t, existing.select("task_id", "collaborator_id")), limit, ties)


def judge_by_calendar(t: Tables, existing: DataFrame, new: DataFrame, limit: int, markup: Decimal, ties: list[str]) -> DataFrame:
    """The same as ``judge_whole``, for collaborators with any number of rows."""
    existing_keys = (existing.select("task_id", "collaborator_id").distinct()
                     .withColumn("__dup_existing", F.lit(True)))
    j = with_task_facts(t, new, markup).join(existing_keys, ["task_id", "collaborator_id"], "left")
    static = static_reason(j, F.coalesce(F.col("__dup_existing"), F.lit(False)))
    j = j.withColumn("reason", static).drop("task_found", "collaborator_found", "__dup_existing")
    rejected_static = j.where(F.col("reason").isNotNull())
    candidates = j.where(F.col("reason").isNull()).drop("reason")

    # Without a start date a row has no month and no interval: only the
    # duplicate-key test can still fail, and the first such row of a key wins.
    undated = ordered_index(candidates.where(F.col("start_date").isNull()),
                            ["task_id", "collaborator_id"],
                            admission.ORDER + ties, F.to_date("entered_at"), "__k")
    ranked_undated = undated.withColumn(
        "reason", F.when(F.col("__k") > 0, F.lit("duplicate key"))).drop("__k")

    dated = candidates.where(F.col("start_date").isNotNull())
    dated = _mark_overlaps(t, dated, existing)
    counts = monthly_counts(t, existing)
    dated = (dated.withColumn("__month", admission.month_number("start_date"))
             .join(counts, ["collaborator_id", "__month"], "left").drop("__month")
             .withColumn("existing_count", F.coalesce(F.col("existing_count"), F.lit(0)).cast("bigint")))
    judged = admit_in_order(dated, limit, ties)

    cols = [c for c in judged.columns if c not in ("existing_count", "over_existing")]
    return (rejected_static.select(*cols).unionByName(ranked_undated.select(*cols))
            .unionByName(judged.select(*cols)))


def ingest_collaborations(t: Tables, existing: DataFrame, new: DataFrame,
                          limit: int = MONTHLY_LIMIT, markup: Decimal = MARKUP,
                          on_error: str = "quarantine",
                          tie_break: list[str] | None = None, busy_rows: int = BUSY_ROWS) -> Change:
    """Full effect of inserting new collaborations.

    Tests, first failing one wins: 'missing task', 'missing collaborator',
    'bad hours', 'duplicate key', 'no base rate', 'monthly quota',
    'overlap'. Only accepted new rows count toward later tests. Accepted
    rows take the priced rate and default ``active`` to true; rejected
    rows keep what they came with. ``on_error="raise"`` fails the whole
    batch when any row is rejected instead of setting it aside. Columns in
    ``tie_break`` order rows that were entered at once; the result keeps them.
    Collaborators with more than ``busy_rows`` rows are judged by their calendar,
    so that no task has to read all their rows.
    """
    key, ties = "collaborator_id", tie_break or admission.TIE_BREAK
    cols = ["task_id", key, "entered_at", "hours", "hourly_rate", "priced_rate", "active", "reason"]
    kept = [c for c in ties if c not in cols]
    cols += kept
    rows = existing.select(key).unionByName(new.select(key)).groupBy(key).count()
    busy = materialize(rows.where(F.col(key).isNotNull() & (F.col("count") > busy_rows)).select(key))
    if busy.isEmpty():
        verdicts = judge_whole(t, existing, new, limit, markup, ties).select(*cols)
    else:
        few, many = ([df.join(F.broadcast(busy), key, how) for df in (existing, new)] for how in ("left_anti", "left_semi"))
        verdicts = judge_whole(t, *few, limit, markup, ties).select(*cols).unionByName(
            judge_by_calendar(t, *many, limit, markup, ties).select(*cols))
    ok = F.col("reason").isNull()
    result = verdicts.select(
        "task_id", "collaborator_id", "entered_at", "hours",
        F.when(ok, F.col("priced_rate")).otherwise(F.col("hourly_rate")).cast(MONEY).alias("hourly_rate"),
        F.when(ok, F.coalesce(F.col("active"), F.lit(True))).otherwise(F.col("active")).alias("active"),
        ok.alias("accepted"), "reason", *kept)
    result = materialize(result)
    split_rejects(result, "reason", on_error)
    accepted = result.where(F.col("accepted")).select(*existing.columns)
    rejected = result.where(~F.col("accepted"))
    return Change({"collaborations": existing.unionByName(accepted)},
                  {"collaborations": rejected}, result)


def admit_in_order(dated: DataFrame, limit: int, ties: list[str] = admission.TIE_BREAK) -> DataFrame:
    """Duplicate-key, quota and overlap verdicts for dated candidates, in judging order.

    Only rows that could be accepted go through the sequential fold: the first
    row of a key that overlaps no existing row and that ``split_by_span`` lets
    through. All others are rejected whatever happens and change nothing. Their
    reason follows from the accepted rows: 'duplicate key' when their key was
    accepted, 'monthly quota' when their month was full by then, else
    'overlap'.
    """
    key, order = "collaborator_id", admission.ORDER + ties
    # All rows are kept, also those that overlap an existing one, so that the lookups behind them run once.
    dated = materialize(ordered_index(dated, ["over_existing", "task_id", key], order, F.to_date("entered_at"), "__copy"))
    free = dated.where(~F.col("over_existing"))
    able, unable = split_by_span(free.where(F.col("__copy") == 0).drop("__copy"), order, limit)
    judged = materialize(admission.fold(able, limit, use_dup=True, use_quota=True, use_overlap=True,
                                      tie_break=ties))
    rest = (unable.unionByName(free.where(F.col("__copy") > 0).drop("__copy"))
            .unionByName(dated.where(F.col("over_existing")).drop("__copy"))
            .withColumn("__month", admission.month_number("start_date")))

    accepted = judged.where(F.col("reason").isNull())
    taken = accepted.select("task_id", key).withColumn("__taken", F.lit(True))
    at = F.struct("entered_at", "task_id")
    months = (accepted.groupBy(key, admission.month_number("start_date").alias("__month"))
              .agg(F.collect_list(at).alias("__accepted")))  # at most ``limit``
    earlier = F.size(F.filter(F.col("__accepted"), lambda a: a < at))
    full = F.col("existing_count") + F.when(F.col("__accepted").isNull(), 0).otherwise(earlier) >= limit
    rest = (rest.join(taken, ["task_id", key], "left").join(months, [key, "__month"], "left")
            .withColumn("reason", _first((F.col("__taken").isNotNull(), "duplicate key"),
                                         (full, "monthly quota"), (F.lit(True), "overlap"))))
    return judged.unionByName(rest.select(*judged.columns))


def testing_types(t: Tables) -> DataFrame:
    """One row with the ids and base rates of the two testing types (smallest id per name)."""
    types = t["task_types"]

    def pick(name: str, prefix: str) -> DataFrame:
        return (types.where(fold_key("name") == name.lower())
                .agg(F.min_by(F.struct("id", "base_rate"), F.col("id")).alias(prefix)))

    return pick(INTEGRATION_TESTING, "integration").select(
        "integration", pick(UNIT_TESTING, "unit").scalar().alias("unit"))


def spawn_testing_tasks(t: Tables, parents: DataFrame) -> DataFrame:
    """Two testing tasks for each programming task among ``parents``.

    Integration then unit testing, same module, no dates, active, with the
    parent's entered_at; ids continue after the largest id in tasks with
    parents in id order. estimated_hours is 4 and estimated_cost 4 times
    the testing type's base rate. Nothing spawns when a testing type is
    missing.
    """
    types = t["task_types"].select(F.col("id").alias("type_id"), F.col("name").alias("__type_name"))
    programming = (parents.join(types, "type_id")
                   .where(F.lower("__type_name").contains(PROGRAMMING)).drop("__type_name"))
    # The highest id and the two testing types are one-row scalar subqueries.
    top = t["tasks"].agg(F.max("id")).scalar()
    tt = testing_types(t)
    spawning = programming.select(
        "*", top.alias("__top"),
        tt.select("integration").scalar().alias("integration"),
        tt.select("unit").scalar().alias("unit"),
    ).where(F.col("integration").isNotNull() & F.col("unit").isNotNull())
    spawning = assign_identity(spawning, ["id"], F.floor(F.col("id") / F.lit(1 << 20)), 0, "__rank")
    pair = F.array(
        F.struct(F.lit(1).alias("slot"), F.col("integration.id").alias("type_id"),
                 F.col("integration.base_rate").alias("rate")),
        F.struct(F.lit(2).alias("slot"), F.col("unit.id").alias("type_id"),
                 F.col("unit.base_rate").alias("rate")),
    )
    exploded = spawning.select(F.col("id").alias("parent_id"), "module_id", "entered_at", "__top",
                               "__rank", F.explode(pair).alias("__t"))
    return exploded.select(
        (F.col("__top") + F.col("__rank") * 2 + F.col("__t.slot")).cast("bigint").alias("id"),
        "parent_id", "module_id", F.col("__t.type_id").alias("type_id"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("active"), "entered_at",
        F.lit(TESTING_HOURS).cast("int").alias("estimated_hours"),
        (F.col("__t.rate") * F.lit(TESTING_HOURS)).cast(MONEY).alias("estimated_cost"),
    )


def extend_module_deadlines(modules: DataFrame, new_tasks: DataFrame, literal: bool = False
                            ) -> Change:
    """Move each module's estimated end to the latest end of its new tasks.

    A NULL estimate stays NULL and an estimate never moves back.
    ``literal=True`` keeps the legacy rule, which uses the new tasks'
    start dates.
    """
    source = "start_date" if literal else "end_date"
    latest = new_tasks.groupBy(F.col("module_id").alias("id")).agg(F.max(source).alias("__latest"))
    j = modules.join(latest, "id")
    old = F.col("estimated_end_date")
    moved = F.when(old.isNotNull() & (F.col("__latest") > old), F.col("__latest")).otherwise(old)
    result = j.select(F.col("id").alias("module_id"), old.alias("old_estimated_end_date"),
                      moved.alias("new_estimated_end_date"))
    changed = result.select(F.col("module_id").alias("id"),
                            F.col("new_estimated_end_date").alias("__new"))
    nxt = (modules.join(changed, "id", "left")
           .withColumn("estimated_end_date", F.coalesce(F.col("__new"), F.col("estimated_end_date")))
           .select(*modules.columns))
    return Change({"modules": nxt}, {}, result)


def ingest_tasks(t: Tables, existing: DataFrame, new: DataFrame, on_error: str = "quarantine"
                 ) -> Change:
    """Full effect of inserting new tasks (ids kept).

    Tests: 'missing module', 'missing type', 'end before start'. Accepted
    tasks default ``active`` to true, spawn testing tasks when they are
    programming tasks, and extend their modules' deadlines. Spawned ids
    continue after the highest id in ``t["tasks"]`` and ``new``.
    ``on_error="raise"`` fails the whole batch on any rejected task.
    """
    modules = t["modules"].select(F.col("id").alias("module_id"), F.lit(True).alias("__m"))
    types = F.broadcast(t["task_types"].select(F.col("id").alias("type_id"), F.lit(True).alias("__ty")))
    j = new.join(modules.distinct(), "module_id", "left").join(types.distinct(), "type_id", "left")
    reason = _first(
        (F.col("__m").isNull(), "missing module"),
        (F.col("__ty").isNull(), "missing type"),
        (F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)), "end before start"),
    )
    j = j.withColumn("reason", reason).drop("__m", "__ty")
    ok = F.col("reason").isNull()
    judged = materialize(j.withColumn("active", F.when(ok, F.coalesce(F.col("active"), F.lit(True)))
                                      .otherwise(F.col("active"))))
    split_rejects(judged, "reason", on_error)
    accepted = judged.where(ok).select(*existing.columns)
    taken = t["tasks"].select("id").unionByName(new.select("id"))
    spawned = spawn_testing_tasks({**t, "tasks": taken}, accepted)
    deadlines = extend_module_deadlines(t["modules"], accepted)
    result = (judged.select("id", F.lit(None).cast("bigint").alias("parent_id"), "module_id",
                            "type_id", "start_date", "end_date", "active", ok.alias("accepted"),
                            "reason")
              .unionByName(spawned.select("id", "parent_id", "module_id", "type_id", "start_date",
                                          "end_date", "active", F.lit(True).alias("accepted"),
                                          F.lit(None).cast("string").alias("reason"))))
    next_tasks = existing.unionByName(accepted).unionByName(spawned.select(*existing.columns))
    return Change({"tasks": next_tasks, "modules": deadlines.tables["modules"]},
                  {"tasks": judged.where(~ok)}, result)
