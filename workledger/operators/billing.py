"""What work costs: bills to clients and what collaborators are owed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions import fold_key, round_money
from workledger.schema import MONEY

Tables = dict[str, DataFrame]
TOTAL = "decimal(38,4)"


def monthly_billing(t: Tables) -> DataFrame:
    """Bookings, hours and cost per client and month of the task's start.

    A collaboration belongs to the client reached through its task, module and
    project; client_id is NULL where a link is missing, month where the task
    has no start date. If several projects match a module, the smallest id
    counts. Inactive and repeated rows count; a NULL in hours or rate adds 0.
    cost_to_date is the client's cost up to and including the month.
    """
    clients = t["client_accounts"].select(F.col("id").alias("client_id"))
    projects = (t["projects"].groupBy(fold_key("id").alias("project"))
                .agg(F.min(F.struct("id", "client_id"))["client_id"].alias("client_id")).join(clients, "client_id"))
    modules = t["modules"].select(F.col("id").alias("module_id"), fold_key("project_id").alias("project"))
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "module_id", F.trunc("start_date", "month").alias("month"))
    per_task = t["collaborations"].groupBy("task_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("hours").alias("hours"),
        F.sum(F.col("hours") * F.col("hourly_rate")).alias("cost"))
    bills = (per_task.join(tasks, "task_id", "left").join(modules, "module_id", "left").join(projects, "project", "left")
             .groupBy("client_id", "month").agg(
                 F.sum("bookings").alias("bookings"), F.coalesce(F.sum("hours"), F.lit(0)).cast("bigint").alias("hours"),
                 F.coalesce(F.sum("cost"), F.lit(0)).cast(TOTAL).alias("cost")))
    so_far = Window.partitionBy("client_id").orderBy(F.col("month").asc_nulls_last())  # a row for each month
    return bills.withColumn("cost_to_date", F.when(F.col("month").isNotNull(), F.sum("cost").over(so_far)).cast(TOTAL))


def rates_in_force(types: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Base rates over time, from the task types and the log's rate changes.

    Returns each type's first and last day with a change and the rates before
    and after them (type_id, first_day, last_day, first_rate, last_rate), and
    for the days between the rate of each stretch of a day (type_id, day,
    since, until, rate). Days keep all groups small, also for a type that
    changes often: what one day hands to the next is a row for each date.
    """
    changes = log.where((F.col("action") == "set_rate") & F.col("target_id").isNotNull()).groupBy(
        F.col("target_id").alias("type_id"), F.to_date("requested_at").alias("day"), F.col("requested_at").alias("since")
    ).agg(F.max_by("new_rate", "request_id").alias("rate"))
    daily = changes.groupBy("type_id", "day").agg(F.max_by("rate", "since").alias("rate"))
    ends = daily.groupBy("type_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                        F.max_by("rate", "day").alias("last_rate"))
    known = types.select(F.col("id").alias("type_id"), F.col("base_rate").alias("first_rate")).join(ends, "type_id", "left")
    following = F.lead("day").over(Window.partitionBy("type_id").orderBy("day"))
    carried = daily.withColumn("next_day", following).where(F.col("next_day").isNotNull()).select(
        "type_id", F.explode(F.sequence(F.date_add("day", 1), F.col("next_day"))).alias("day"), "rate")
    carried = carried.unionByName(known.where(F.col("first_day").isNotNull()).select(
        "type_id", F.col("first_day").alias("day"), F.col("first_rate").alias("rate")))
    stretches = carried.withColumn("since", F.lit(None).cast("timestamp")).unionByName(changes)
    until = F.lead("since").over(Window.partitionBy("type_id", "day").orderBy(F.col("since").asc_nulls_first()))
    return known, stretches.withColumn("until", until)


def back_pay(t: Tables, markup: Decimal = Decimal("1.2")) -> DataFrame:
    """What each collaborator was paid against what the rates in force at entry make due.

    External collaborators are due ``markup`` times the base rate. A row without
    hours, rate, task, type or base rate is unpriced and in neither sum. Both dues
    are summed, with and without surcharge, and each collaborator then takes one,
    so that single rows don't travel once more to meet their collaborator.
    """
    known, stretches = rates_in_force(t["task_types"], t["change_requests"])
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "type_id")
    people = t["collaborators"].select(F.col("id").alias("collaborator_id"), F.upper("kind").contains("E").alias("external"))
    rows = (t["collaborations"].join(tasks, "task_id", "left").join(known, "type_id", "left")
            .withColumn("day", F.to_date("entered_at")))
    r, s = rows.alias("r"), stretches.alias("s")
    in_force = ((F.col("r.type_id") == F.col("s.type_id")) & (F.col("r.day") == F.col("s.day"))
                & (F.col("s.since").isNull() | (F.col("r.entered_at") >= F.col("s.since")))
                & (F.col("s.until").isNull() | (F.col("r.entered_at") < F.col("s.until"))))
    base = (F.when(F.col("first_day").isNull() | (F.col("r.day") < F.col("first_day")), F.col("first_rate"))
            .when(F.col("r.day") > F.col("last_day"), F.col("last_rate")).otherwise(F.col("s.rate")))
    priced = r.join(s, in_force, "left").select("r.collaborator_id", "r.hours", "r.hourly_rate", base.alias("base"))
    priced = priced.withColumn("surcharged", F.round(F.col("base") * F.lit(markup), 4))
    whole = F.col("hours").isNotNull() & F.col("hourly_rate").isNotNull() & F.col("base").isNotNull()

    def total(rate: str) -> F.Column:
        return F.sum(F.when(whole, F.col("hours") * F.col(rate))).alias(rate)

    sums = priced.groupBy("collaborator_id").agg(
        F.count_if(whole).alias("priced_rows"), F.count_if(~whole).alias("unpriced_rows"),
        total("hourly_rate"), total("base"), total("surcharged"))
    due = F.when(F.col("external"), F.col("surcharged")).otherwise(F.col("base"))
    return sums.join(people, "collaborator_id", "left").groupBy("collaborator_id").agg(
        F.sum("priced_rows").alias("priced_rows"), F.sum("unpriced_rows").alias("unpriced_rows"),
        F.coalesce(F.sum("hourly_rate"), F.lit(0)).cast(TOTAL).alias("paid"), F.coalesce(F.sum(due), F.lit(0)).cast(TOTAL).alias("due"),
    ).withColumn("balance", (F.col("due") - F.col("paid")).cast(TOTAL))
