"""Reports over the project tables.

Every report is a lazy DataFrame plan. Fact-table work is pre-aggregated
on its join key before joining to the dimension tables, so a shuffle moves
one partial row per key and partition instead of every fact row; only the
fixed-size type table is broadcast by hint, larger dimensions are left to
adaptive execution's size-checked join choice.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.functions import fold_key, truncated_ratio
from workledger.schema import MONEY

Tables = dict[str, DataFrame]

# Labels of the rate gap (low, medium, high), as the reports print them.
LOW, MEDIUM, HIGH = "Poca", "Mediana", "Alta"
# Label of a collaborator's kind: internal when the code is I, else external.
INTERNAL, EXTERNAL = "Interno", "Externo"


def _rate_totals(t: Tables) -> DataFrame:
    """Per task type group (name, base_rate): total and count of paid rates."""
    per_task = (
        t["collaborations"]
        .groupBy("task_id")
        .agg(F.sum("hourly_rate").alias("rate_total"), F.count("hourly_rate").alias("rate_n"),
             F.count(F.lit(1)).alias("rows"))
    )
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "type_id")
    types = F.broadcast(t["task_types"].select(F.col("id").alias("type_id"), "name", "base_rate"))
    return (
        per_task.join(tasks, "task_id")
        .join(types, "type_id")
        .groupBy("name", "base_rate")
        .agg(F.sum("rate_total").alias("rate_total"), F.sum("rate_n").alias("rate_n"))
    )


def task_type_rates(t: Tables) -> DataFrame:
    """Mean hourly rate actually paid per task type group (name, base rate).

    Every collaboration counts, inactive and repeated ones included; the
    mean ignores NULL rates and truncates toward zero at four decimals.
    Types with no collaboration drop out.
    """
    return _rate_totals(t).select(
        "name", F.col("base_rate").cast(MONEY).alias("base_rate"),
        truncated_ratio(F.col("rate_total"), F.col("rate_n")).alias("avg_rate"),
    )


def task_type_rate_variance(t: Tables, literal: bool = False) -> DataFrame:
    """Gap between mean paid rate and base rate, labelled low/medium/high.

    Default: signed gap, < 500 low, < 1000 medium, >= 1000 high. With
    ``literal=True`` the labels follow the legacy thresholds: > 500 is
    low, otherwise < 1000 is high, and medium never occurs.
    """
    rates = task_type_rates(t)
    diff = (F.col("avg_rate") - F.col("base_rate")).cast(MONEY)
    with_diff = rates.withColumn("difference", diff)
    d = F.col("difference")
    if literal:
        label = F.when(d > 500, LOW).when(d < 1000, HIGH)
    else:
        label = F.when(d < 500, LOW).when(d < 1000, MEDIUM).when(d >= 1000, HIGH)
    return with_diff.withColumn("variation", label)


def collaborations_of(t: Tables, collaborator_id: int | None) -> DataFrame:
    """Every collaboration row of one collaborator; a NULL or negative id is refused."""
    if collaborator_id is None or collaborator_id < 0:
        raise ValueError(f"invalid collaborator id: {collaborator_id!r}")
    return t["collaborations"].where(F.col("collaborator_id") == F.lit(collaborator_id))


def module_projects(t: Tables) -> DataFrame:
    """(module_id, project_id) for each module whose project exists.

    Project ids match case-insensitively, ignoring trailing blanks.
    """
    projects = t["projects"].select(fold_key("id").alias("pk"), F.col("id").alias("project_id"))
    modules = t["modules"].select(F.col("id").alias("module_id"), fold_key("project_id").alias("pk"))
    return modules.join(projects, "pk").select("module_id", "project_id")


def collaborator_summary(t: Tables) -> DataFrame:
    """One row per collaborator: names, kind label, collaboration and project counts.

    A collaboration counts when its task, module and project exist;
    inactive and repeated rows count. Counts are 0 for no work.
    """
    per_task = t["collaborations"].groupBy("collaborator_id", "task_id").agg(
        F.count(F.lit(1)).alias("n"))
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "module_id")
    mp = module_projects(t)
    reached = per_task.join(tasks, "task_id")
    with_project = reached.join(mp.select("module_id").distinct(), "module_id", "left_semi")
    counts = with_project.groupBy("collaborator_id").agg(F.sum("n").alias("collaboration_count"))
    projects = (reached.select("collaborator_id", "module_id").join(mp, "module_id")
                .groupBy("collaborator_id")
                .agg(F.count_distinct("project_id").alias("project_count")))
    people = t["collaborators"].select(
        F.col("id").alias("collaborator_id"), "first_name", "last_name",
        F.when(F.upper(F.rtrim("kind")) == "I", INTERNAL).otherwise(EXTERNAL).alias("kind_label"),
    )
    return (
        people.join(counts, "collaborator_id", "left")
        .join(projects, "collaborator_id", "left")
        .select("collaborator_id", "first_name", "last_name", "kind_label",
                F.coalesce("collaboration_count", F.lit(0)).cast("bigint").alias("collaboration_count"),
                F.coalesce("project_count", F.lit(0)).cast("bigint").alias("project_count"))
    )


def projects_between(t: Tables, date1: dt.date | None, date2: dt.date | None) -> DataFrame:
    """Projects wholly inside [lo, hi], the bounds given in either order.

    A NULL bound gives no rows; a NULL start or end date never matches.
    """
    projects = t["projects"]
    if date1 is None or date2 is None:
        return projects.where(F.lit(False))
    lo, hi = min(date1, date2), max(date1, date2)
    return projects.where((F.col("start_date") >= F.lit(lo)) & (F.col("end_date") <= F.lit(hi)))


def monthly_task_load(t: Tables, limit: int = 15) -> DataFrame:
    """Collaborations per collaborator and calendar month of the task start."""
    tasks = (t["tasks"].where(F.col("start_date").isNotNull())
             .select(F.col("id").alias("task_id"), F.trunc("start_date", "month").alias("month")))
    return (
        t["collaborations"].select("task_id", "collaborator_id")
        .join(tasks, "task_id")
        .groupBy("collaborator_id", "month")
        .agg(F.count(F.lit(1)).alias("task_count"))
        .withColumn("over_quota", F.col("task_count") > limit)
    )


def expected_rates(t: Tables, markup: Decimal = Decimal("1.2")) -> DataFrame:
    """Collaborations with the rate the pricing rule gives them.

    expected_rate is the task type's base rate, times ``markup`` when the
    collaborator's kind contains an E in either case (a missing collaborator
    or kind counts as internal), rounded half up to 4 places. NULL when the
    task, its type or the base rate is missing. Adds ``task_found``.
    """
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "type_id", F.lit(True).alias("task_found"))
    types = F.broadcast(t["task_types"].select(F.col("id").alias("type_id"), "base_rate"))
    people = t["collaborators"].select(
        F.col("id").alias("collaborator_id"),
        F.coalesce(F.upper("kind").contains("E"), F.lit(False)).alias("external"),
    )
    priced = (
        t["collaborations"]
        .join(tasks, "task_id", "left")
        .join(types, "type_id", "left")
        .join(people, "collaborator_id", "left")
    )
    rate = F.when(F.coalesce("external", F.lit(False)),
                  F.round(F.col("base_rate") * F.lit(markup), 4)).otherwise(F.col("base_rate"))
    return priced.withColumn("expected_rate", rate.cast(MONEY))


def price_audit(t: Tables, markup: Decimal = Decimal("1.2")) -> DataFrame:
    """Stored collaborations whose rate differs from the pricing rule (or is unknown)."""
    priced = expected_rates(t, markup)
    off = (F.col("hourly_rate").isNull() | F.col("expected_rate").isNull()
           | (F.col("hourly_rate") != F.col("expected_rate")))
    return priced.where(off).select("task_id", "collaborator_id", "entered_at", "hourly_rate",
                                    "expected_rate")


def project_costs(t: Tables) -> DataFrame:
    """Booked hours and cost per project against its estimated cost.

    Booked cost is the sum of hours x hourly rate of every collaboration
    whose task, module and project exist (inactive and repeated rows count,
    rows with a NULL hour or rate add nothing). Collaborations are reduced
    to one row per task before they meet tasks, modules and projects.
    Projects with no booked work show zero.
    """
    per_task = t["collaborations"].groupBy("task_id").agg(
        F.sum(F.col("hours") * F.col("hourly_rate")).alias("cost"),
        F.sum("hours").alias("hours"),
        F.count(F.lit(1)).alias("n"))
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "module_id")
    per_project = (per_task.join(tasks, "task_id").join(module_projects(t), "module_id")
                   .groupBy("project_id")
                   .agg(F.sum("cost").alias("booked_cost"), F.sum("hours").alias("booked_hours"),
                        F.sum("n").alias("collaboration_count")))
    projects = t["projects"].select(F.col("id").alias("project_id"), "name", "estimated_cost")
    return projects.join(per_project, "project_id", "left").select(
        "project_id", "name", "estimated_cost",
        F.coalesce("booked_hours", F.lit(0)).cast("bigint").alias("booked_hours"),
        F.coalesce("booked_cost", F.lit(0)).cast("decimal(38,4)").alias("booked_cost"),
        F.coalesce("collaboration_count", F.lit(0)).cast("bigint").alias("collaboration_count"))
