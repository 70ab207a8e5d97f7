"""When collaborators are free to take new work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def free_periods(t: dict[str, DataFrame]) -> DataFrame:
    """Longest runs of days on which each collaborator has no task.

    Tasks count from start_date to end_date, both included; without both dates
    in this order they take no day. free_from is NULL before the first busy
    day, free_to after the last one, both for a collaborator without any.
    Of the tasks that begin on one day only the longest matters, so a
    collaborator has at most one row for each date, however many tasks.
    """
    tasks = t["tasks"].where(F.col("start_date") <= F.col("end_date")).select(F.col("id").alias("task_id"), "start_date", "end_date")
    busy = t["collaborations"].select("task_id", "collaborator_id").join(tasks, "task_id").groupBy(
        "collaborator_id", "start_date").agg(F.max("end_date").alias("end_date"))
    rows = t["collaborators"].select(F.col("id").alias("collaborator_id")).join(busy, "collaborator_id", "left")
    order = Window.partitionBy("collaborator_id").orderBy("start_date")
    rows = rows.select(
        "collaborator_id", "start_date", F.max("end_date").over(order).alias("busy_to"),
        F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("busy_before"),
        F.lead("start_date").over(order).isNull().alias("last"))

    def period(first: F.Column, last: F.Column) -> F.Column:
        return F.struct(first.alias("free_from"), last.alias("free_to"))

    free_before = F.col("busy_before").isNull() | (F.col("start_date") > F.date_add("busy_before", 1))
    found = F.array(
        F.when(free_before, period(F.date_add("busy_before", 1), F.date_sub("start_date", 1))),
        F.when(F.col("last") & F.col("start_date").isNotNull(), period(F.date_add("busy_to", 1), F.lit(None).cast("date"))))
    return rows.select("collaborator_id", F.inline(F.array_compact(found))).withColumn(
        "days", F.datediff("free_to", "free_from") + 1)
