"""How many people work on each project at once, and how modules keep to their estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions import fold_key

Tables = dict[str, DataFrame]


def peak_staffing(t: Tables) -> DataFrame:
    """The most people at work on one day for each project, the first such day and the number of such days.

    Someone is at work from start to end of each task they have a collaboration
    for, and counts once a day however many tasks they have. Every step works on
    sums that the calendar bounds: a person has one stretch for each start day,
    a project one sum of arrivals and departures for each day. So a project or
    person with very many rows is no larger in the windows than any other.
    """
    names = t["projects"].groupBy(fold_key("id").alias("name")).agg(F.min("id").alias("project_id"))
    modules = t["modules"].select(F.col("id").alias("module_id"), fold_key("project_id").alias("name")).join(names, "name")
    tasks = t["tasks"].where("start_date <= end_date").select(F.col("id").alias("task_id"), "module_id", "start_date", "end_date")
    work = t["collaborations"].select("task_id", "collaborator_id").distinct().join(tasks.join(modules, "module_id"), "task_id")

    person = Window.partitionBy("project_id", "collaborator_id").orderBy("start_date")
    work = work.groupBy("project_id", "collaborator_id", "start_date").agg(F.max("end_date").alias("end_date"))
    reached = F.max("end_date").over(person.rowsBetween(Window.unboundedPreceding, -1))
    # What a stretch adds to the earlier ones of the same person; it can lie within them.
    work = work.withColumn("start_date", F.greatest("start_date", F.date_add(reached, 1))).where("start_date <= end_date")
    comes = work.select("project_id", F.col("start_date").alias("day"), F.lit(1).alias("people"))
    goes = work.select("project_id", F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("people"))
    days = comes.unionByName(goes).groupBy("project_id", "day").agg(F.sum("people").alias("people"))

    project = Window.partitionBy("project_id").orderBy("day")
    days = days.withColumns({"people": F.sum("people").over(project), "days": F.datediff(F.lead("day").over(project), "day")}).where("people > 0")
    levels = days.groupBy("project_id", "people").agg(F.min("day").alias("peak_from"), F.sum("days").alias("peak_days"))
    peaks = levels.groupBy("project_id").agg(F.max(F.struct("people", "peak_from", "peak_days")).alias("peak"))
    return t["projects"].select(F.col("id").alias("project_id")).join(peaks, "project_id", "left").select(
        "project_id", F.coalesce("peak.people", F.lit(0)).cast("long").alias("peak_people"), "peak.peak_from",
        F.coalesce("peak.peak_days", F.lit(0)).cast("long").alias("peak_days"))


def module_delivery(t: Tables, as_of: dt.date) -> DataFrame:
    """Booked hours of each module, how far they exceed the estimate, and how many days late it ended.

    A module without an end counts as ending on ``as_of``. Hours are added up for
    each task before they meet the modules. Stored values are used as they are.
    """
    hours = t["collaborations"].groupBy("task_id").agg(F.sum("hours").alias("hours"))
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "module_id")
    booked = hours.join(tasks, "task_id").groupBy("module_id").agg(F.sum("hours").alias("hours"))
    found = t["modules"].withColumnRenamed("id", "module_id").join(booked, "module_id", "left")
    total = F.coalesce("hours", F.lit(0)).cast("long")
    return found.select("module_id", total.alias("booked_hours"), (total - F.col("estimated_hours")).alias("hours_over"),
                        F.datediff(F.coalesce("end_date", F.lit(as_of)), "estimated_end_date").alias("days_late"))
