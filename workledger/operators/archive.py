"""Moving finished projects out of the working tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.functions import fold_key
from workledger.plans.publish import Store
from workledger.session import materialize

MOVED = ("projects", "modules", "tasks", "collaborations")


def finished_projects(t: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """Ids to move from each table, as (id, project).

    A project is finished when it ended before ``day`` and none of its tasks
    starts or ends on or after it. Of several projects that a module's
    project_id matches, the smallest id counts.
    """
    ended = t["projects"].groupBy("id").agg(F.bool_and(F.coalesce(F.col("end_date") < day, F.lit(False))).alias("ended"))
    named = ended.groupBy(fold_key("id").alias("__key")).agg(F.min_by(F.struct("id", "ended"), "id").alias("p"))
    modules = t["modules"].withColumn("__key", fold_key("project_id")).join(named.where("p.ended"), "__key")
    modules = modules.groupBy("id").agg(F.min("p.id").alias("project"))
    late = F.greatest("start_date", "end_date") >= day  # takes the one date that is there
    tasks = t["tasks"].join(modules.withColumnRenamed("id", "module_id"), "module_id").groupBy("id").agg(
        F.min("project").alias("project"), F.coalesce(F.bool_or(late), F.lit(False)).alias("late"))
    tasks = materialize(tasks)
    busy = tasks.where("late").select("project").distinct()
    return {"projects": ended.where("ended").select("id", F.col("id").alias("project")).join(busy, "project", "left_anti").select("id", F.col("id").alias("project")),
            "modules": modules.join(busy, "project", "left_anti"),
            "tasks": tasks.drop("late").join(busy, "project", "left_anti")}


def archive_projects(store: Store, day: dt.date) -> DataFrame:
    """Move every project finished before ``day``, with all that belongs to it, to the store's archive.

    The archive's tables (``archived_projects`` and so on) and the working
    tables change in one version. Returns the numbers of rows moved for each project.
    """
    t = store.tables(MOVED)
    gone = {name: materialize(ids) for name, ids in finished_projects(t, day).items()}
    kept, moved, counts = {}, {}, gone["projects"].select(F.col("id").alias("project_id"))
    for name in MOVED:
        column, of = ("task_id", "tasks") if name == "collaborations" else ("id", name)
        ids = gone[of].withColumnRenamed("id", column)
        kept[name] = t[name].join(ids, column, "left_anti").select(*t[name].columns)
        moved[f"archived_{name}"] = t[name].join(ids, column, "left_semi").select(*t[name].columns)
        if name != "projects":
            n = t[name].join(ids, column).groupBy(F.col("project").alias("project_id")).agg(F.count(F.lit(1)).alias(f"{name[:-1]}_count"))
            counts = counts.join(n, "project_id", "left")
    version = store.publish({**kept, "archive_report": counts.na.fill(0)}, added=moved)
    return store.read("archive_report", version)
