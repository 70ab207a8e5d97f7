"""Bookings that fill a collaborator's month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.operators.rules import MONTHLY_LIMIT

MONTH = ["collaborator_id", "month"]
PLACE = ["file_number", "entered_at", "log_id"]


def with_month(rows: DataFrame, tasks: DataFrame) -> DataFrame:
    """``rows`` with the month in which their task starts; rows of missing or undated tasks drop out."""
    months = tasks.where("start_date IS NOT NULL").select(F.col("id").alias("task_id"), F.trunc("start_date", "month").alias("month"))
    return rows.join(months, "task_id")


def new_loads(known: DataFrame, bookings: DataFrame) -> DataFrame:
    """The first of the ``bookings`` for each task that a collaborator doesn't have yet.

    ``known`` (collaborator_id, month, task_id) is what they have; both come from ``with_month``.
    """
    first = bookings.groupBy(*MONTH, "task_id").agg(F.min(F.struct(*PLACE)).alias("at"))
    return first.join(known, [*MONTH, "task_id"], "left_anti").select(*MONTH, "task_id", "at.*")


def filled_months(known: DataFrame, new: DataFrame, limit: int = MONTHLY_LIMIT) -> DataFrame:
    """The booking among the ``new`` loads that brings each month to ``limit`` tasks."""
    before = known.join(new.select(*MONTH).distinct(), MONTH, "left_semi").groupBy(*MONTH).agg(F.count_distinct("task_id").alias("had"))
    nth = F.row_number().over(Window.partitionBy(*MONTH).orderBy(*PLACE))
    firsts = new.withColumn("nth", nth).where(F.col("nth") <= limit)  # later ones can't be the one
    return firsts.join(before, MONTH, "left").where(F.col("nth") + F.coalesce("had", F.lit(0)) == limit).select(
        *MONTH, "log_id", "file_number", "entered_at")
