"""Corrections of stored collaborations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.operators.changes import Change
from workledger.schema import SMALLINT_MAX


def apply_collaboration_corrections(collaborations: DataFrame, log: DataFrame) -> Change:
    """Set hours and hourly rates to the latest valid correction in the log.

    Corrections are the log's 'correct' rows in order of entered_at and log_id.
    A NULL leaves a value as it is. One with hours outside 1 to 32767 or a
    negative rate is set aside as a whole, with the reason.
    """
    reason = (F.when((F.col("hours") <= 0) | (F.col("hours") > SMALLINT_MAX), "bad hours")
              .when(F.col("hourly_rate") < 0, "bad rate"))
    asked = log.where(F.col("action") == "correct").withColumn("reason", reason)
    place = F.struct("entered_at", "log_id")
    latest = asked.where(F.col("reason").isNull()).groupBy("task_id", "collaborator_id").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"new_{c}") for c in ("hours", "hourly_rate")])
    corrected = collaborations.join(latest, ["task_id", "collaborator_id"], "left").withColumns(
        {c: F.coalesce(f"new_{c}", c) for c in ("hours", "hourly_rate")}).select(*collaborations.columns)
    return Change({"collaborations": corrected}, {"corrections": asked.where(F.col("reason").isNotNull())}, corrected)
