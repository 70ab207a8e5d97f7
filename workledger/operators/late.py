"""Insert rules for bookings that arrive after later ones.

Bookings are judged in the order in which they were entered, not in which they
arrive, so a late one can turn the verdicts on those entered after it. Verdicts
depend on bookings of the same collaborator only, so everything that was entered
for them before their first new booking stands, and only the rest is judged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.operators import rules
from workledger.schema import COLLABORATIONS, MONEY

KEY = "collaborator_id"
BOOKING = ["log_id", "file_number", "task_id", KEY, "entered_at", "hours", "hourly_rate"]
VERDICT = ["accepted", "reason", "priced_rate"]  # the rate to pay if accepted


def judge_arrivals(t: rules.Tables, held: DataFrame | None, new: DataFrame, limit: int = rules.MONTHLY_LIMIT) -> DataFrame:
    """Verdicts on ``new`` bookings and the changed ones on those ``held`` (bookings with their last verdict)."""
    new = new.select(*BOOKING)
    if held is None:
        held = new.withColumns({"accepted": F.lit(None).cast("boolean"), "reason": F.lit(None).cast("string"),
                                 "priced_rate": F.lit(None).cast(MONEY)}).where("false")
    at = F.struct("entered_at", "task_id", "log_id")
    first = new.groupBy(KEY).agg(F.min(at).alias("first"))
    rows = held.select(*BOOKING, *VERDICT).withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True)), allowMissingColumns=True)
    rows = rules.materialize(rows.join(first, KEY).withColumn("again", at >= F.col("first")).drop("first"))

    def collaborations(some: DataFrame, *more: str) -> DataFrame:
        columns = [F.col(f.name) if f.name in some.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in COLLABORATIONS.schema.fields]
        return some.select(*columns, *more)

    standing = collaborations(rows.where(~F.col("again") & F.col("accepted")))
    judged = rules.ingest_collaborations(t, standing, collaborations(rows.where("again"), "log_id"), limit, tie_break=["log_id"]).result
    judged = judged.select("log_id", F.when(F.col("accepted"), F.col("hourly_rate")).alias("rate"), F.col("accepted").alias("now"), F.col("reason").alias("why"))
    both = rows.where("again").join(judged, "log_id")
    changed = F.col("is_new") | ~F.col("now").eqNullSafe(F.col("accepted")) | ~F.col("why").eqNullSafe(F.col("reason"))
    return both.where(changed).select(
        "log_id", "file_number", "task_id", KEY, "entered_at", "hours", "hourly_rate",
        F.col("now").alias("accepted"), F.col("why").alias("reason"), F.col("rate").alias("priced_rate"))


def last_verdicts(verdicts: DataFrame) -> DataFrame:
    """``BOOKING`` with its last verdict and its first one, from all verdicts and the ``step`` that gave each."""
    told = F.struct(*VERDICT)
    found = verdicts.groupBy(*BOOKING).agg(F.min_by(told, "step").alias("first"), F.max_by(told, "step").alias("last"))
    return found.select(*BOOKING, "last.*", F.col("first.accepted").alias("first_accepted"), F.col("first.reason").alias("first_reason"))


def rated(verdicts: DataFrame) -> DataFrame:
    """Bookings with the rate to pay instead of the one they came with, if accepted."""
    return verdicts.withColumn("hourly_rate", F.coalesce("priced_rate", "hourly_rate")).drop("priced_rate")
