"""The task type rate report kept up to date from changed rows.

The report needs three sums for each task type: rows, rates that aren't NULL,
and their total. A change to a collaboration or to a task's type moves parts of
these sums, so signed changes are enough to carry the report from one version
of the tables to the next. Besides them, a store keeps the sums of each
collaboration and the type of each task, which the next changes start from.
Everything is exact: the sums are integers and decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions import truncated_ratio
from workledger.plans.publish import Store
from workledger.schema import MONEY, SMALLINT_MAX

KEY = ["task_id", "collaborator_id"]
SUMS = ["n_rows", "n_rates", "total"]
TOTAL = "decimal(38,4)"


def summed(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(c).cast(TOTAL if c == "total" else "long").alias(c) for c in SUMS))


def start(store: Store, tasks: DataFrame, collaborations: DataFrame) -> None:
    """Store the sums of version 0, from all collaborations."""
    paid = collaborations.groupBy(*KEY).agg(
        F.count("*").alias("n_rows"), F.count("hourly_rate").alias("n_rates"),
        F.coalesce(F.sum("hourly_rate"), F.lit(0)).cast(TOTAL).alias("total"))
    types = tasks.select(F.col("id").alias("task_id"), "type_id", F.lit(0).alias("since"))
    totals = summed(summed(paid, "task_id").join(types, "task_id"), "type_id").withColumn("since", F.lit(0))
    store.publish({}, {"last": 0}, {"paid": paid, "types": types, "totals": totals})


def booked(paid: DataFrame, log: DataFrame) -> DataFrame:
    """What each version's bookings and corrections change in the sums of each collaboration.

    A correction gives all rows of its collaboration one rate. So the sums after
    it follow from the number of rows, and later bookings add to them.
    """
    fault = F.coalesce((F.col("hours") <= 0) | (F.col("hours") > SMALLINT_MAX), F.lit(False)) | F.coalesce(F.col("hourly_rate") < 0, F.lit(False))
    corrects = (F.col("action") == "correct") & F.col("hourly_rate").isNotNull() & ~fault
    log = log.withColumn("sets", corrects).where(F.col("sets") | (F.col("action") == "book"))
    before = summed(paid.join(log.select(*KEY).distinct(), KEY, "left_semi"), *KEY)
    rows = log.join(before, KEY, "left").fillna(0, SUMS)
    in_order = Window.partitionBy(*KEY).orderBy("file_number", "entered_at", "log_id")
    rows = rows.withColumn("rows_now", F.col("n_rows") + F.sum(F.when(F.col("sets"), 0).otherwise(1)).over(in_order))
    rows = rows.withColumn("rate_set", F.count_if("sets").over(in_order))
    since_set = Window.partitionBy(*KEY, "rate_set").orderBy("file_number", "entered_at", "log_id")

    def now(kept: str, when_set: Column, when_booked: Column) -> Column:
        return F.sum(F.when(F.col("sets"), when_set).otherwise(when_booked)).over(since_set) + F.when(F.col("rate_set") == 0, F.col(kept)).otherwise(0)

    rows = rows.withColumns({
        "rates_now": now("n_rates", F.col("rows_now"), F.col("hourly_rate").isNotNull().cast("long")),
        "total_now": now("total", (F.col("hourly_rate") * F.col("rows_now")).cast(TOTAL), F.coalesce("hourly_rate", F.lit(0)).cast(TOTAL))})
    steps = {c: F.col(f"{now}_now") - F.coalesce(F.lag(f"{now}_now").over(in_order), F.col(c))
             for c, now in zip(SUMS, ("rows", "rates", "total"), strict=True)}
    return summed(rows.select(*KEY, F.col("file_number").alias("since"), *(c.alias(n) for n, c in steps.items())), *KEY, "since")


def advance(store: Store, log: DataFrame, retyped: DataFrame) -> None:
    """Carry the stored sums on by one or more versions.

    ``log`` is booking log rows, whose file_number is their version; ``retyped``
    is tasks that get a new type (task_id, type_id, since), after the version's
    log rows. Only the stored sums of collaborations and tasks named there are used.
    """
    paid, types = store.read("paid"), store.read("types")
    changes = booked(paid, log)
    per_task = summed(changes, "task_id", "since")

    named = per_task.select("task_id").unionByName(retyped.select("task_id")).distinct()
    history = types.join(named, "task_id", "left_semi").unionByName(retyped.select("task_id", "type_id", "since"))
    spans = Window.partitionBy("task_id").orderBy("since")
    history = history.withColumns({"until": F.lead("since").over(spans), "old_type": F.lag("type_id").over(spans), "first": F.row_number().over(spans) == 1})

    h, c = history.alias("h"), per_task.alias("c")
    of_type = (F.col("h.task_id") == F.col("c.task_id")) & (F.col("h.first") | (F.col("c.since") > F.col("h.since"))) & (
        F.col("h.until").isNull() | (F.col("c.since") <= F.col("h.until")))
    moved = c.join(h, of_type).select("h.type_id", "c.since", *(f"c.{s}" for s in SUMS))

    known = summed(paid.join(retyped, "task_id", "left_semi"), "task_id").withColumn("since", F.lit(0))
    whole = known.unionByName(per_task.join(retyped.select("task_id"), "task_id", "left_semi")).alias("w")
    turns = history.join(retyped.select("task_id", "since"), ["task_id", "since"], "left_semi").alias("t")
    carried = turns.join(whole, (F.col("t.task_id") == F.col("w.task_id")) & (F.col("w.since") <= F.col("t.since"))).select(
        "t.type_id", "t.old_type", "t.since", *(f"w.{s}" for s in SUMS))
    gained = carried.select("type_id", "since", *SUMS)
    lost = carried.select(F.col("old_type").alias("type_id"), "since", *((-F.col(s)).alias(s) for s in SUMS))
    totals = summed(moved.unionByName(gained).unionByName(lost), "type_id", "since")
    store.publish({}, {}, {"paid": summed(changes, *KEY), "types": retyped.select("task_id", "type_id", "since"), "totals": totals})


def report(store: Store, task_types: DataFrame, last: int) -> DataFrame:
    """The rate report of each version from 0 to ``last``: version, name, base_rate, avg_rate."""
    types = F.broadcast(task_types.select(F.col("id").alias("type_id"), "name", "base_rate"))
    changes = summed(store.read("totals"), "type_id", "since").join(types, "type_id")
    each = changes.withColumn("version", F.explode(F.sequence("since", F.lit(last))))
    return summed(each, "version", "name", "base_rate").where("n_rows > 0").select(
        "version", "name", F.col("base_rate").cast(MONEY).alias("base_rate"), truncated_ratio(F.col("total"), F.col("n_rates")).alias("avg_rate"))
