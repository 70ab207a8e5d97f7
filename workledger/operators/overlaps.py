"""Schedule overlaps between a collaborator's tasks.

Each collaboration has the closed interval [start_date, end_date] of its
task; a missing task or a NULL date gives no interval. Rows a and b
overlap when a.start <= b.end and b.start <= a.end.

Nothing here joins a collaborator's rows with each other: counts and
existence tests are running figures for each of a collaborator's days (see
``workledger.operators.prefix``). Only intervals whose end precedes their
start (dirty rows, rare) are paired, and only as pre-aggregated
(start, end) classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.operators.prefix import prefix_lookup
from workledger.session import materialize

Tables = dict[str, DataFrame]
KEY = "collaborator_id"


def task_intervals(t: Tables) -> DataFrame:
    """(id, s, e) for tasks with both dates."""
    return (t["tasks"].where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
            .select(F.col("id").alias("task_id"), F.col("start_date").alias("s"),
                    F.col("end_date").alias("e")))


def overlap_counts(intervals: DataFrame) -> DataFrame:
    """Number of other intervals of the same key that overlap each interval.

    ``intervals`` holds distinct (collaborator_id, task_id, s, e). Proper
    intervals (s <= e) among themselves: count = #{b.s <= a.e} -
    #{b.e < a.s} - 1, from running counts over the key's days. Pairs that involve an
    inverted interval are counted by joining inverted (s, e) classes with
    proper (s, e) classes of the same key and month.
    """
    proper = intervals.where(F.col("s") <= F.col("e"))
    inverted = intervals.where(F.col("s") > F.col("e"))

    # One row per key and day, however many intervals start or end on it.
    bounds = F.array(F.struct(F.col("s").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                     F.struct(F.col("e").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    days = proper.select(KEY, F.inline(bounds)).groupBy(KEY, "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    by_day = Window.partitionBy(KEY).orderBy("day")
    days = days.select(KEY, "day", F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("n_started"),
                       F.coalesce(F.sum("ends").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_ended"))
    q = proper.join(days.select(KEY, F.col("day").alias("e"), "n_started"), [KEY, "e"])
    q = q.join(days.select(KEY, F.col("day").alias("s"), "n_ended"), [KEY, "s"])
    pp = q.select(KEY, "task_id", "s", "e",
                  (F.col("n_started") - F.col("n_ended") - 1).alias("n"))

    inv_cls = inverted.groupBy(KEY, "s", "e").agg(F.count(F.lit(1)).alias("n_inv"))
    pro_cls = proper.groupBy(KEY, F.col("s").alias("ps"), F.col("e").alias("pe")).agg(
        F.count(F.lit(1)).alias("n_pro"))
    # A proper interval overlaps an inverted one when it holds both of its days. So they meet once, in the month of the
    # inverted one's end; months are listed only as far as the key has such ends.
    span = inverted.groupBy(KEY).agg(F.min("e").alias("lo"), F.max("e").alias("hi"))
    first, last = F.greatest("ps", "lo"), F.least("pe", "hi")
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    pro_cls = pro_cls.join(span, KEY).where(first <= last).select(KEY, "ps", "pe", "n_pro", F.explode(months).alias("month"))
    pairs = inv_cls.withColumn("month", F.trunc("e", "month")).join(pro_cls, [KEY, "month"]).where(
        (F.col("ps") <= F.col("e")) & (F.col("pe") >= F.col("s")))
    for_inverted = pairs.groupBy(KEY, "s", "e").agg(F.sum("n_pro").alias("n"))
    for_proper = pairs.groupBy(KEY, F.col("ps").alias("s"), F.col("pe").alias("e")).agg(
        F.sum("n_inv").alias("n"))

    inv_counts = inverted.join(for_inverted, [KEY, "s", "e"]).select(KEY, "task_id", "s", "e", "n")
    extra = proper.join(for_proper, [KEY, "s", "e"]).select(KEY, "task_id", "s", "e", "n")
    return (pp.unionByName(inv_counts).unionByName(extra)
            .groupBy(KEY, "task_id").agg(F.sum("n").alias("overlap_count")))


def overlap_audit(t: Tables) -> DataFrame:
    """Stored collaborations overlapping another task of the same collaborator.

    One row per distinct (task_id, collaborator_id) with the number of
    distinct other tasks it overlaps; inactive rows count.
    """
    pairs = t["collaborations"].select("task_id", KEY).distinct()
    intervals = materialize(pairs.join(task_intervals(t), "task_id"))
    counts = overlap_counts(intervals)
    return counts.where(F.col("overlap_count") > 0).select(
        "task_id", KEY, F.col("overlap_count").cast("bigint").alias("overlap_count"))


def overlaps_existing(candidates: DataFrame, existing: DataFrame, out: str = "overlaps_existing"
                      ) -> DataFrame:
    """Flag candidates whose interval overlaps any existing interval of the same key.

    ``candidates`` and ``existing`` carry collaborator_id, s, e. Uses
    M(x) = max{b.e : b.s <= x}: a overlaps some b exactly when
    M(a.e) >= a.s. Rows without an interval get false.
    """
    points = (existing.where(F.col("s").isNotNull() & F.col("e").isNotNull())
              .select(KEY, F.col("s").alias("day"), F.col("e").alias("v")))
    looked = prefix_lookup(points, candidates.withColumn("__q", F.col("e")), KEY, "__q", "max", "__m")
    flag = F.coalesce((F.col("__m") >= F.col("s")) & F.col("s").isNotNull(), F.lit(False))
    return looked.withColumn(out, flag).drop("__q", "__m")
