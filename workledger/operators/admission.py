"""In-order admission of new collaborations under quota and overlap rules.

New rows are judged one at a time in order of (entered_at, task_id,
collaborator_id) against existing rows and the new rows accepted before
them. Most of that is set-based: static tests are joins, tests against
existing rows are joins and prefix lookups, and a quota-only rule is a
position within (collaborator, month). What remains sequential is the
interplay of new rows with each other under the overlap rule (and the
quota and duplicate-key rules alongside it).

That part runs as a streamed fold, but never per collaborator: a
collaborator's rows are cut into independent islands first. Two rows can
only affect each other when they share a calendar month (quota) or their
date spans meet (overlap), so each row gets a footprint of calendar months
and islands are the runs of months joined by footprints. Islands are
found on a (collaborator, month) grid, which has at most one row per
calendar month per collaborator. Islands are then hash-partitioned,
sorted in judging order and streamed through ``mapInArrow``, keeping only
the running state of the current island.

Finding islands and testing existing rows by joins takes many shuffles. It is
only worth them for collaborators with very many rows: all others are streamed
whole, their existing rows first (``fold_whole``), after a single shuffle.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fold's Python code travels to the executors by value, so executors
# need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = "collaborator_id"
ORDER = ["entered_at", "task_id", "collaborator_id"]
# Columns that settle rows equal in ORDER (ascending, NULLs first).
TIE_BREAK = ["hours", "hourly_rate", "active"]
NO_RATE = "no base rate"


def day_number(c: str) -> F.Column:
    """Days since 1970-01-01."""
    return F.unix_date(F.col(c))


def month_number(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def islands(rows: DataFrame) -> DataFrame:
    """Add ``island``: id of the independent run of months each row belongs to.

    ``rows`` carries collaborator_id and lo_m, hi_m (month numbers, lo <= hi)
    for its footprint.
    """
    spans = rows.select(KEY, "lo_m", "hi_m").distinct()
    links = spans.select(KEY, F.explode(F.sequence("lo_m", "hi_m")).alias("m"),
                         F.col("hi_m").alias("__hi"))
    grid = links.groupBy(KEY, "m").agg(F.max(F.col("m") < F.col("__hi")).alias("linked"))
    w = Window.partitionBy(KEY).orderBy("m")
    prev_m = F.lag("m").over(w)
    prev_linked = F.lag("linked").over(w)
    starts = (prev_m.isNull() | (prev_m != F.col("m") - 1) | ~prev_linked).cast("int")
    grid = grid.withColumn("__start", starts)
    grid = grid.withColumn("island", F.sum("__start").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.join(grid.select(KEY, F.col("m").alias("lo_m"), "island"), [KEY, "lo_m"])


class _Judge:
    """Running state of one island: accepted keys, month counts, accepted intervals.

    Of the intervals only those matter that lie in no other one. Their starts
    and ends both ascend, so the last that starts in time tells of an overlap.
    """

    def __init__(self, limit: int, use_dup: bool, use_quota: bool, use_overlap: bool):
        self.limit, self.use_dup, self.use_quota, self.use_overlap = limit, use_dup, use_quota, use_overlap
        self.reset()

    def reset(self) -> None:
        self.existing: set = set()
        self.taken: set = set()
        self.taken_undated: set = set()
        self.counts: dict = {}
        self.starts: list = []
        self.ends: list = []

    def hold(self, task, s, e, month, existing=0) -> None:
        """Let a row count from now on."""
        if month is not None:
            self.counts[month] = self.counts.get(month, existing) + 1
        if s is None or e is None:
            return
        at = bisect_right(self.starts, s)
        if not at or self.ends[at - 1] < e:
            first = bisect_left(self.starts, s)
            inside = slice(first, bisect_right(self.ends, e, first))
            self.starts[inside], self.ends[inside] = [s], [e]

    def judge(self, task, s, e, month, existing, over) -> str | None:
        taken = self.taken_undated if month is None else self.taken
        if self.use_dup and (task in taken or task in self.existing):
            return "duplicate key"
        if self.use_quota and month is not None and self.counts.get(month, existing) >= self.limit:
            return "monthly quota"
        if self.use_overlap and s is not None and e is not None:
            started = bisect_right(self.starts, e)
            if over or (started and self.ends[started - 1] >= s):
                return "overlap"
        taken.add(task)
        self.hold(task, s, e, month, existing)
        return None


def _fold_batches(batches, judge: _Judge, out_cols: list[str]):
    """Judge rows of partitions sorted by (group, island, order), batch by batch.

    Rows that aren't new only count. A row that comes with a reason keeps it,
    unless it has no base rate and its key exists.
    """
    current = None
    for b in batches:
        new = b.column("__new")
        reasons = []
        columns = ("__group", "island", "task_id", "__s", "__e", "__month", "existing_count", "over_existing", "reason")
        for group, island, task, s, e, month, existing, over, reason, is_new in zip(
                *(b.column(c).to_pylist() for c in columns), new.to_pylist(), strict=True):
            if (group, island) != current:
                judge.reset()
                current = (group, island)
            if not is_new:
                judge.existing.add(task)
                judge.hold(task, s, e, month)
            elif reason is None:
                reasons.append(judge.judge(task, s, e, month, existing or 0, over))
            else:
                reasons.append("duplicate key" if reason == NO_RATE and task in judge.existing else reason)
        out = b.filter(new)
        yield pa.RecordBatch.from_arrays([*(out.column(c) for c in out_cols), pa.array(reasons, pa.string())], [*out_cols, "reason"])


def _streamed(rows: DataFrame, judge: _Judge, ties: list[str]) -> DataFrame:
    """Shuffle rows by (__group, island), sort them in judging order and judge them; replaces ``reason``."""
    inner = ("existing_count", "over_existing", "island", "reason")
    fields = [f for f in rows.schema.fields if not f.name.startswith("__") and f.name not in inner]
    rows = rows.withColumns({"__s": day_number("start_date"), "__e": day_number("end_date"), "__month": month_number("start_date")})
    # Rows equal in judging order are taken with NULLs first on the remaining
    # columns, so the verdicts do not depend on file or partition order.
    ordered = rows.repartition("__group", "island").sortWithinPartitions(
        "__group", "island", "__new", "entered_at", "task_id", *(c for c in ties if c in rows.columns))
    names = [f.name for f in fields]
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in fields), T.StructField("reason", T.StringType())])

    def run(batches):
        return _fold_batches(batches, judge, names)

    return ordered.mapInArrow(run, schema)


def fold(rows: DataFrame, limit: int, use_dup: bool, use_quota: bool, use_overlap: bool,
         tie_break: list[str] | None = None) -> DataFrame:
    """Judge rows in order within each (collaborator, island); adds ``reason``.

    ``rows`` needs task_id, collaborator_id, entered_at, start_date,
    end_date, existing_count (rows already in the task's month) and
    over_existing (overlaps an existing row); other columns pass through.
    A task keeps only the running state of the island it is in (accepted keys,
    month counts, accepted intervals), never a whole group in memory.
    """
    lo = F.least(F.col("start_date"), F.col("end_date"))
    hi = F.greatest(F.col("start_date"), F.col("end_date"))
    prepared = rows.withColumn("lo_m", F.year(lo) * 12 + F.month(lo) - 1).withColumn(
        "hi_m", F.year(hi) * 12 + F.month(hi) - 1)
    grouped = islands(prepared).drop("lo_m", "hi_m").withColumns(
        {"__group": F.col(KEY), "__new": F.lit(True), "reason": F.lit(None).cast("string")})
    return _streamed(grouped, _Judge(limit, use_dup, use_quota, use_overlap), tie_break or TIE_BREAK)


def fold_whole(rows: DataFrame, existing: DataFrame, limit: int, tie_break: list[str]) -> DataFrame:
    """Judge each collaborator's rows in order, after the existing ones; fills in ``reason``.

    ``rows`` needs task_id, collaborator_id, entered_at, start_date, end_date
    and the reason of those that fail whatever came before them, ``existing``
    the same without entered_at and reason. One task reads all rows of a
    collaborator, one batch at a time, and keeps the keys and what is accepted.
    """
    # Rows that need no other ones are spread, as very many can name one unknown collaborator.
    alone = F.col("reason").isNotNull() & (F.col("reason") != NO_RATE)
    group = F.when(alone, F.xxhash64("task_id", "entered_at")).otherwise(F.col(KEY))
    rows = rows.withColumns({"__group": group, "__new": F.lit(True)})
    existing = existing.where(F.col(KEY).isNotNull()).withColumns({"__group": F.col(KEY), "__new": F.lit(False)})
    both = rows.unionByName(existing, allowMissingColumns=True).withColumns(
        {"island": F.lit(0), "existing_count": F.lit(0), "over_existing": F.lit(False)})
    return _streamed(both, _Judge(limit, True, True, True), tie_break)
