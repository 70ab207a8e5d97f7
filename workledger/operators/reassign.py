"""Rejected bookings that another collaborator can take over.

A collaborator can take a booking when none of their rows overlaps its task and
the month in which it starts has room. Their rows leave *openings*: a booking
from s to e fits when some opening begins by s and ends no earlier than e. The
calendar bounds the openings of each person, however many rows they have.

Bookings are placed in rounds. People are dealt into groups of bounded size and
bookings into as many, and each group places all that its people can take. Then
bookings that fit no opening of anybody are given up, now or later, as openings only
shrink, and so are people whose openings fit no booking. The others are dealt anew.
Both become fewer fast, and the last group holds everybody who can still take
something. Groups depend on ids only, so the same tables always give the same result.

Tasks without an end, or with one before their start, come from faulty rows. They
never overlap each other and hardly anything else, so each of them looks at everybody
in a group, and groups grow while few bookings find someone.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.operators.prefix import prefix_lookup
from workledger.operators.rules import MONTHLY_LIMIT, Tables
from workledger.session import materialize

# Like the fold in ``admission``, ``fill`` travels to the executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST, LAST = dt.date(1900, 1, 1), dt.date(2999, 12, 31)
GROUP = 2000  # people whose openings are filled together
OFFER = ["task_id", "collaborator_id"]


def openings(spans: DataFrame) -> DataFrame:
    """``opens`` and ``closes`` (days) of each opening that the ``spans`` (person, s, e) of a person leave.

    After any end e comes an opening, up to the day before the first start among
    the rows that end later. That also holds for rows whose end precedes their start.
    """
    ends = spans.groupBy("person", "e").agg(F.min("s").alias("s"))
    later = Window.partitionBy("person").orderBy(F.desc("e"))
    closes = F.date_sub(F.min("s").over(later.rowsBetween(Window.unboundedPreceding, -1)), 1)
    after = ends.select("person", F.date_add("e", 1).alias("opens"), F.coalesce(closes, F.lit(LAST)).alias("closes"))
    before = ends.groupBy("person").agg(F.date_sub(F.min("s"), 1).alias("closes"))
    return after.unionByName(before.select("person", F.lit(FIRST).alias("opens"), "closes"))


def all_openings(people: DataFrame, spans: DataFrame) -> DataFrame:
    """Openings of all ``people``, also of those without any rows."""
    found = people.join(openings(spans), "person", "left").select(
        "person", F.coalesce("opens", F.lit(FIRST)).alias("opens"), F.coalesce("closes", F.lit(LAST)).alias("closes"))
    return found.where("opens <= closes")


def still_possible(offers: DataFrame, free: DataFrame, counts: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The ``offers`` that fit an opening in ``free`` in a month with room, and the people with such an opening."""
    months = offers.select("month").distinct()
    parts = free.join(F.broadcast(months), (F.trunc("opens", "month") <= F.col("month")) & (F.col("month") <= F.col("closes")))
    full = counts.groupBy("person", "month").agg(F.sum("n").alias("n")).where(F.col("n") >= limit)
    parts = materialize(parts.join(full, ["person", "month"], "left_anti").select("person", "month", F.greatest("opens", "month").alias("from"), "closes"))
    ends = parts.groupBy("month", F.col("from").alias("day")).agg(F.max("closes").alias("v"))
    fit = prefix_lookup(ends, offers, "month", "low", "max", "latest").where("latest >= high").drop("latest")
    # The same from the other side: the earliest end among the offers that start in an opening or after it.
    back = offers.groupBy("month", (-F.unix_date("low")).alias("day")).agg(F.max(-F.unix_date("high")).alias("v"))
    wanted = prefix_lookup(back, parts.withColumn("back", -F.unix_date("from")), "month", "back", "max", "earliest")
    return fit, wanted.where(-F.col("earliest") <= F.unix_date("closes")).select("person").distinct()


def fill(people: pd.DataFrame, offers: pd.DataFrame, limit: int) -> pd.DataFrame:
    """``offers`` that ``people`` take, with their ``person``, until nobody here can take another one.

    ``people`` has a row for each opening (person, opens, closes) and for each
    month with rows (person, month, n); days and months are numbers. Offers with
    the same days are placed at once, in the shortest openings that hold them, so
    the calendar bounds the number of steps.
    """
    gaps = people[people.opens.notna()].sort_values(["opens", "closes", "person"])
    who, at = np.unique(gaps.person.to_numpy(), return_inverse=True)
    opens, closes = gaps.opens.to_numpy("int64"), gaps.closes.to_numpy("int64")
    used = people[people.month.notna() & people.person.isin(who)].groupby(["month", "person"]).n.sum()
    taken = []
    for month, some in offers.sort_values(["low", "high", "task_id", "collaborator_id"]).groupby("month"):
        room = np.full(len(who), limit)
        if month in used.index:
            full = used.loc[month]
            room[np.searchsorted(who, full.index.to_numpy("int64"))] -= full.to_numpy("int64")
        near = (opens <= some.high.max()) & (closes >= some.low.min())
        others = at[~near], opens[~near], closes[~near]
        at, opens, closes = at[near], opens[near], closes[near]
        for (low, high), same in some.groupby(["low", "high"]):
            fits = np.flatnonzero((opens <= low) & (closes >= high) & (room[at] > 0))
            fits = fits[np.argsort(closes[fits] - opens[fits], kind="stable")]
            fits = fits[np.sort(np.unique(at[fits], return_index=True)[1])][:len(same)]
            if len(fits):
                taken.append(same.iloc[:len(fits)].assign(person=who[at[fits]]))
                room[at[fits]] -= 1
                # Rows whose end precedes their start leave openings that overlap, so all that meet these days are cut.
                busy = np.isin(at, at[fits]) & (opens <= high) & (closes >= low)
                after = busy & (closes > high)
                at, opens, closes = (np.append(at, at[after]), np.append(opens, np.full(after.sum(), high + 1)),
                                     np.append(np.where(busy, low - 1, closes), closes[after]))
        at, opens, closes = (np.append(a, b) for a, b in zip(others, (at, opens, closes), strict=True))
    columns = ["task_id", "collaborator_id", "person"]
    return pd.concat(taken)[columns] if taken else pd.DataFrame(columns=columns, dtype="int64")


def filled(offers: DataFrame, free: DataFrame, counts: DataFrame, groups: int, turn: int, limit: int) -> DataFrame:
    """Offers with the ``person`` that takes them, after ``fill`` in each of ``groups``."""
    def group(*by: str):
        return F.pmod(F.xxhash64(*by, F.lit(turn)), F.lit(groups)).alias("group")

    month = (F.year("month") * 12 + F.month("month")).alias("month")
    gaps = free.select(group("person"), "person", F.unix_date("opens").alias("opens"), F.unix_date("closes").alias("closes"))
    people = gaps.unionByName(counts.select(group("person"), "person", month, "n"), allowMissingColumns=True)
    asked = offers.select(group(*OFFER), *OFFER, month, F.unix_date("low").alias("low"), F.unix_date("high").alias("high"))
    found = people.groupBy("group").cogroup(asked.groupBy("group")).applyInPandas(
        lambda some, booked: fill(some, booked, limit), "task_id long, collaborator_id long, person long")
    return offers.join(found, OFFER)


def dealt(rows: DataFrame, groups: DataFrame, turn: int, *by: str) -> DataFrame:
    """``rows`` with ``place``: their month and one of its ``groups``, drawn for this turn by the columns ``by``."""
    group = F.pmod(F.xxhash64(*by, F.lit(turn)), "groups")
    return rows.join(F.broadcast(groups), "month").withColumn("place", F.struct("month", group.alias("group"))).drop("groups")


def group_counts(offers: DataFrame, free: DataFrame, size: int = 1) -> DataFrame:
    """``groups`` of each month: as many as it has offers or people, whichever is less, or fewer by the factor ``size``."""
    people = free.groupBy("month").agg(F.approx_count_distinct("person").alias("people"))
    return offers.groupBy("month").agg(F.count("*").alias("offers")).join(people, "month").select(
        "month", F.greatest(F.floor(F.least("offers", "people") / size), F.lit(1)).alias("groups"))


def reassign(t: Tables, held: DataFrame, rejected: DataFrame, limit: int = MONTHLY_LIMIT) -> DataFrame:
    """``rejected`` (task_id, collaborator_id) with new_collaborator_id, null where nobody can take the task over.

    ``held`` is all collaborations that stand.
    """
    tasks = t["tasks"].select(F.col("id").alias("task_id"), F.col("start_date").alias("s"), F.col("end_date").alias("e"))
    people = t["collaborators"].select(F.col("id").alias("person")).distinct()
    offers = materialize(rejected.select(*OFFER).distinct().join(tasks, "task_id").where("s IS NOT NULL").withColumns(
        {"month": F.trunc("s", "month"), "low": F.least("s", "e"), "high": F.greatest("s", "e")}))
    # Rows that end before all offers or start after them can't stand in their way.
    reach = offers.agg(F.min("month").alias("month"), F.min("low").alias("low"), F.max("high").alias("high")).first()
    rows = held.select("task_id", F.col("collaborator_id").alias("person")).join(tasks, "task_id").where("s IS NOT NULL")
    near = rows.where((F.col("e") >= F.lit(reach["low"])) & (F.col("s") <= F.lit(reach["high"])))
    spans = materialize(near.groupBy("person", "e").agg(F.min("s").alias("s")).select("person", "s", "e"))
    counts = materialize(rows.where(F.col("s") >= F.lit(reach["month"])).groupBy("person", F.trunc("s", "month").alias("month")).agg(F.count("*").alias("n")))
    proper = F.coalesce(F.col("e") >= F.col("s"), F.lit(False))

    placed, left, turn = materialize(offers.limit(0).withColumn("person", F.lit(None).cast("long"))), materialize(offers.where(proper)), 0

    def current() -> tuple[DataFrame, DataFrame]:
        """Spans and monthly counts with all that was taken over so far."""
        return (spans.unionByName(placed.where("e IS NOT NULL").select("person", "s", "e")),
                counts.unionByName(placed.select("person", "month", F.lit(1).cast("long").alias("n"))))

    def with_placed(taken: DataFrame) -> DataFrame:
        return materialize(placed.unionByName(taken.select(*placed.columns)).repartition("person"))

    groups = 0
    while groups != 1:
        turn += 1
        busy, months = current()
        free = materialize(all_openings(people, busy))
        left, able = still_possible(left, free, months, limit)
        left, able = materialize(left), materialize(able)
        groups = max(1, -(-able.count() // GROUP))
        placed = with_placed(filled(left, free.join(able, "person", "left_semi"), months.join(able, "person", "left_semi"), groups, turn, limit))
        left = left.join(placed, OFFER, "left_anti")

    # A task without a proper interval doesn't overlap itself, so its holders are ruled out by name.
    left, size = materialize(offers.where(~proper)), 1
    own = materialize(held.select("task_id", F.col("collaborator_id").alias("person")).join(left.select("task_id").distinct(), "task_id", "left_semi"))
    while waiting := left.count():
        turn += 1
        busy, months = current()
        full = months.groupBy("person", "month").agg(F.sum("n").alias("n")).where(F.col("n") >= limit)
        free = materialize(people.crossJoin(F.broadcast(left.select("month").distinct())).join(full, ["person", "month"], "left_anti"))
        groups = materialize(group_counts(left, free, size))
        able = dealt(left, groups, turn, *OFFER).join(dealt(free, groups, turn, "person").drop("month"), "place")
        able = able.join(own.unionByName(placed.select("task_id", "person")), ["task_id", "person"], "left_anti").alias("o")
        around = (F.col("o.person") == F.col("b.person")) & (F.col("b.s") <= F.col("o.e")) & (F.col("o.s") <= F.col("b.e"))
        asked = able.join(busy.alias("b"), around, "left_anti").groupBy(*left.columns).agg(F.min_by("person", F.xxhash64("person", *OFFER)).alias("person"))
        one = Window.partitionBy("person", "month").orderBy(*OFFER)
        asked = materialize(asked.withColumn("n", F.row_number().over(one)))
        placed = with_placed(asked.where("n = 1"))
        # Who finds nobody in a month's only group, which holds everybody with room, can't be placed.
        alone = groups.where("groups = 1").select("month")
        hopeless = left.join(asked, OFFER, "left_anti").join(alone, "month", "left_semi").unionByName(left.join(groups, "month", "left_anti"))
        left = materialize(left.join(placed.select(*OFFER).unionByName(hopeless.select(*OFFER)), OFFER, "left_anti"))
        size *= 4 if left.count() > waiting / 2 else 1
    return rejected.select(*OFFER).distinct().join(placed.select(*OFFER, F.col("person").alias("new_collaborator_id")), OFFER, "left")
