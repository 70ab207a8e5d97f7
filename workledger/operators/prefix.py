"""Point-in-time prefix lookups on a calendar, per key.

``prefix_lookup`` answers, for each query (key, day), the sum or maximum of
the values of all points (key, day') with day' <= day. Spark has no as-of
join, and a window over each key's rows would put a hot key into one task.
So points and queries are first reduced to one row per key and day. The
window then runs over these days only, whose number the calendar bounds, and
each query takes its day's value in one equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_lookup(points: DataFrame, queries: DataFrame, key: str, day_col: str, op: str,
                  out: str) -> DataFrame:
    """Add ``out`` to ``queries``: op over points of the same key on or before ``day_col``.

    ``points`` has columns key, day, v. For op "sum" the empty prefix is 0;
    for "max" it is NULL. Queries whose day is NULL get NULL.
    """
    if op not in ("sum", "max"):
        raise ValueError(op)
    agg = F.sum if op == "sum" else F.max
    no_value = F.lit(None).cast(points.schema["v"].dataType)
    known = points.select(F.col(key).alias("__key"), F.col("day").alias("__day"), "v")
    asked = queries.select(F.col(key).alias("__key"), F.col(day_col).alias("__day"), no_value.alias("v"))
    days = known.unionByName(asked).where("__key IS NOT NULL AND __day IS NOT NULL").groupBy("__key", "__day").agg(agg("v").alias("v"))
    so_far = Window.partitionBy("__key").orderBy("__day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("__key", "__day", agg("v").over(so_far).alias(out))
    found = queries.join(days, (F.col(key) == F.col("__key")) & (F.col(day_col) == F.col("__day")), "left").drop("__key", "__day")
    if op == "sum":
        found = found.withColumn(out, F.when(F.col(day_col).isNotNull(), F.coalesce(out, F.lit(0))))
    return found
