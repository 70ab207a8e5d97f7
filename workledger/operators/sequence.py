"""Order-dependent numbering without single-partition windows.

A window ordered over a whole table, or over one hot key, runs in a single
task. These helpers split the ordered sequence into deterministic chunks
(for example the calendar day of a timestamp), number rows inside each
chunk with a window on (key, chunk), and add the number of rows in earlier
chunks, taken from a small table with one row per (key, chunk). Chunks
come from the data, not from the physical partitioning, so a recomputed
task after an executor loss gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_index(df: DataFrame, keys: list[str], order: list[Column | str], chunk: Column,
                  out: str = "pos") -> DataFrame:
    """Add ``out``: 0-based position of each row among rows with the same keys.

    ``order`` must be a total order within a key, and ``chunk`` a value that
    never decreases along it (for instance the day of the first order
    column). Rows with equal order get distinct, arbitrary positions.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    d = df.withColumn("__chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "__chunk").orderBy(*order_cols)
    d = d.withColumn("__local", F.row_number().over(in_chunk) - 1)
    sizes = d.groupBy(*keys, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    sizes = sizes.select(*[F.col(k).alias(f"__s_{k}") for k in keys], F.col("__chunk").alias("__s_chunk"),
                         "__offset")
    # NULL keys form a group of their own, so the join compares them null-safely.
    cond = F.col("__chunk").eqNullSafe(F.col("__s_chunk"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__s_{k}"))
    d = d.join(sizes, cond)
    return d.withColumn(out, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        "__chunk", "__local", "__offset", "__s_chunk", *[f"__s_{k}" for k in keys])


def assign_identity(df: DataFrame, order: list[Column | str], chunk: Column, start: Column | int,
                    out: str = "id") -> DataFrame:
    """Consecutive ids start, start+1, ... in ``order`` over the whole DataFrame.

    ``start`` may be a literal or a one-row aggregate expression evaluated by
    the caller (for example the highest id so far plus one).
    """
    d = df.withColumn("__all", F.lit(0))
    d = ordered_index(d, ["__all"], order, chunk, "__pos")
    start_col = F.lit(start) if isinstance(start, int) else start
    return d.withColumn(out, (start_col + F.col("__pos")).cast("bigint")).drop("__all", "__pos")
