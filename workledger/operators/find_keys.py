"""Finding undeclared keys and references in tables that hold some faulty rows.

Keys are searched by size. A set of columns is counted only if no smaller key
lies within it and neither the distinct counts of its parts nor a sketch of its
own rules it out; the sets left are counted exactly. References are found in
one pass: each different value meets the columns that hold it, so the work grows
with the values of the columns and not with the pairs of columns.

Repeated rows count once, and NULL is a value like any other in a key but refers
to nothing. In a table without rows every column is a key without exceptions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger.functions import fold_key
from workledger.session import materialize

SCHEMA = "kind string, table_name string, column_names string, parent_table string, parent_column string, exceptions long"
MOST_COLUMNS = 3
TOLERATED = 10  # one row in ten may break a key or a reference
SKETCH_BITS, SKETCH_MARGIN = 12, 1.1  # standard error 1.6 %, so the margin is six of them

Columns = tuple[str, ...]


def comparable(df: DataFrame) -> DataFrame:
    """Different rows, with strings in the form in which they are compared."""
    return df.distinct().select([
        (fold_key(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name) for f in df.schema.fields])


def sketched(columns: Columns) -> Column:
    """Estimated number of distinct values of a set of columns."""
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]  # a hash passes over NULLs
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*values), SKETCH_BITS))


def counts(tables: dict[str, DataFrame], sets: list[tuple[str, Columns]], count: Callable[[Columns], Column]) -> DataFrame:
    """``count`` of each set of columns in the order of ``sets``, as one row and one aggregation for each table."""
    parts = []
    for name, df in tables.items():
        if mine := [count(columns) for table, columns in sets if table == name]:
            parts.append(df.agg(F.array(*mine).alias("counts")).select(F.lit(name).alias("table_name"), "counts"))
    return union(parts)


def collected(tables: dict[str, DataFrame], sets: list[tuple[str, Columns]], count: Callable[[Columns], Column]) -> dict[tuple[str, Columns], int]:
    found = {r.table_name: iter(r.counts) for r in counts(tables, sets, count).collect()} if sets else {}
    return {(table, columns): next(found[table]) for table, columns in sets}


def estimates(tables: dict[str, DataFrame], sets: list[tuple[str, Columns]]) -> dict[tuple[str, Columns], float]:
    """Most distinct values that each set of columns can be expected to have."""
    return {some: n * SKETCH_MARGIN for some, n in collected(tables, sets, sketched).items()}


def distinct_counts(tables: dict[str, DataFrame], sets: list[tuple[str, Columns]]) -> dict[tuple[str, Columns], int]:
    """Exact number of distinct values of each set of columns."""
    return collected(tables, sets, lambda columns: F.count_distinct(F.struct(*columns)))


def union(parts: list[DataFrame]) -> DataFrame:
    """All rows of the parts, joined two by two to keep the plan flat."""
    while len(parts) > 1:
        parts = [a.union(b) for a, b in zip(parts[::2], parts[1::2], strict=False)] + parts[len(parts) - len(parts) % 2:]
    return parts[0]


def keys_of(tables: dict[str, DataFrame]) -> dict[tuple[str, Columns], int]:
    """Smallest sets of columns that tell nearly all rows apart, and how many rows they don't."""
    rows = {r.table_name: r.n for r in union([df.agg(F.count("*").alias("n")).select(F.lit(t).alias("table_name"), "n")
                                              for t, df in tables.items()]).collect()}
    keys: dict[tuple[str, Columns], int] = {}
    most: dict[tuple[str, Columns], float] = {}  # upper bounds of distinct counts

    def enough(table: str, count: float) -> bool:
        return TOLERATED * (rows[table] - count) <= rows[table]

    def possible(table: str, columns: Columns) -> bool:
        if any(t == table and set(k) <= set(columns) for t, k in keys):
            return False
        parts = [most[table, (c,)] * most[table, tuple(x for x in columns if x != c)] for c in columns if len(columns) > 1]
        most[table, columns] = min(parts, default=rows[table])
        return enough(table, most[table, columns])

    for size in range(1, MOST_COLUMNS + 1):
        sets = [(t, c) for t, df in tables.items() for c in combinations(sorted(df.columns), size) if possible(t, c)]
        most.update(estimates(tables, sets))
        likely = [(t, c) for t, c in sets if enough(t, most[t, c])]
        keys.update({(t, c): rows[t] - n for (t, c), n in distinct_counts(tables, likely).items() if enough(t, n)})
    return keys


def references_to(tables: dict[str, DataFrame], keys: list[tuple[str, str]]) -> list[tuple[str, str, str, str, int]]:
    """Columns whose values nearly all occur in a key of another table, and how many rows hold another value."""
    kinds = {(t, f.name): f.dataType.simpleString() for t, df in tables.items() for f in df.schema.fields}
    wanted = {kinds[k] for k in keys}
    columns = [c for c, kind in kinds.items() if kind in wanted]
    if not columns:
        return []
    parts = []
    for t, df in tables.items():
        held = [F.struct(F.lit(columns.index((t, c))).alias("column"), F.lit(kinds[t, c]).alias("kind"), F.col(c).cast("string").alias("value"))
                for c in df.columns if (t, c) in columns]
        if held:
            parts.append(df.select(F.inline(F.array(*held))))
    values = union(parts).where("value is not null").groupBy("column", "kind", "value").agg(F.count("*").alias("n"))
    # At most one entry for each column of the tables, however often the value occurs.
    holders = values.groupBy("kind", "value").agg(F.collect_list(F.struct("column", "n")).alias("holders"))
    parents = F.array_intersect("holders.column", F.array(*[F.lit(columns.index(k)) for k in keys]))
    met = holders.select(F.explode("holders").alias("child"), F.concat(parents, F.array(F.lit(-1))).alias("parents"))  # -1: any value
    met = met.select("child.column", "child.n", F.explode("parents").alias("parent")).groupBy("column", "parent").agg(F.sum("n").alias("n")).collect()
    matched = {(r.column, r.parent): r.n for r in met}
    found = []
    for (child, parent), n in matched.items():
        missing = matched[child, -1] - n
        if parent >= 0 and columns[child][0] != columns[parent][0] and TOLERATED * missing <= n + missing:
            found.append((*columns[child], *columns[parent], missing))
    return found


def find_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each key and each reference found, with the number of rows that break it.

    Only counts for columns and sets of columns reach the driver.
    """
    tables = {t: materialize(comparable(df)) for t, df in tables.items()}
    keys = keys_of(tables)
    references = references_to(tables, [(t, c[0]) for t, c in keys if len(c) == 1])
    found = [("key", t, ",".join(c), None, None, n) for (t, c), n in keys.items()]
    return spark.createDataFrame(found + [("reference", *r) for r in references], SCHEMA)
