r"""Loading text files that are delivered from time to time, perhaps twice or with unreadable lines.

The format is that of ``workledger.sources.text``, with all columns of the
table. Each delivery becomes one version of the store, which adds the new rows
and the lines set aside and leaves stored rows where they are. A load that
stops halfway adds nothing, and can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger.plans.publish import Store, Version
from workledger.schema import TableSpec
from workledger.sources.text import unescaped


def set_aside_name(spec: TableSpec) -> str:
    return f"{spec.name}_set_aside"


def read_value(line: Column, position: int, kind: T.DataType) -> Column:
    """A value of a line as its column's type; NULL also where it can't be read."""
    text = unescaped(F.get(F.split(line, "\t", -1), position))
    if isinstance(kind, T.TimestampType):  # a time alone would be taken as one of today
        text = F.when(text.rlike(r"^\s*\d{4,}-\d{1,2}-\d{1,2}"), text)
    return text.try_cast(kind)


def fault(line: Column, spec: TableSpec) -> Column:
    """Why a line can't be loaded: 'short line', 'long line' or the first column that it has no readable value for.

    A line without a key is unreadable, too: it couldn't be told apart when it comes again.
    """
    size = F.size(F.split(line, "\t", -1))
    found = F.when(size < len(spec.columns), "short line").when(size > len(spec.columns), "long line")
    for i, f in enumerate(spec.schema.fields):
        unreadable = read_value(line, i, f.dataType).isNull()
        if f.name not in spec.key:
            unreadable &= F.get(F.split(line, "\t", -1), i) != "\\N"
        found = found.when(unreadable, f.name)
    return found


def start(store: Store, stored: DataFrame, spec: TableSpec) -> Version:
    """Make ``stored`` the table that deliveries are added to."""
    return store.publish({spec.name: stored})


def add_delivery(store: Store, path: str, spec: TableSpec) -> Version:
    """Add the rows of a text file or folder that the stored table doesn't have yet.

    Rows are told apart by their key; of several lines with one key in a
    delivery, the least in column order is taken. Unreadable lines are set
    aside once each, as file, line and fault.
    """
    version, line = store.latest(), F.col("line")
    lines = store.spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"), fault(F.col("value"), spec).alias("fault"))
    values = F.struct(*[read_value(line, i, f.dataType).alias(f.name) for i, f in enumerate(spec.schema.fields)])
    rows = lines.where("fault is null").select(values.alias("row"))
    rows = rows.groupBy(*[F.col(f"row.{k}").alias(f"key_{k}") for k in spec.key]).agg(F.min("row").alias("row")).select("row.*")
    bad = lines.where("fault is not null").groupBy("line").agg(F.min("file").alias("file"), F.first("fault").alias("fault"))
    new = rows.join(store.read(spec.name, version).select(*spec.key), list(spec.key), "left_anti").select(*spec.columns)
    if set_aside_name(spec) in version.added:
        bad = bad.join(store.read(set_aside_name(spec), version).select("line"), "line", "left_anti")
    return store.publish({}, added={spec.name: new, set_aside_name(spec): bad.select("file", "line", "fault")})


def delivered(store: Store, spec: TableSpec, known: int) -> DataFrame:
    """All rows loaded and all lines set aside, with the fault and the first ``known`` values of the latter."""
    good = store.read(spec.name).select("*", F.lit(True).alias("loaded"), F.lit(None).cast("string").alias("fault"))
    bad = store.read(set_aside_name(spec)).select(
        *[(read_value(F.col("line"), i, f.dataType) if i < known else F.lit(None).cast(f.dataType)).alias(f.name)
          for i, f in enumerate(spec.schema.fields)],
        F.lit(False).alias("loaded"), "fault")
    return good.unionByName(bad)
