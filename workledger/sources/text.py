r"""Rows from text files without a header or ids.

One line for each row, values divided by tabs in the order of the table's
columns. ``\N`` stands for NULL; ``\t``, ``\n``, ``\r`` and ``\\`` for a tab,
line feed, carriage return and backslash inside a value. So every value can be
written, and Spark can split large files at any line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators.sequence import assign_identity
from workledger.schema import TableSpec


def unescaped(value: Column) -> Column:
    """The value that a field of a line stands for."""
    plain = F.transform(F.split(value, r"\\\\", -1), lambda part: F.replace(F.replace(F.replace(
        part, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(value != "\\N", F.array_join(plain, "\\"))


def append_headerless(existing: DataFrame, path: str, spec: TableSpec, identity: str = "id") -> DataFrame:
    """``existing`` and the rows of a text file or folder, matched by position.

    New rows are numbered in the order of the text (files by name), from the
    largest existing id on. Missing values at the end of a line are NULL.
    """
    spark: SparkSession = existing.sparkSession
    columns = [f for f in spec.schema.fields if f.name != identity]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.struct("_metadata.file_path", "_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__line"))
    fields = F.split("value", "\t", -1)
    rows = lines.select("__split", "__line", *[
        unescaped(F.get(fields, i)).cast(f.dataType).alias(f.name) for i, f in enumerate(columns)])
    largest = existing.agg(F.max(identity)).first()[0] or 0
    new = assign_identity(rows, ["__line"], F.col("__split"), largest + 1, identity)
    return existing.unionByName(new.select(*existing.columns))
