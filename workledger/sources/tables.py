"""Reading tables with their declared schemas, and appending rows.

A folder of tables holds one Parquet file or folder per table, named
``<table>.parquet``. Published versions (see ``workledger.plans.publish``)
use the same layout, so every job reads a source folder and a published
version alike.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.schema import SPECS, TableSpec


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def typed_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema (never inferred).

    Columns missing from older files read as NULL; every column is cast to
    its declared type so that file-level type drift cannot leak through.
    """
    df = spark.read.schema(spec.schema).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Map each table name to its typed scan under ``root``."""
    return {n: typed_scan(spark, table_path(root, n), SPECS[n]) for n in names}


def read_evolved(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a folder whose older files predate columns added to the table.

    Parquet files that lack a declared column yield NULL for it; the
    declared schema decides the result's columns.
    """
    return typed_scan(spark, path, spec)


def apply_defaults(new: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill omitted columns: defaults for columns that have one, NULL otherwise.

    Only columns absent from ``new`` are filled; an explicit NULL in a
    supplied column stays NULL.
    """
    present = set(new.columns)
    cols = []
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in spec.defaults:
            cols.append(F.lit(spec.defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return new.select(cols)


def bulk_append(existing: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Append rows given with only some columns (by name)."""
    return existing.unionByName(apply_defaults(new, spec))


def rows_as_of(df: DataFrame, cutoff: dt.datetime, column: str = "entered_at") -> DataFrame:
    """Rows recorded before ``cutoff``: the table as it stood then."""
    return df.where(F.col(column) < F.lit(cutoff))


def rows_entered_from(df: DataFrame, cutoff: dt.datetime, column: str = "entered_at") -> DataFrame:
    """Rows recorded at or after ``cutoff``."""
    return df.where(F.col(column) >= F.lit(cutoff))
