"""Shared pieces of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workledger.session import ensure_defaults
from workledger.sources import read_tables


def load(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Typed scans of the named tables under ``root``."""
    ensure_defaults(spark)
    return read_tables(spark, root, names)
