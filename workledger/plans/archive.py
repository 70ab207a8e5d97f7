"""Archiving the finished projects of a folder of tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from workledger.operators import archive
from workledger.plans.publish import Store
from workledger.session import ensure_defaults, shared_root

CLOSED_BEFORE = dt.date(2023, 1, 1)


def archive_projects(spark: SparkSession, root: str, day: dt.date = CLOSED_BEFORE) -> DataFrame:
    """Start a store from the tables of ``root`` and move the projects finished before ``day`` to its archive."""
    ensure_defaults(spark)
    store = Store(spark, f"{shared_root(spark)}/workledger/archive_projects-{uuid.uuid4().hex}", base=root)
    return archive.archive_projects(store, day)
