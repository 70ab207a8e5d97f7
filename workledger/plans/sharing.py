"""Publishing copies of tables for others."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from workledger.operators.sharing import without_identities
from workledger.plans.common import load
from workledger.plans.publish import job_store


def share_loans(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Publish loans and persons without personal data and return the loans.

    Pass the same secret ``key`` each time if borrowers are to be recognised
    from copy to copy. Without one, this copy gets a random key that nobody keeps.
    """
    shared = without_identities(load(spark, root, "loans", "persons"), key or secrets.token_bytes(32))
    names = {f"shared_{name}": df for name, df in shared.items()}
    version = job_store(spark, root, "share_loans").publish(names)
    return spark.read.parquet(version.tables["shared_loans"])
