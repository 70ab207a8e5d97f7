"""Data-quality check jobs over the project and loans tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workledger.operators import quality
from workledger.operators import find_keys as key_search
from workledger.plans.common import load
from workledger.schema import ALL_TABLES, CHECKED_TABLES, LOAN_TABLES, PROJECT_TABLES


def _all(spark, root):
    return load(spark, root, *CHECKED_TABLES)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_all(spark, root), CHECKED_TABLES)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_key(_all(spark, root), CHECKED_TABLES)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(load(spark, root, "client_accounts"), ("client_accounts",))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_key(_all(spark, root), CHECKED_TABLES)


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_row_rules(_all(spark, root), CHECKED_TABLES)


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_type_bounds(_all(spark, root), CHECKED_TABLES)


def validate_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate(load(spark, root, *PROJECT_TABLES), PROJECT_TABLES)


def validate_loans(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate(load(spark, root, *LOAN_TABLES), LOAN_TABLES, date_format=True)


def find_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys and references that the data of all tables suggest, for tables that come without constraints."""
    return key_search.find_keys(spark, load(spark, root, *ALL_TABLES))
