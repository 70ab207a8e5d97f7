"""Report jobs with their standard arguments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workledger.operators import availability, billing, overlaps, reports, staffing, typical
from workledger.plans.common import load
from workledger.plans.publish import job_store
from workledger.schema import AS_OF
from workledger.sources import loans

# Collaborator listed by the standard collaborations_of run.
LISTED_COLLABORATOR = 7
# Standard range of projects_between, bounds deliberately given high first.
RANGE_FROM, RANGE_TO = dt.date(2023, 12, 31), dt.date(2021, 1, 1)
# Name under which the rate report is registered as a SQL view.
RATE_VIEW = "vw_task_type_rates"

RATE_TABLES = ("task_types", "tasks", "collaborations")


def task_type_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.task_type_rates(load(spark, root, *RATE_TABLES))


def task_type_rate_variance(spark: SparkSession, root: str) -> DataFrame:
    return reports.task_type_rate_variance(load(spark, root, *RATE_TABLES))


def task_type_rate_variance_literal(spark: SparkSession, root: str) -> DataFrame:
    return reports.task_type_rate_variance(load(spark, root, *RATE_TABLES), literal=True)


def collaborations_of(spark: SparkSession, root: str) -> DataFrame:
    return reports.collaborations_of(load(spark, root, "collaborations"), LISTED_COLLABORATOR)


def collaborator_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "collaborators", "collaborations", "tasks", "modules", "projects")
    return reports.collaborator_summary(t)


def projects_between(spark: SparkSession, root: str) -> DataFrame:
    return reports.projects_between(load(spark, root, "projects"), RANGE_FROM, RANGE_TO)


def monthly_task_load(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_task_load(load(spark, root, "collaborations", "tasks"))


def price_audit(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "collaborations", "tasks", "task_types", "collaborators")
    return reports.price_audit(t)


def overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    return overlaps.overlap_audit(load(spark, root, "collaborations", "tasks"))


def rate_view_sql(spark: SparkSession, root: str, label: str = "Alta") -> DataFrame:
    """The rate report as a named, replaceable SQL view queried with a bound parameter."""
    reports.task_type_rate_variance(load(spark, root, *RATE_TABLES)).createOrReplaceTempView(RATE_VIEW)
    return spark.sql(f"SELECT * FROM {RATE_VIEW} WHERE variation = :label", args={"label": label})


def project_costs(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "collaborations", "tasks", "modules", "projects")
    return reports.project_costs(t)


def monthly_billing(spark: SparkSession, root: str) -> DataFrame:
    return billing.monthly_billing(load(spark, root, "collaborations", "tasks", "modules", "projects", "client_accounts"))


def back_pay(spark: SparkSession, root: str) -> DataFrame:
    return billing.back_pay(load(spark, root, "collaborations", "tasks", "task_types", "collaborators", "change_requests"))


def free_periods(spark: SparkSession, root: str) -> DataFrame:
    return availability.free_periods(load(spark, root, "collaborators", "collaborations", "tasks"))


def borrower_exposure(spark: SparkSession, root: str) -> DataFrame:
    return loans.borrower_exposure(load(spark, root, "loans", "persons", "banks"))


def peak_staffing(spark: SparkSession, root: str) -> DataFrame:
    return staffing.peak_staffing(load(spark, root, "projects", "modules", "tasks", "collaborations"))


def typical_rates(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly summaries of paid rates and report on them by month, year and as a whole."""
    store = job_store(spark, root, "typical_rates")
    store.publish({"monthly_rates": typical.monthly_sketches(load(spark, root, *RATE_TABLES))})
    return typical.typical_rates(store.read("monthly_rates"))


def module_delivery(spark: SparkSession, root: str) -> DataFrame:
    return staffing.module_delivery(load(spark, root, "modules", "tasks", "collaborations"), AS_OF)
