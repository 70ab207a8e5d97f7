"""Physical plans: filters reach the scan, no Cartesian products, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from workledger.plans import checks, reports, rules


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_collaborator_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan(reports.collaborations_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(collaborator_id), EqualTo(collaborator_id,7)]" in text


def test_date_range_is_pushed_to_the_scan(spark, sf001):
    text = plan(reports.projects_between(spark, sf001))
    assert "GreaterThanOrEqual(start_date,2021-01-01)" in text
    assert "LessThanOrEqual(end_date,2023-12-31)" in text


def test_rate_report_prunes_columns_and_aggregates_before_joining(spark, sf001):
    text = plan(reports.task_type_rates(spark, sf001))
    assert "ReadSchema: struct<task_id:bigint,hourly_rate:decimal(19,4)>" in text
    assert text.index("HashAggregate") < text.index("Join")


@pytest.mark.parametrize("job", [
    reports.overlap_audit, reports.collaborator_summary, reports.monthly_task_load,
    checks.validate_tables, rules.enforce_monthly_quota, rules.price_collaborations,
])
def test_no_cartesian_product_or_python_rows(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text
