"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import spark_rows
from workledger.plans import changes, reports, rules


@pytest.mark.parametrize("job", [reports.overlap_audit, rules.enforce_monthly_quota,
                                 rules.reject_overlaps, changes.record_rate_history])
def test_same_result_with_other_partitioning(spark, odd, job):
    before = Counter(spark_rows(job(spark, odd)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        after = Counter(spark_rows(job(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert before == after
