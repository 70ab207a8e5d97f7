"""Loading jobs: clean versions, loans, the nightly run and the log replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same
from tests.conftest import duck
from workledger.operators import quality
from workledger.plans import loading
from workledger.plans.publish import job_store
from workledger.plans.sql import statements
from workledger.schema import PROJECT_TABLES


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loans_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    for job in ("load_loans", "loan_book"):
        assert_same(getattr(loading, job)(spark, root), duck(root), statements()[job])


def test_load_tables_publishes_a_clean_version(spark, odd):
    report = {r.table_name: r for r in loading.load_tables(spark, odd).collect()}
    assert set(report) == set(PROJECT_TABLES)
    for r in report.values():
        assert r.rows_read == r.rows_kept + r.rows_quarantined
    assert report["collaborations"].rows_quarantined > 0
    store = job_store(spark, odd, "load_tables")
    kept = store.tables(PROJECT_TABLES)
    left = quality.validate(kept, PROJECT_TABLES)
    # Only references to parents that were themselves set aside may remain.
    assert left.where(~F.col("constraint_name").startswith("foreign_key:")).count() == 0
    quarantined = store.read("tasks_quarantine")
    assert quarantined.count() == report["tasks"].rows_quarantined


def test_replay_gives_one_outcome_per_request(spark, sf001):
    out = loading.apply_change_requests(spark, sf001)
    n = duck(sf001).sql("SELECT count(*) FROM change_requests").fetchall()[0][0]
    assert out.count() == n == out.select("request_id").distinct().count()
    unknown = out.where(F.col("reason") == "unknown action").count()
    expected = duck(sf001).sql(
        "SELECT count(*) FROM change_requests WHERE action NOT IN "
        "('set_contact','set_rate','retire_module','delete_module','delete_task')").fetchall()[0][0]
    assert unknown == expected
    assert {r.request_id: r.outcome for r in out.collect()} == brute.replay_requests(sf001)


def test_nightly_ingest_accounts_for_every_new_row(spark, sf001):
    rows = loading.nightly_ingest(spark, sf001).collect()
    by_step = {}
    for r in rows:
        by_step[r.step] = by_step.get(r.step, 0) + r.rows
    con = duck(sf001)
    new_tasks = con.sql("SELECT count(*) FROM tasks WHERE entered_at >= "
                        "TIMESTAMPTZ '2026-01-01 00:00:00+00'").fetchall()[0][0]
    new_collabs = con.sql("SELECT count(*) FROM collaborations WHERE entered_at >= "
                          "TIMESTAMPTZ '2026-01-01 00:00:00+00'").fetchall()[0][0]
    assert by_step["collaborations"] == new_collabs
    assert by_step["tasks"] == new_tasks


def test_nightly_ingest_keeps_rows_of_new_tasks_and_unique_ids(spark, sf001):
    loading.nightly_ingest(spark, sf001)
    store = job_store(spark, sf001, "nightly_ingest")
    aside = store.read("collaborations_quarantine").where(F.array_contains("violations", "foreign_key:task_id"))
    stored = spark.read.parquet(f"{sf001}/tasks.parquet").select(F.col("id").alias("task_id"))
    assert aside.join(stored, "task_id").count() == 0
    repeated = store.read("tasks").groupBy("id").count().where("count > 1").select("id")
    assert repeated.join(stored.groupBy(F.col("task_id").alias("id")).count().where("count = 1"), "id").count() == 0


def test_publish_version_lists_one_version(spark, sf001):
    rows = loading.publish_version(spark, sf001).collect()
    assert len({r.version for r in rows}) == 1
    assert sorted(r.table_name for r in rows) == ["modules", "tasks"]
