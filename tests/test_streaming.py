"""Stream jobs: same result as the batch rules, whatever the micro-batch split."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import spark_rows
from tests.conftest import TABLES
from pyspark.sql import functions as F

from workledger.plans.publish import job_store
from workledger.streaming import jobs as streams


def split_copy(source: str, table: str, parts: int, reverse: bool = True, order: str | None = None) -> str:
    """A folder with ``table`` split into files (later entries first) and the rest linked."""
    folder = tempfile.mkdtemp(prefix="stream-split-")
    for name in TABLES:
        if name != table:
            os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    order = order or ("entered_at" if "entered_at" in data.column_names else "requested_at")
    data = data.sort_by([(order, "descending" if reverse else "ascending")])
    step = -(-data.num_rows // parts)
    for i in range(parts):
        chunk = data.slice(i * step, step)
        path = os.path.join(folder, f"{table}_{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _same_rows(df, expected):
    left, right = Counter(spark_rows(df)), Counter(brute.normalize(expected))
    assert left == right, f"{sum(left.values())} vs {sum(right.values())}"


def test_collaborations_stream_matches_rules_in_any_split(spark, odd):
    folder = split_copy(odd, "collaborations", 3)
    result = streams.stream_collaborations(spark, folder, files_per_batch=1)
    _same_rows(result, brute.ingest_collaborations(odd, all_new=True))
    again = streams.stream_collaborations(spark, folder, files_per_batch=1)
    _same_rows(again, brute.ingest_collaborations(odd, all_new=True))


def test_request_stream_gives_the_outcomes_of_a_replay(spark, sf001):
    folder = split_copy(sf001, "change_requests", 2)
    out = streams.stream_change_requests(spark, folder, files_per_batch=1)
    assert {r.request_id: r.outcome for r in out.collect()} == brute.replay_requests(sf001)


def test_task_stream_judges_every_task(spark, sf001):
    folder = split_copy(sf001, "tasks", 3)
    df = streams.stream_tasks(spark, folder, files_per_batch=1)
    kinds = Counter(r.kind for r in df.collect())
    n_tasks = pq.read_metadata(os.path.join(sf001, "tasks.parquet")).num_rows
    assert kinds["task"] == n_tasks
    assert kinds["integration"] == kinds["unit"] > 0
    published = job_store(spark, folder, "stream_tasks").read("tasks")
    top = pq.read_table(os.path.join(sf001, "tasks.parquet")).column("id").to_pylist()
    spawned = [r.id for r in published.where(F.col("start_date").isNull()
                                              & (F.col("id") > max(top))).collect()]
    assert len(spawned) == kinds["integration"] + kinds["unit"] == len(set(spawned))
