"""Shared fixtures: one local Spark session, the data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from workledger.session import local_session

TABLES = ("cities", "task_types", "banks", "client_accounts", "projects", "modules", "tasks",
          "collaborators", "collaborations", "change_requests", "persons", "loans", "booking_log")


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="workledger-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    s = local_session("workledger-tests", cores=8,
                      spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
                      spark__checkpoint__dir=os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
