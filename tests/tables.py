"""Small hand-built tables for unit cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from workledger.schema import SPECS

UTC = dt.timezone.utc


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def make(spark, name, rows):
    spec = SPECS[name]
    data = [tuple(r.get(f.name) for f in spec.schema.fields) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def tables(spark, **rows):
    return {name: make(spark, name, r) for name, r in rows.items()}
