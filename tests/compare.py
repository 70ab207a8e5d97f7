"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same(spark_df, con, sql, columns=None):
    left = spark_rows(spark_df)
    right = duck_rows(con, sql)
    if columns is not None:
        assert spark_df.columns == columns
    lc, rc = Counter(left), Counter(right)
    missing = list((rc - lc).items())[:5]
    extra = list((lc - rc).items())[:5]
    assert lc == rc, f"rows differ: {len(left)} vs {len(right)}; missing {missing}; extra {extra}"
