"""Column helpers: date parsing, exact money means, folded keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from workledger.functions import fold_key, parse_ymd, row_key, truncated_mean


def test_parse_year_month_day(spark):
    texts = ["2021/3/7", "2021-03-07", "2024/2/29", "2024/2/30", "2023/2/29", "2021/13/1",
             "21/3/7", " 2021/3/7", "2021/3-7", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_ymd("t").alias("d")).collect()]
    assert got == [dt.date(2021, 3, 7), dt.date(2021, 3, 7), dt.date(2024, 2, 29), None, None,
                   None, None, None, dt.date(2021, 3, 7), None]


def test_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, D("1")), (1, D("2")), (1, D("2")), (2, D("-1")), (2, D("-2")),
                                (2, D("-2")), (3, None)], "g int, v decimal(19,4)")
    got = {r.g: r.m for r in df.groupBy("g").agg(truncated_mean("v").alias("m")).collect()}
    assert got == {1: D("1.6666"), 2: D("-1.6666"), 3: None}


def test_folded_keys_and_row_keys(spark):
    df = spark.createDataFrame([("ABC  ", 1, 2), (" abc", 1, None)], "s string, a bigint, b bigint")
    rows = df.select(fold_key("s").alias("k"), row_key(["a", "b"]).alias("rk")).collect()
    assert [(r.k, r.rk) for r in rows] == [("abc", "1|2"), (" abc", None)]
    assert df.select(fold_key(F.lit("Ñandú ")).alias("k")).first().k == "ñandú"
