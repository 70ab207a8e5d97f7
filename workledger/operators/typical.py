"""Typical hourly rates for any span of months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.schema import MONEY

Tables = dict[str, DataFrame]

# Size of a quantile sketch. It keeps ranks within 0.4 % of the true ones, also after merging.
SIZE = 800


def monthly_sketches(t: Tables) -> DataFrame:
    """Quantile sketches of the rates paid: type_id, month of the task's start (null: undated), rate_count, rates.

    Sketches merge, so these few rows answer any span of months without the collaborations.
    """
    types = F.broadcast(t["task_types"].select(F.col("id").alias("type_id")))
    tasks = t["tasks"].select(F.col("id").alias("task_id"), "type_id", F.trunc("start_date", "month").alias("month")).join(types, "type_id")
    paid = t["collaborations"].where("hourly_rate IS NOT NULL").select("task_id", (F.col("hourly_rate") * 10000).cast("long").alias("units"))
    return paid.join(tasks, "task_id").groupBy("type_id", "month").agg(
        F.count("*").alias("rate_count"), F.kll_sketch_agg_bigint("units", F.lit(SIZE)).alias("rates"))


def typical(sketches: DataFrame, *keys: str) -> DataFrame:
    """rate_count, median_rate and high_rate (90th percentile) for each group of monthly sketches."""
    merged = sketches.groupBy(*keys).agg(F.sum("rate_count").alias("rate_count"), F.kll_merge_agg_bigint("rates", F.lit(SIZE)).alias("rates"))

    def at(rank: float) -> Column:
        return (F.kll_sketch_get_quantile_bigint("rates", F.lit(rank)).cast("decimal(38,0)") / 10000).cast(MONEY)

    return merged.select(*keys, "rate_count", at(0.5).alias("median_rate"), at(0.9).alias("high_rate"))


def typical_rates(sketches: DataFrame) -> DataFrame:
    """Typical rates of each task type by month, by year and over all time; undated tasks count only in the last."""
    spans = [("month", F.col("month")), ("year", F.trunc("month", "year")), ("all", F.lit(None).cast("date"))]
    period = F.explode(F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in spans))).alias("span")
    each = sketches.select("*", period).select("*", "span.*").where("period = 'all' OR month IS NOT NULL")
    return typical(each, "type_id", "period", "period_start")
