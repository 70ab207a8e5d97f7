"""One account for each client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.functions import fold_key
from workledger.operators.changes import Change
from workledger.session import materialize


def linked_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """id and first_id: the smallest id among the rows linked to each row.

    Rows are linked when they share a key, directly or through other rows. In
    each pass a row takes the smallest first_id among those that share a key
    with it, then the one of that row, so long chains shrink by half.
    """
    found = materialize(rows.select("id", *keys, F.col("id").alias("first_id")))
    while True:
        near = found
        for k in keys:
            near = near.join(found.groupBy(k).agg(F.min("first_id").alias(f"by_{k}")), k, "left")
        near = near.select("id", *keys, F.col("first_id").alias("before"), F.least("first_id", *[f"by_{k}" for k in keys]).alias("near"))
        near = materialize(near)
        further = near.select(F.col("id").alias("near"), F.col("near").alias("first_id"))
        found = materialize(near.join(further, "near"))
        if found.where("first_id <> before").isEmpty():
            return found.select("id", "first_id")
        found = found.select("id", *keys, "first_id")


def merge_client_accounts(t: dict[str, DataFrame]) -> Change:
    """Merge accounts that share a legal name or tax id; move their projects.

    The account with the smallest id survives. It keeps its name, tax id and
    type; contacts and city come from the smallest id that has them. The
    result adds merged_ids and project_count to the accounts.
    """
    accounts = t["client_accounts"]
    clients = linked_rows(accounts.select("id", fold_key("legal_name").alias("name_key"), fold_key("tax_id").alias("tax_key")),
                          ["name_key", "tax_key"])
    moved = t["projects"].join(clients.select(F.col("id").alias("client_id"), "first_id"), "client_id", "left")
    counts = moved.groupBy(F.col("first_id").alias("id")).agg(F.count(F.lit(1)).alias("project_count"))

    def first(c: str) -> F.Column:
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c)

    kept = [F.min_by(c, "id").alias(c) for c in ("legal_name", "tax_id")]
    merged = accounts.join(clients, "id").groupBy("first_id").agg(
        *kept, first("email"), first("phone"), first("mobile"), F.min_by("type_id", "id").alias("type_id"), first("city_id"),
        F.array_sort(F.collect_list("id")).alias("merged_ids")).withColumnRenamed("first_id", "id")
    result = merged.join(counts, "id", "left").withColumn("project_count", F.coalesce("project_count", F.lit(0)).cast("bigint"))
    projects = moved.withColumn("client_id", F.coalesce("first_id", "client_id")).select(*t["projects"].columns)
    return Change({"client_accounts": merged.select(*accounts.columns), "projects": projects}, {}, result)
