"""Data changes on immutable tables: each returns the next version.

Parquet tables accept no UPDATE, DELETE or MERGE, so an update is a
projection, a keyed update is a left join with a match marker, and a
delete is an anti-join. Nothing here collects rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Change:
    """Next version of each affected table plus the rejected inputs (with ``reason``)."""

    tables: dict[str, DataFrame]
    rejected: dict[str, DataFrame] = field(default_factory=dict)
    result: DataFrame | None = None


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column | object]) -> DataFrame:
    """Set columns (possibly to NULL) on rows where ``cond`` is true."""
    hit = F.coalesce(cond, F.lit(False))
    cols = {}
    for name, value in assignments.items():
        v = value if isinstance(value, Column) else F.lit(value)
        cols[name] = F.when(hit, v.cast(df.schema[name].dataType)).otherwise(F.col(name))
    return df.withColumns(cols)


def update_by_key(df: DataFrame, changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Replace ``columns`` of rows whose key appears in ``changes`` (keys unique there)."""
    renamed = changes.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns],
                             F.lit(True).alias("__hit"))
    joined = df.join(renamed, keys, "left")
    out = joined.withColumns({
        c: F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).cast(df.schema[c].dataType)
        for c in columns
    })
    return out.select(*df.columns)


def delete_restrict(df: DataFrame, ids: DataFrame, key: str, children: list[tuple[DataFrame, str]]
                    ) -> tuple[DataFrame, DataFrame]:
    """Remove rows whose key is in ``ids`` unless a child row refers to them.

    Returns (next table, blocked ids).
    """
    wanted = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    blocked = None
    for child, ref in children:
        refs = child.select(F.col(ref).alias(key)).where(F.col(key).isNotNull())
        b = wanted.join(refs, key, "left_semi")
        blocked = b if blocked is None else blocked.unionByName(b)
    removable = wanted if blocked is None else wanted.join(blocked, key, "left_anti")
    return df.join(removable, key, "left_anti"), (blocked if blocked is not None else wanted.limit(0))


def change_images(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Old and new image of every inserted, updated or deleted row.

    change is 'insert', 'delete' or 'update' (any non-key column differs,
    NULL equal to NULL); unchanged rows give nothing.
    """
    values = [c for c in before.columns if c not in keys]
    b = before.select(*keys, F.struct(*values).alias("before"), F.lit(True).alias("__b"))
    a = after.select(*keys, F.struct(*values).alias("after"), F.lit(True).alias("__a"))
    j = b.join(a, keys, "full_outer")
    change = (F.when(F.col("__b").isNull(), "insert").when(F.col("__a").isNull(), "delete")
              .when(~F.col("before").eqNullSafe(F.col("after")), "update"))
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *keys, "change", "before", "after")
