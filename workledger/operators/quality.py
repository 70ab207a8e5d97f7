"""Declared constraints as data-quality checks.

Parquet tables enforce neither keys nor checks, so each declared
constraint becomes a query that returns the violating rows as
(table_name, constraint_name, row_key). Row-level checks (NOT NULL,
row rules, type bounds) of one table run in a single projection that
collects the names of the broken constraints into an array; key,
uniqueness and reference checks are one aggregation or anti-join each.
Unknown (NULL) rule values pass, as declared checks do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions import fold_key, parse_ymd, row_key
from workledger.schema import AS_OF, FIXED_SIZE, SMALLINT_MAX, SMALLINT_MIN, SPECS, TableSpec

Tables = dict[str, DataFrame]
VIOLATION = ["table_name", "constraint_name", "row_key"]

ROW_KINDS = ("not_null", "rules", "bounds")


def _key_col(spec: TableSpec, c: str) -> Column:
    return fold_key(c) if spec.is_string(c) else F.col(c)


def row_checks(spec: TableSpec, kinds=ROW_KINDS, as_of: dt.date = AS_OF,
               extra: list[tuple[str, Column]] | None = None) -> list[tuple[str, Column]]:
    """(constraint_name, violated) pairs for one table's row-level checks."""
    checks: list[tuple[str, Column]] = []
    if "not_null" in kinds:
        for c in spec.required:
            if c in spec.defaults:
                continue
            checks.append((f"not_null:{c}", F.col(c).isNull()))
    if "rules" in kinds:
        for rule in spec.rules:
            checks.append((rule.name, F.coalesce(~rule.predicate(as_of), F.lit(False))))
    if "bounds" in kinds:
        for c, n in spec.max_lengths.items():
            checks.append((f"bounds:{c}", F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False))))
        for c in spec.smallints:
            bad = (F.col(c) < SMALLINT_MIN) | (F.col(c) > SMALLINT_MAX)
            checks.append((f"bounds:{c}", F.coalesce(bad, F.lit(False))))
    checks.extend(extra or [])
    return checks


def broken(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the checks a row breaks (possibly empty)."""
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(v, F.lit(name)) for name, v in checks]),
                    lambda x: x.isNotNull())


def _explode(df: DataFrame, spec: TableSpec, array_col: str) -> DataFrame:
    return (df.select(F.lit(spec.name).alias("table_name"),
                      F.explode(array_col).alias("constraint_name"),
                      row_key(spec.key).alias("row_key"))
            .distinct())


def _row_check_report(t: Tables, names, kinds, as_of=AS_OF) -> DataFrame | None:
    out = None
    for name in names:
        spec = SPECS[name]
        checks = row_checks(spec, kinds, as_of)
        if name == "loans" and "date_format" in kinds:
            checks.append(("date_format:loan_date",
                           F.col("loan_date").isNotNull() & parse_ymd("loan_date").isNull()))
        if not checks:
            continue
        flagged = t[name].select(*spec.key, broken(checks).alias("__v")).where(F.size("__v") > 0)
        part = _explode(flagged, spec, "__v")
        out = part if out is None else out.unionByName(part)
    return out


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, constraint_name string, row_key string")


def _union(parts: list[DataFrame | None], spark) -> DataFrame:
    parts = [p for p in parts if p is not None]
    if not parts:
        return _empty(spark)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _present(t: Tables, names) -> list[str]:
    return [n for n in names if n in t]


def check_not_null(t: Tables, names) -> DataFrame:
    """Rows with NULL in a column declared NOT NULL and without a default."""
    names = _present(t, names)
    return _union([_row_check_report(t, names, ("not_null",))], _spark(t))


def check_row_rules(t: Tables, names, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows that break a declared row-level rule; NULL-valued rules pass."""
    names = _present(t, names)
    return _union([_row_check_report(t, names, ("rules",), as_of)], _spark(t))


def check_type_bounds(t: Tables, names) -> DataFrame:
    """Strings longer than declared (trailing blanks not counted), small ints out of range."""
    names = _present(t, names)
    return _union([_row_check_report(t, names, ("bounds",))], _spark(t))


def check_primary_key(t: Tables, names) -> DataFrame:
    """Repeated or NULL-containing keys, with the number of rows holding each.

    String keys compare folded; row_key is the smallest stored spelling.
    """
    parts = []
    for name in _present(t, names):
        spec = SPECS[name]
        df = t[name].select([_key_col(spec, c).alias(f"__k{i}") for i, c in enumerate(spec.key)]
                            + [row_key(spec.key).alias("row_key")])
        keys = [f"__k{i}" for i in range(len(spec.key))]
        has_null = F.col("row_key").isNull()
        grouped = (df.withColumn("__null", has_null)
                   .groupBy(*keys, "__null")
                   .agg(F.min("row_key").alias("row_key"), F.count(F.lit(1)).alias("copies"))
                   .where((F.col("copies") >= 2) | F.col("__null")))
        if len(keys) > 1:
            grouped = grouped.groupBy("__null", "row_key").agg(F.sum("copies").alias("copies"))
        parts.append(grouped.select(F.lit(name).alias("table_name"),
                                    F.lit("primary_key").alias("constraint_name"), "row_key",
                                    F.col("copies").cast("bigint").alias("copies")))
    if not parts:
        return _spark(t).createDataFrame(
            [], "table_name string, constraint_name string, row_key string, copies bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(t: Tables, names=("client_accounts",)) -> DataFrame:
    """Rows whose value of a unique column equals that of another row (folded)."""
    parts = []
    for name in _present(t, names):
        spec = SPECS[name]
        for c in spec.unique:
            df = t[name].select(row_key(spec.key).alias("row_key"), fold_key(c).alias("__v"))
            clashing = (df.where(F.col("__v").isNotNull()).groupBy("__v")
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("__v"))
            parts.append(df.join(clashing, "__v", "left_semi").select(
                F.lit(name).alias("table_name"), F.lit(f"unique:{c}").alias("constraint_name"),
                "row_key").distinct())
    return _union(parts, _spark(t))


def check_foreign_key(t: Tables, names) -> DataFrame:
    """Rows whose non-NULL reference names no row of the parent (as stored)."""
    parts = []
    for name in _present(t, names):
        spec = SPECS[name]
        for fk in spec.foreign_keys:
            if fk.parent not in t:
                continue
            parts.append(_fk_orphans(t, spec, fk).select(
                F.lit(name).alias("table_name"),
                F.lit(f"foreign_key:{fk.column}").alias("constraint_name"),
                row_key(spec.key).alias("row_key")).distinct())
    return _union(parts, _spark(t))


def _fk_orphans(t: Tables, spec: TableSpec, fk) -> DataFrame:
    parent_spec = SPECS[fk.parent]
    child = t[spec.name].where(F.col(fk.column).isNotNull()).withColumn(
        "__ref", _key_col(spec, fk.column))
    parent = _sized(t[fk.parent].select(_key_col(parent_spec, fk.parent_column).alias("__ref")),
                    fk.parent)
    return child.join(parent, "__ref", "left_anti").drop("__ref")


def _sized(df: DataFrame, name: str) -> DataFrame:
    """Broadcast a lookup table of fixed size; leave the rest to adaptive execution."""
    return F.broadcast(df) if name in FIXED_SIZE else df


def validate(t: Tables, names, as_of: dt.date = AS_OF, date_format: bool = False) -> DataFrame:
    """Every declared-constraint violation of the named tables, one row each."""
    names = _present(t, names)
    kinds = ROW_KINDS + (("date_format",) if date_format else ())
    pk = check_primary_key(t, names).drop("copies")
    parts = [_row_check_report(t, names, kinds, as_of), pk, check_unique(t, names),
             check_foreign_key(t, names)]
    return _union(parts, _spark(t)).distinct()


def annotate(t: Tables, name: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The table with ``violations``: names of every declared constraint each row breaks.

    Used to split a table into kept and quarantined rows. References are
    judged against the parent tables in ``t`` as given.
    """
    spec = SPECS[name]
    df = t[name]
    any_null = F.lit(False)
    for c in spec.key:
        any_null = any_null | F.col(c).isNull()
    # Repeated keys: counted with a partial aggregation (a key held by many
    # copies collapses map-side), then joined back to the repeated keys only.
    key_cols = [_key_col(spec, c).alias(f"__pk{i}") for i, c in enumerate(spec.key)]
    df = df.select("*", *key_cols)
    pk_names = [f"__pk{i}" for i in range(len(spec.key))]
    repeated = (df.groupBy(*pk_names).agg(F.count(F.lit(1)).alias("__copies"))
                .where(F.col("__copies") >= 2).select(*pk_names, F.lit(True).alias("__rep")))
    df = df.join(repeated, pk_names, "left")
    df = df.withColumn("__pk", any_null | F.coalesce(F.col("__rep"), F.lit(False)))
    extra = [("primary_key", F.col("__pk"))]
    for i, c in enumerate(spec.unique):
        clashing = (df.where(F.col(c).isNotNull()).groupBy(fold_key(c).alias("__u"))
                    .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2)
                    .select("__u", F.lit(True).alias(f"__u{i}")))
        df = df.withColumn("__u", fold_key(c)).join(clashing, "__u", "left").drop("__u")
        extra.append((f"unique:{c}", F.coalesce(F.col(f"__u{i}"), F.lit(False))))
    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent not in t:
            continue
        parent_spec = SPECS[fk.parent]
        parent = _sized(t[fk.parent].select(_key_col(parent_spec, fk.parent_column).alias("__ref"))
                        .distinct().withColumn(f"__f{i}", F.lit(True)), fk.parent)
        df = df.withColumn("__ref", _key_col(spec, fk.column)).join(parent, "__ref", "left").drop("__ref")
        extra.append((f"foreign_key:{fk.column}",
                       F.col(fk.column).isNotNull() & F.col(f"__f{i}").isNull()))
    checks = row_checks(spec, ROW_KINDS, as_of, extra)
    helper = [c for c in df.columns if c.startswith("__")]
    return df.withColumn("violations", broken(checks)).drop(*helper)


def split_rejects(df: DataFrame, reason: str = "reason", on_error: str = "quarantine"
                  ) -> tuple[DataFrame, DataFrame]:
    """Split rows on a reason column into (accepted, rejected).

    ``on_error="raise"`` fails the whole batch when any row is rejected;
    ``"quarantine"`` sets rejected rows aside with their reason.
    """
    if on_error not in ("raise", "quarantine"):
        raise ValueError(on_error)
    accepted = df.where(F.col(reason).isNull())
    rejected = df.where(F.col(reason).isNotNull())
    if on_error == "raise" and not rejected.isEmpty():
        sample = rejected.select(reason).limit(1).collect()[0][0]
        raise ValueError(f"batch rejected: {sample}")
    return accepted, rejected


def _spark(t: Tables):
    return next(iter(t.values())).sparkSession
