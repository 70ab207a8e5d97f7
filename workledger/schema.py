"""Declared table specifications.

Each table has an explicit schema (never inferred), a key, the columns
declared NOT NULL, column defaults, declared string lengths, small-integer
columns, unique columns, foreign keys and row-level checks. The quality
checks, loaders and rules all work from these specs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
SMALLINT_MIN = -32768
SMALLINT_MAX = 32767

# Cut-over instant that splits stored rows into "existing" and "newly
# entered" ones in the standard jobs, and the reference date of the rules.
NEW_ROWS_FROM = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2026, 1, 1)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class RowRule:
    name: str
    # Builds the predicate that must hold; NULL (unknown) passes.
    predicate: Callable[[dt.date], Column]


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)
    smallints: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: tuple[RowRule, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def dtype(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    def is_string(self, column: str) -> bool:
        return isinstance(self.dtype(column), T.StringType)


def _kind_allowed(_: dt.date) -> Column:
    return F.upper(F.rtrim(F.col("kind"))).isin("I", "E")


SPECS: dict[str, TableSpec] = {}


def _register(spec: TableSpec) -> TableSpec:
    SPECS[spec.name] = spec
    return spec


CITIES = _register(TableSpec(
    name="cities",
    schema=T.StructType([_f("id", T.LongType()), _f("name", T.StringType()),
                         _f("country_id", T.LongType())]),
    key=("id",),
    required=("id", "name", "country_id"),
    max_lengths={"name": 100},
))

TASK_TYPES = _register(TableSpec(
    name="task_types",
    schema=T.StructType([_f("id", T.LongType()), _f("name", T.StringType()),
                         _f("base_rate", MONEY)]),
    key=("id",),
    required=("id", "name"),
    max_lengths={"name": 50},
))

CLIENT_ACCOUNTS = _register(TableSpec(
    name="client_accounts",
    schema=T.StructType([
        _f("id", T.LongType()), _f("legal_name", T.StringType()), _f("tax_id", T.StringType()),
        _f("email", T.StringType()), _f("phone", T.StringType()), _f("mobile", T.StringType()),
        _f("type_id", T.LongType()), _f("city_id", T.LongType()),
    ]),
    key=("id",),
    required=("id", "legal_name", "tax_id", "type_id"),
    max_lengths={"legal_name": 50, "tax_id": 13, "email": 100, "phone": 20, "mobile": 20},
    unique=("legal_name", "tax_id"),
    foreign_keys=(ForeignKey("city_id", "cities", "id"),),
))

PROJECTS = _register(TableSpec(
    name="projects",
    schema=T.StructType([
        _f("id", T.StringType()), _f("client_id", T.LongType()), _f("name", T.StringType()),
        _f("description", T.StringType()), _f("estimated_cost", MONEY),
        _f("start_date", T.DateType()), _f("end_date", T.DateType()), _f("active", T.BooleanType()),
    ]),
    key=("id",),
    required=("id", "client_id", "name", "estimated_cost", "start_date"),
    defaults={"active": True},
    max_lengths={"id": 5, "name": 100, "description": 512},
    foreign_keys=(ForeignKey("client_id", "client_accounts", "id"),),
    rules=(RowRule("cost_positive", lambda _: F.col("estimated_cost") > 0),),
))

MODULES = _register(TableSpec(
    name="modules",
    schema=T.StructType([
        _f("id", T.LongType()), _f("name", T.StringType()), _f("description", T.StringType()),
        _f("estimated_cost", MONEY), _f("estimated_hours", T.IntegerType()),
        _f("start_date", T.DateType()), _f("estimated_end_date", T.DateType()),
        _f("end_date", T.DateType()), _f("project_id", T.StringType()),
        _f("active", T.BooleanType()),
    ]),
    key=("id",),
    required=("id", "name", "estimated_cost", "estimated_hours", "project_id"),
    defaults={"active": True},
    max_lengths={"name": 50, "description": 512, "project_id": 5},
    smallints=("estimated_hours",),
    foreign_keys=(ForeignKey("project_id", "projects", "id"),),
    rules=(
        RowRule("cost_positive", lambda _: F.col("estimated_cost") > 0),
        RowRule("hours_positive", lambda _: F.col("estimated_hours") > 0),
        RowRule("end_after_start", lambda _: F.col("end_date") >= F.col("start_date")),
        RowRule("estimate_after_start",
                lambda _: F.col("estimated_end_date") >= F.col("start_date")),
    ),
))

TASKS = _register(TableSpec(
    name="tasks",
    schema=T.StructType([
        _f("id", T.LongType()), _f("module_id", T.LongType()), _f("type_id", T.LongType()),
        _f("start_date", T.DateType()), _f("end_date", T.DateType()),
        _f("active", T.BooleanType()), _f("entered_at", T.TimestampType()),
    ]),
    key=("id",),
    required=("id", "module_id", "type_id"),
    defaults={"active": True},
    foreign_keys=(ForeignKey("module_id", "modules", "id"),
                  ForeignKey("type_id", "task_types", "id")),
    rules=(RowRule("start_before_end", lambda _: F.col("start_date") <= F.col("end_date")),),
))

COLLABORATORS = _register(TableSpec(
    name="collaborators",
    schema=T.StructType([
        _f("id", T.LongType()), _f("first_name", T.StringType()), _f("last_name", T.StringType()),
        _f("birth_date", T.DateType()), _f("kind", T.StringType()), _f("address", T.StringType()),
        _f("city_id", T.LongType()), _f("email", T.StringType()), _f("mobile", T.StringType()),
    ]),
    key=("id",),
    required=("id", "first_name", "last_name", "birth_date", "kind"),
    max_lengths={"first_name": 100, "last_name": 100, "kind": 1, "address": 250,
                 "email": 250, "mobile": 50},
    foreign_keys=(ForeignKey("city_id", "cities", "id"),),
    rules=(
        RowRule("born_before_today", lambda as_of: F.col("birth_date") <= F.lit(as_of)),
        RowRule("kind_allowed", _kind_allowed),
        RowRule("email_or_mobile",
                lambda _: F.col("email").isNotNull() | F.col("mobile").isNotNull()),
    ),
))

COLLABORATIONS = _register(TableSpec(
    name="collaborations",
    schema=T.StructType([
        _f("task_id", T.LongType()), _f("collaborator_id", T.LongType()),
        _f("hours", T.IntegerType()), _f("hourly_rate", MONEY),
        _f("active", T.BooleanType()), _f("entered_at", T.TimestampType()),
    ]),
    key=("task_id", "collaborator_id"),
    required=("task_id", "collaborator_id", "hours", "hourly_rate"),
    defaults={"active": True},
    smallints=("hours",),
    foreign_keys=(ForeignKey("task_id", "tasks", "id"),
                  ForeignKey("collaborator_id", "collaborators", "id")),
    rules=(
        RowRule("hours_positive", lambda _: F.col("hours") > 0),
        RowRule("rate_not_negative", lambda _: F.col("hourly_rate") >= 0),
    ),
))

CHANGE_REQUESTS = _register(TableSpec(
    name="change_requests",
    schema=T.StructType([
        _f("request_id", T.LongType()), _f("requested_at", T.TimestampType()),
        _f("action", T.StringType()), _f("target_id", T.LongType()),
        _f("contact_type", T.IntegerType()), _f("value", T.StringType()),
        _f("new_rate", MONEY),
    ]),
    key=("request_id",),
    required=("request_id", "requested_at", "action"),
))

BOOKING_LOG = _register(TableSpec(
    name="booking_log",
    schema=T.StructType([
        _f("log_id", T.LongType()), _f("file_number", T.IntegerType()), _f("entered_at", T.TimestampType()),
        _f("action", T.StringType()), _f("task_id", T.LongType()), _f("collaborator_id", T.LongType()),
        _f("hours", T.IntegerType()), _f("hourly_rate", MONEY),
    ]),
    key=("log_id",),
    required=("log_id", "file_number", "entered_at", "action", "task_id", "collaborator_id"),
))

RATE_HISTORY = _register(TableSpec(
    name="rate_history",
    schema=T.StructType([
        _f("id", T.LongType()), _f("task_type_id", T.LongType()),
        _f("old_rate", MONEY), _f("changed_on", T.DateType()),
    ]),
    key=("id",),
    required=("id", "task_type_id", "old_rate", "changed_on"),
    foreign_keys=(ForeignKey("task_type_id", "task_types", "id"),),
))

PERSONS = _register(TableSpec(
    name="persons",
    schema=T.StructType([
        _f("national_id", T.StringType()), _f("last_name", T.StringType()),
        _f("first_name", T.StringType()), _f("declared_income", MONEY),
    ]),
    key=("national_id",),
    required=("national_id", "last_name", "first_name", "declared_income"),
    max_lengths={"national_id": 10, "last_name": 50, "first_name": 50},
    rules=(RowRule("income_not_negative", lambda _: F.col("declared_income") >= 0),),
))

BANKS = _register(TableSpec(
    name="banks",
    schema=T.StructType([_f("id", T.LongType()), _f("name", T.StringType()),
                         _f("kind", T.StringType())]),
    key=("id",),
    required=("id", "name", "kind"),
    max_lengths={"name": 50, "kind": 1},
))

LOANS = _register(TableSpec(
    name="loans",
    schema=T.StructType([
        _f("loan_seq", T.LongType()), _f("bank_id", T.LongType()),
        _f("national_id", T.StringType()), _f("loan_date", T.StringType()),
        _f("amount", MONEY), _f("term", T.IntegerType()), _f("cancelled", T.BooleanType()),
    ]),
    key=("loan_seq",),
    required=("bank_id", "national_id", "loan_date", "amount", "term"),
    defaults={"cancelled": False},
    max_lengths={"national_id": 10},
    smallints=("term",),
    foreign_keys=(ForeignKey("bank_id", "banks", "id"),
                  ForeignKey("national_id", "persons", "national_id")),
    rules=(
        RowRule("amount_positive", lambda _: F.col("amount") > 0),
        RowRule("term_positive", lambda _: F.col("term") > 0),
    ),
))

# Lookup tables whose size does not grow with the data (48 cities, 17 task
# types, 12 banks): the only tables broadcast to every task by hint.
FIXED_SIZE = frozenset({"cities", "task_types", "banks"})

# The eight tables of the project database and the three of the loans one.
PROJECT_TABLES = ("cities", "client_accounts", "projects", "modules", "task_types",
                  "tasks", "collaborators", "collaborations")
LOAN_TABLES = ("persons", "banks", "loans")
CHECKED_TABLES = PROJECT_TABLES + LOAN_TABLES
# Every table that a folder of tables holds; rate_history is only ever written.
ALL_TABLES = tuple(t for t in SPECS if t != "rate_history")
