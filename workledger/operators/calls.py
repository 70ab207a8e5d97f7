"""Single changes by id. Each raises InvalidCall, and changes nothing, if it breaks a rule."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.operators.changes import update_where
from workledger.operators.operations import CONTACT_COLUMNS

Tables = dict[str, DataFrame]


class InvalidCall(ValueError):
    """A call that breaks a rule; the message names it."""


@dataclass
class Called:
    """Next version of each table that a call changes, and how many rows it sets or removes."""

    tables: Tables
    rows: dict[str, int]


def _set(t: Tables, hits: dict[str, Column], values: dict[str, object]) -> Called:
    rows = {name: t[name].where(hit).count() for name, hit in hits.items()}
    return Called({name: update_where(t[name], hits[name], values) for name, n in rows.items() if n}, rows)


def set_contact(t: Tables, client_id: int, contact_type: int, value: str | None) -> Called:
    """Set a client's email (type 1), phone (2) or mobile (3)."""
    if contact_type not in CONTACT_COLUMNS:
        raise InvalidCall(f"invalid contact type: {contact_type!r}")
    return _set(t, {"client_accounts": F.col("id") == F.lit(client_id)}, {CONTACT_COLUMNS[contact_type]: value})


def retire_module(t: Tables, module_id: int, as_of: dt.date) -> Called:
    """Deactivate a module and its tasks that start or end after ``as_of``."""
    if module_id is None or module_id <= 0:
        raise InvalidCall(f"invalid module id: {module_id!r}")
    later = (F.col("start_date") > F.lit(as_of)) | (F.col("end_date") > F.lit(as_of))
    return _set(t, {"modules": F.col("id") == module_id, "tasks": (F.col("module_id") == module_id) & later}, {"active": False})


def delete_module(t: Tables, module_id: int) -> Called:
    """Deactivate a module and all its tasks."""
    return _set(t, {"modules": F.col("id") == F.lit(module_id), "tasks": F.col("module_id") == F.lit(module_id)}, {"active": False})


def delete_task(t: Tables, task_id: int) -> Called:
    """Deactivate an active task; remove an inactive one that no collaboration refers to."""
    hit = F.col("id") == F.lit(task_id)
    task = t["tasks"].where(hit).select("active").first()
    if task is None or task.active is not False:
        return _set(t, {"tasks": hit}, {"active": False})
    if not t["collaborations"].where(F.col("task_id") == F.lit(task_id)).isEmpty():
        raise InvalidCall(f"collaborations still refer to task {task_id}")
    return Called({"tasks": t["tasks"].where(~hit)}, {"tasks": t["tasks"].where(hit).count()})
