"""Plain-Python, row-at-a-time statements of the insert rules.

They read the Parquet files with pandas and apply each rule literally, one
row after another, so they share no code or method with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

CUT = pd.Timestamp("2026-01-01", tz="UTC")


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _overlap(a, b) -> bool:
    return a[0] <= b[1] and b[0] <= a[1]


def _order(rows: pd.DataFrame) -> pd.DataFrame:
    """Judging order; rows equal in it are taken with NULLs first on hours, rate, active."""
    keyed = rows.assign(
        __h=rows.hours.isna(), __hv=rows.hours.fillna(0),
        __r=rows.hourly_rate.isna(), __rv=rows.hourly_rate.map(lambda v: float(v) if v is not None and not pd.isna(v) else 0.0),
        __a=rows.active.isna(), __av=rows.active.map(lambda v: bool(v) if v is not None and not pd.isna(v) else False))
    keyed = keyed.sort_values(
        ["entered_at", "task_id", "collaborator_id", "__h", "__hv", "__r", "__rv", "__a", "__av"],
        ascending=[True, True, True, False, True, False, True, False, True], kind="mergesort")
    return keyed


def _tasks(root):
    tasks = read(root, "tasks")
    return {int(r.id): (_none(r.start_date), _none(r.end_date), int(r.type_id) if _none(r.type_id) is not None else None)
            for r in tasks.itertuples()}


def reject_overlaps(root: str, all_new: bool = False):
    tasks = _tasks(root)
    c = read(root, "collaborations")
    existing = c[c.entered_at < CUT] if not all_new else c.iloc[0:0]
    new = c[c.entered_at >= CUT] if not all_new else c
    held: dict[int, list] = {}
    for r in existing.itertuples():
        s, e, _ = tasks.get(int(r.task_id), (None, None, None))
        if s is not None and e is not None:
            held.setdefault(int(r.collaborator_id), []).append((s, e))
    out = []
    for r in _order(new).itertuples():
        s, e, _ = tasks.get(int(r.task_id), (None, None, None))
        ok = True
        if s is not None and e is not None:
            mine = held.setdefault(int(r.collaborator_id), [])
            if any(_overlap((s, e), b) for b in mine):
                ok = False
            else:
                mine.append((s, e))
        out.append((int(r.task_id), int(r.collaborator_id), r.entered_at.to_pydatetime(), ok,
                    None if ok else "overlap"))
    return out


def ingest_collaborations(root: str, all_new: bool = False, limit: int = 15):
    tasks = _tasks(root)
    types = {int(r.id): _none(r.base_rate) for r in read(root, "task_types").itertuples()}
    people = {int(r.id): _none(r.kind) for r in read(root, "collaborators").itertuples()}
    c = read(root, "collaborations")
    existing = c[c.entered_at < CUT] if not all_new else c.iloc[0:0]
    new = c[c.entered_at >= CUT] if not all_new else c
    keys = set()
    months: dict[tuple, int] = {}
    held: dict[int, list] = {}
    for r in existing.itertuples():
        keys.add((int(r.task_id), int(r.collaborator_id)))
        s, e, _ = tasks.get(int(r.task_id), (None, None, None))
        if s is not None:
            k = (int(r.collaborator_id), s.year, s.month)
            months[k] = months.get(k, 0) + 1
        if s is not None and e is not None:
            held.setdefault(int(r.collaborator_id), []).append((s, e))
    out = []
    for r in _order(new).itertuples():
        tid, cid = int(r.task_id), int(r.collaborator_id)
        hours = _none(r.hours)
        task = tasks.get(tid)
        reason = None
        rate = None
        if task is None:
            reason = "missing task"
        elif cid not in people:
            reason = "missing collaborator"
        elif hours is None or hours <= 0 or hours > 32767:
            reason = "bad hours"
        elif (tid, cid) in keys:
            reason = "duplicate key"
        else:
            base = types.get(task[2]) if task[2] is not None else None
            if base is None:
                reason = "no base rate"
            else:
                kind = people.get(cid)
                rate = base
                if kind is not None and "E" in kind.upper():
                    rate = (base * Decimal("1.2")).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                s, e, _ = task
                mk = (cid, s.year, s.month) if s is not None else None
                if mk is not None and months.get(mk, 0) >= limit:
                    reason = "monthly quota"
                elif s is not None and e is not None and any(
                        _overlap((s, e), b) for b in held.get(cid, [])):
                    reason = "overlap"
                else:
                    keys.add((tid, cid))
                    if mk is not None:
                        months[mk] = months.get(mk, 0) + 1
                    if s is not None and e is not None:
                        held.setdefault(cid, []).append((s, e))
        ok = reason is None
        active = _none(r.active)
        out.append((tid, cid, r.entered_at.to_pydatetime(), int(hours) if hours is not None else None,
                    rate if ok else _none(r.hourly_rate),
                    (True if active is None else active) if ok else active, ok, reason))
    return out


def ingest_tasks(root: str):
    tasks = read(root, "tasks")
    modules = set(int(x) for x in read(root, "modules").id)
    tt = read(root, "task_types")
    types = {int(r.id): r.name for r in tt.itertuples()}

    def testing(name):
        ids = sorted(int(r.id) for r in tt.itertuples() if r.name.rstrip().lower() == name.lower())
        return ids[0] if ids else None

    integ, unit = testing("Testing de integración"), testing("Testing unitario")
    top = int(tasks.id.max())
    new = tasks[tasks.entered_at >= CUT].sort_values("id")
    out = []
    rank = 0
    for r in new.itertuples():
        s, e = _none(r.start_date), _none(r.end_date)
        if int(r.module_id) not in modules:
            reason = "missing module"
        elif int(r.type_id) not in types:
            reason = "missing type"
        elif s is not None and e is not None and e < s:
            reason = "end before start"
        else:
            reason = None
        ok = reason is None
        active = _none(r.active)
        out.append((int(r.id), None, int(r.module_id), int(r.type_id), s, e,
                    (True if active is None else active) if ok else active, ok, reason))
        if ok and "programación" in types[int(r.type_id)].lower() and integ and unit:
            out.append((top + 2 * rank + 1, int(r.id), int(r.module_id), integ, None, None, True, True, None))
            out.append((top + 2 * rank + 2, int(r.id), int(r.module_id), unit, None, None, True, True, None))
            rank += 1
    return out


def replay_requests(root: str) -> dict[int, str]:
    """Outcome of each request of the change log, applied one at a time."""
    ids = {t: set(read(root, t).id) for t in ("client_accounts", "task_types", "modules")}
    tasks = {r.id: [r.module_id, _none(r.start_date), _none(r.end_date), _none(r.active) is not False]
             for r in read(root, "tasks").itertuples()}
    referenced = set(read(root, "collaborations").task_id)
    out = {}
    for r in read(root, "change_requests").sort_values(["requested_at", "request_id"]).itertuples():
        target, result = _none(r.target_id), "none"
        if r.action == "set_contact":
            result = "rejected" if r.contact_type not in (1, 2, 3) else (
                "applied" if target in ids["client_accounts"] else "none")
        elif r.action == "set_rate":
            result = "applied" if target in ids["task_types"] else "none"
        elif r.action == "retire_module" and (target is None or target <= 0):
            result = "rejected"
        elif r.action in ("retire_module", "delete_module"):
            result = "applied" if target in ids["modules"] else "none"
            day = pd.Timestamp(r.requested_at).date()
            for task in tasks.values():
                if task[0] == target and (r.action == "delete_module" or any(
                        d is not None and pd.Timestamp(d).date() > day for d in task[1:3])):
                    task[3] = False
        elif r.action == "delete_task":
            if target in tasks:
                if tasks[target][3]:
                    tasks[target][3], result = False, "deactivated"
                elif target in referenced:
                    result = "rejected"
                else:
                    del tasks[target]
                    result = "removed"
        else:
            result = "rejected"
        out[r.request_id] = result
    return out


def normalize(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if isinstance(v, Decimal):
                v = v.quantize(Decimal("0.0001"))
            vals.append(v)
        out.append(tuple(vals))
    return out
