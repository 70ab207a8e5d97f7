"""Repaired conversations against a search through all edits, on made-up and deliberately faulty rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from workledger.llm import conversation_repair, grammar_store, queries

BLANKS = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, place long, fault string"  # the last two clash with names used inside
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


@pytest.fixture(scope="module")
def rows():
    """Short conversations, one long one, one without an id, and odd rows (made up)."""
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", None, "tool"], ["ok.", "ok", "", " \n", "why?", None, "fine!\n", "é", "x" * 5000 + "."]
    out = [(c, rng.choice([None, 1, 2, 3, 5]), rng.choice(roles), rng.choice(texts)) for c in range(60) for _ in range(rng.randint(1, 6))]
    out += [(100, t, ("user", "assistant")[t % 2], f"{t}{rng.choice(['.', ''])}") for t in range(300) if t % 17]
    return out + [(None, 1, "user", "a."), (None, 2, "user", "b."), (101, 1, "user", "same."), (101, 1, "user", "same.")]


def with_insertions(best: dict) -> dict:
    best = dict(best)
    for _ in range(2):
        for state, (cost, audit, lines) in list(best.items()):
            for initial, role in (("u", "user"), ("a", "assistant")):
                way = cost + 3, audit + "I", (*lines, f"{role}:")
                if initial in FOLLOWS[state] and (initial not in best or way[:2] < best[initial][:2]):
                    best[initial] = way
    return best


def plainly_repaired(rows: list[tuple]) -> tuple:
    """The report on one conversation, by trying every edit of each message."""
    rows = sorted(((t, r, x or "") for _, t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1] is not None, m[1] or "", m[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(r or " ")[0] for _, r, _ in rows]
    best = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults, strict=True):
        after = {}
        for state, (cost, audit, lines) in with_insertions(best).items():
            options = [(state, cost + 4, "D", ())]
            if fault not in ("blank", "duplicate"):
                options += [((role or " ")[0], cost + 3 * (fault is not None), "K", (f"{role}:{text}",))]
                options += [(r[0], cost + 3 + 3 * (fault is not None), "R", (f"{r}:{text}",)) for r in ("user", "assistant")]
            for new, price, edit, line in options:
                way = price, audit + edit, lines + line
                if (edit == "D" or new in FOLLOWS[state]) and (new not in after or way[:2] < after[new][:2]):
                    after[new] = way
        best = after
    cost, audit, lines = min((way for state, way in with_insertions(best).items() if state in ("", "a")), key=lambda w: w[:2])
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block_rows", [7, 1 << 18])
def test_repairs_are_the_cheapest_ones(spark, rows, monkeypatch, block_rows):
    whole = conversation_repair.repair
    monkeypatch.setattr(conversation_repair, "repair", lambda messages: whole(messages, block_rows))
    found = queries.repaired_conversations(spark.createDataFrame([(*r, 1, "f") for r in rows], SCHEMA)).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    assert {r[0]: tuple(r)[1:] for r in found} == {c: plainly_repaired(some) for c, some in groups.items()}
    assert len(found) == len(groups)


def test_no_conversations_give_no_repairs(spark):
    assert queries.repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_of_one_id_take_few_rounds():
    ids = np.full(20000, 7, np.uint32)
    rules, lengths, symbols = grammar_store.replace_pairs(ids, 100)
    assert len(rules) <= 15 and len(symbols) < 32 and lengths.max() > 500
    assert (grammar_store.expand(symbols, 100, rules) == ids).all()


def test_no_pair_stays_frequent_or_crosses_a_border():
    rng = np.random.default_rng(1)
    ids = np.repeat(rng.integers(0, 5, 4000), rng.integers(1, 9, 4000)).astype(np.uint32)
    rules, _, symbols = grammar_store.replace_pairs(ids, 100, border=4)
    assert (grammar_store.expand(symbols, 100, rules) == ids).all()
    assert not (rules == 4).any()
    inner = (symbols[:-1] != 4) & (symbols[1:] != 4)
    pairs = symbols[:-1][inner].astype(np.int64) << 32 | symbols[1:][inner]
    equal = symbols[:-1][inner] == symbols[1:][inner]  # every other place of a run counts
    assert np.unique(pairs[~equal], return_counts=True)[1].max() < 32
