"""Keys and references found in tables, against counts over all sets of columns."""

from __future__ import annotations

from itertools import combinations

import pytest

from tests.conftest import duck
from workledger.operators import find_keys as key_search
from workledger.plans import checks
from workledger.schema import ALL_TABLES, SPECS


def plain(root: str) -> set[tuple]:
    """Every set of columns and every pair of columns, counted one by one."""
    con, rows, kinds, keys, found = duck(root), {}, {}, {}, set()
    for t in ALL_TABLES:
        fields = [(f.name, f.dataType.simpleString()) for f in SPECS[t].schema.fields]
        folded = ", ".join(f"lower(rtrim({c})) AS {c}" if kind == "string" else c for c, kind in fields)
        con.execute(f"CREATE TEMP TABLE rows_{t} AS SELECT {folded} FROM (SELECT DISTINCT * FROM {t})")
        rows[t] = con.execute(f"SELECT count(*) FROM rows_{t}").fetchone()[0]
        kinds.update({(t, c): kind for c, kind in fields})
        for size in (1, 2, 3):
            for some in combinations(sorted(c for c, _ in fields), size):
                if any(k[0] == t and set(k[1]) <= set(some) for k in keys):
                    continue
                n = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(some)} FROM rows_{t})").fetchone()[0]
                if 10 * (rows[t] - n) <= rows[t]:
                    keys[t, some] = rows[t] - n
    found.update(("key", t, ",".join(c), None, None, n) for (t, c), n in keys.items())
    for parent, key in keys:
        for (t, c), kind in kinds.items():
            if len(key) > 1 or t == parent or kind != kinds[parent, key[0]]:
                continue
            held, missing = con.execute(f"SELECT count({c}), count({c}) FILTER ({c} NOT IN "
                                        f"(SELECT {key[0]} FROM rows_{parent} WHERE {key[0]} IS NOT NULL)) FROM rows_{t}").fetchone()
            if held and 10 * missing <= held:
                found.add(("reference", t, c, parent, key[0], missing))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_finds_what_counting_every_set_finds(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = [tuple(r) for r in checks.find_keys(spark, root).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(root)


def test_faulty_rows_and_empty_tables(spark):
    # Made-up tables: one repeated id in ten, a reference to an unknown id, and names that differ in case only.
    people = spark.createDataFrame([(i if i < 9 else 0, f"n{i}" if i else "N9 ") for i in range(10)], "id long, name string")
    visits = spark.createDataFrame([(i % 3 if i else 77, i % 2) for i in range(20)] + [(None, 5)], "person long, room int")
    nothing = spark.createDataFrame([], "code string")
    found = {tuple(r) for r in key_search.find_keys(spark, {"people": people, "visits": visits, "nothing": nothing}).collect()}
    assert found >= {("key", "people", "id", None, None, 1), ("key", "people", "name", None, None, 1), ("key", "nothing", "code", None, None, 0)}
    assert ("key", "visits", "person,room", None, None, 0) in found
    assert not [r for r in found if r[0] == "reference" and r[3] == "nothing"]
