"""Rows appended from text without a header (all values are made up for the test)."""

from __future__ import annotations

import os
import uuid

from tests.tables import make
from workledger.schema import CITIES
from workledger.sources.text import append_headerless


def test_values_keep_every_character_and_rows_their_order(spark, scratch):
    folder = os.path.join(scratch, f"text-{uuid.uuid4().hex}")
    os.mkdir(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("  two  words \t1\n\t2\n\\N\t\\N\na\\tb\\nc\\r\\\\n\"'\t3\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("e\u0301\rx\n")
    stored = make(spark, "cities", [{"id": 4, "name": "old", "country_id": 9}])
    rows = append_headerless(stored, folder, CITIES).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (4, "old", 9), (5, "  two  words ", 1), (6, "", 2), (7, None, None),
        (8, "a\tb\nc\r\\n\"'", 3), (9, "e\u0301\rx", None)]
    assert append_headerless(stored.where("false"), folder, CITIES).agg({"id": "min"}).first()[0] == 1
