"""String keys and row keys.

String keys compare case-insensitively, accent-sensitively and ignoring
trailing blanks; leading and inner blanks matter. ``fold_key`` maps a
string to a value on which plain equality has exactly those semantics, so
joins and groupings on folded keys stay ordinary hash/sort-merge
equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: str | Column) -> Column:
    """Comparison form of a string key: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(_col(c)))


def row_key(columns: tuple[str, ...] | list[str]) -> Column:
    """A row's key as text: parts joined by '|', NULL when any part is NULL."""
    parts = [_col(c).cast("string") for c in columns]
    if len(parts) == 1:
        return parts[0]
    any_null = parts[0].isNull()
    for p in parts[1:]:
        any_null = any_null | p.isNull()
    return F.when(~any_null, F.concat_ws("|", *parts))
