"""Copies of personal tables that can be handed out."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions import fold_key

BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_hash(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a string as hexadecimal digits.

    It can't be worked out from the value without the key, as a plain hash
    could by trying all ids. The query plan holds material that can stand in
    for the key, so keep Spark's event logs as safe as the key itself.
    """
    if len(key) > BLOCK:
        key = hashlib.sha256(key).digest()
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def without_identities(t: dict[str, DataFrame], key: bytes) -> dict[str, DataFrame]:
    """Loans and persons with ``borrower`` in place of national ids, and without names.

    Rows have the same borrower exactly when their national ids compare equal. A
    key gives the same borrowers each time; a row without a national id has none.
    """
    if len(key) < 16:
        raise ValueError("the key needs at least 16 bytes")
    borrower = keyed_hash(fold_key("national_id"), key).alias("borrower")
    return {"loans": t["loans"].select("loan_seq", borrower, "bank_id", "loan_date", "amount", "term", "cancelled"),
            "persons": t["persons"].select(borrower, "declared_income")}
