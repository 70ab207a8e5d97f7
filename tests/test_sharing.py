"""Loans without personal data."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from tests.tables import tables
from workledger.operators.sharing import without_identities
from workledger.plans.common import load
from workledger.plans.publish import job_store
from workledger.plans.sharing import share_loans

KEY = b"made up for this test"


@pytest.mark.parametrize("key", [KEY, KEY * 5])
def test_borrowers_are_keyed_hashes_of_folded_ids(spark, key):
    ids = ["Ab1 ", "aB1", " ab1", "ñ", "", None]  # made up
    t = tables(spark, loans=[{"loan_seq": i, "national_id": n} for i, n in enumerate(ids)], persons=[{"national_id": "AB1"}])
    shared = without_identities(t, key)
    found = [r.borrower for r in shared["loans"].orderBy("loan_seq").collect()]
    assert found == [n if n is None else hmac.new(key, n.lower().rstrip(" ").encode(), hashlib.sha256).hexdigest() for n in ids]
    assert shared["persons"].first().borrower == found[0] and shared["persons"].columns == ["borrower", "declared_income"]


def test_short_keys_are_refused(spark, odd):
    with pytest.raises(ValueError):
        share_loans(spark, odd, b"short")


def test_copies_of_one_key_agree_and_others_do_not(spark, odd):
    def borrowers(key=None):
        return {r.loan_seq: r.borrower for r in share_loans(spark, odd, key).collect()}

    first, second, other = borrowers(KEY), borrowers(KEY), borrowers()
    loans = load(spark, odd, "loans")["loans"].collect()
    assert first == second and len(first) == len({r.loan_seq for r in loans})
    assert not set(first.values()) & set(other.values())
    same = {}
    for r in loans:
        same.setdefault(r.national_id.lower().rstrip(" "), set()).add(other[r.loan_seq])
    assert all(len(b) == 1 for b in same.values()) and len(set(other.values())) == len(same)
    assert job_store(spark, odd, "share_loans").read("shared_persons").count() == load(spark, odd, "persons")["persons"].count()
