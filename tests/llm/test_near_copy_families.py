"""Families of texts that are alike, but mostly too different to link."""

from __future__ import annotations

import time

import numpy as np

from workledger.llm.ngram_join import join_sets


def test_large_families_are_joined_fast():
    rng, whole = np.random.default_rng(3), np.arange(1, 401, dtype=np.uint64)
    sets = []
    for own in range(1500):  # each lacks some of the usual n-grams and has as many of its own
        n = int(rng.integers(5, 40))
        sets.append(np.sort(np.concatenate((rng.permutation(whole)[n:], np.arange(n, dtype=np.uint64) + np.uint64(1000 * (own + 1))))))
    start = time.process_time()
    found = join_sets(sets, np.arange(len(sets)), 90)
    assert time.process_time() - start < 10

    held = np.array([np.isin(whole, s) for s in sets], np.float32)  # they share nothing but usual n-grams
    linked = (190 * (held @ held.T) >= 90 * 800) | np.eye(len(sets), dtype=bool)
    want = np.arange(len(sets))
    while (after := np.where(linked, want, len(sets)).min(1)).tolist() != want.tolist():
        want = after
    assert len(np.unique(np.stack([found, want]), axis=1).T) == len(set(found.tolist())) == len(set(want.tolist()))
    assert 1 < len(set(want.tolist())) < len(sets)
