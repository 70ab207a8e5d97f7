"""Hashes by which near copies find each other: few for each set, and one in common for all that link."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from workledger.llm.ngram_join import BUCKET_BYTES, SizeClasses, near_copies, needed, part_hashes, stars
from workledger.llm.texts import DEALT, as_table, deal, gather


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_one_of_few_part_hashes(percent):
    rng, classes = np.random.default_rng(5), SizeClasses(percent)
    frequent = rng.random(1 << 10) < 0.3
    for size in [*range(1, 60), 200, 500]:
        for _ in range(20):
            # The second set lacks some n-grams of the first and has others, as many as linked sets may.
            a = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            other = size
            while other > 1 and rng.random() < 0.7 and needed(size, other - 1, percent) <= other - 1:
                other -= 1
            b = np.unique(np.concatenate((rng.permutation(a)[:needed(size, other, percent)],
                                          rng.integers(0, 1 << 63, other - needed(size, other, percent), np.uint64))))
            if np.array_equal(a, b):
                continue
            found = [part_hashes(s, classes, frequent) for s in (a, b)]
            assert len(np.intersect1d(*found))
            if size >= 200:
                own = classes.of(len(a))
                assert len(found[0]) <= sum(classes.differ(k) + 1 for k in (own - 1, own))


def test_a_bucket_of_part_hashes_takes_little_memory():
    rng, rows = np.random.default_rng(1), []
    for _ in range(BUCKET_BYTES // 3400 * 258 // 50_000 + 1):  # 258 hashes for each text of 3,400 bytes
        rows += deal(rng.integers(0, 1 << 63, 50_000, np.uint64), np.sort(rng.integers(0, 1 << 40, 50_000)), 1)
    table = as_table(rows, pa.schema(DEALT))
    tracemalloc.start()
    stars(*gather(table)[:2])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_texts_of_one_word_link_with_equal_ones_only(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "One")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_copies(docs, 3, 90).collect()) == [(1, 1), (2, 2), (3, 1)]
