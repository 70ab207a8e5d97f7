"""Removal of long passages that occur earlier in the corpus.

A window is ``size`` consecutive words of one document. Its Rabin-Karp hash is
counted over the whole corpus in three steps:

1. documents are dealt into blocks by id, and each block lists its different
   window hashes once, at their first place in the block;
2. the hashes meet by value, where one that also occurs in an earlier document
   of another block is marked;
3. the marks, one bit for each hash, go back to the blocks. Windows that are
   marked or repeat inside their block merge into maximal removal intervals.

So a passage that a third of all documents share costs one hash for each block,
and no document is compared with another. "Earlier" means a smaller doc_id, or
an earlier place in the same document; windows are judged on the input. Rows
that repeat an id count as successive parts of the corpus, ordered by text.
A null id comes first. A null or short text has no windows and stays as it is.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from workledger.llm.texts import (
    DEALT, DEALT_SQL, as_table, block_count, blocked, bucket_of, covered, deal, gather, window_hashes, word_hashes)

SIZE = 20
BLOCK_BYTES = 8 << 20
NO_ID = -(1 << 63)


class Windows:
    """The windows of a block's documents, in order of id, text and place."""

    def __init__(self, table: pa.Table, size: int, blocks: int):
        ids = [NO_ID if d is None else d for d in table.column("doc_id").to_pylist()]
        texts = table.column("text").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.words = [texts[i].split() for i in order]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(self.lengths)
        hashes = window_hashes(np.concatenate([word_hashes(w) for w in self.words]), size)
        whole = covered(np.maximum(self.ends[:-1] - size + 1, 0), np.minimum(size - 1, self.ends[:-1]), len(hashes))
        self.starts = np.flatnonzero(~whole)  # windows inside one document
        hashes = hashes[self.starts]
        different, first, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        self.first = first
        # The block's different hashes by bucket, then by place.
        self.buckets = bucket_of(different, blocks)
        self.order = np.lexsort((first, self.buckets))
        self.hashes, self.buckets = different[self.order], self.buckets[self.order]
        self.docs = self.ids[np.searchsorted(self.ends, self.starts[first[self.order]], "right")]

    def repeated(self, earlier: np.ndarray) -> np.ndarray:
        """Starts of the windows that repeat one in the block or, by ``earlier``, in another block."""
        marked = np.empty(len(earlier), bool)
        marked[self.order] = earlier
        return self.starts[marked[self.which] | (self.first[self.which] != np.arange(len(self.which)))]


def remove_repeats(docs: DataFrame, size: int = SIZE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words left, joined by one space) of each document."""
    blocks = block_count(docs, block_bytes)
    texts = blocked(docs, blocks)

    def list_hashes(table: pa.Table) -> pa.Table:
        w, block = Windows(table, size, blocks), table.column("block")[0].as_py()
        return as_table([(*row, block) for row in deal(w.hashes, w.docs, blocks)], listed)

    def mark_earlier(table: pa.Table) -> pa.Table:
        hashes, docs, ends = gather(table)
        order = np.argsort(hashes)
        ordered = hashes[order]
        edges = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        least = np.minimum.reduceat(docs[order], np.flatnonzero(edges))
        later = np.empty(len(docs), bool)
        later[order] = docs[order] > least[np.cumsum(edges) - 1]
        bits = [np.packbits(x).tobytes() for x in np.split(later, ends[:-1])]
        return as_table(list(zip(table.column("bucket").to_pylist(), bits, table.column("block").to_pylist(), strict=True)), marked)

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        w = Windows(table, size, blocks)
        bits = dict(zip(marks.column("bucket").to_pylist(), marks.column("bits").to_pylist(), strict=True))
        buckets, counts = np.unique(w.buckets, return_counts=True)
        earlier = [np.unpackbits(np.frombuffer(bits[b], np.uint8), count=n) for b, n in zip(buckets.tolist(), counts, strict=True)]
        starts = w.repeated(np.concatenate(earlier).astype(bool)) if earlier else np.empty(0, np.int64)
        keep = ~covered(starts, size, int(w.lengths.sum()))
        rows = []
        for doc, words, end in zip(w.ids.tolist(), w.words, w.ends, strict=True):
            mine = keep[end - len(words):end]
            left = words if mine.all() else list(compress(words, mine))
            rows.append((None if doc == NO_ID else doc, len(words), len(words) - len(left), b" ".join(left)))
        return as_table(rows, result)

    listed = pa.schema([*DEALT, ("block", pa.int32())])
    marked = pa.schema([("bucket", pa.int32()), ("bits", pa.binary()), ("block", pa.int32())])
    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])
    hashes = texts.groupBy("block").applyInArrow(list_hashes, DEALT_SQL + ", block int")
    marks = hashes.groupBy("bucket").applyInArrow(mark_earlier, "bucket int, bits binary, block int")
    return texts.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept binary")

