"""Benchmark passages inside documents, found by winnowing.

Words are runs of letters, digits and non-ASCII characters, in lower case. A
document is hit where it repeats ``window`` consecutive words of a benchmark
item, or a whole item that is shorter.

Both sides hash every run of ``gram`` words and keep the smallest hash of each
``window - gram + 1`` consecutive runs (winnowing). Two texts that share
``window`` words then keep the same hash at the same place in them, so joining
the kept hashes finds every such span; the joined places are extended word by
word to the whole shared span, which settles whether it is long enough. Items
below ``window`` words are looked up by all runs of their own length.

Up to ``BROADCAST_HASHES`` different benchmark hashes go to every executor and
the documents' hashes stay where they are; beyond it, Spark joins both sides as
it sees fit.

A null text has no words and is never hit. Repeated items count apart,
repeated documents give repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.texts import documents, stored, window_hashes, word_hashes

WINDOW, GRAM = 13, 7
BROADCAST_HASHES = 2_000_000  # 16 bytes each
# Byte to byte: A-Z to lower case, other ASCII that is no letter or digit to a blank.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> np.ndarray:
    return word_hashes(text.translate(FOLD).split())


def kept_grams(words: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that winnowing keeps: the rightmost smallest of each window."""
    hashes = window_hashes(words, gram)
    span = window - gram + 1
    if len(hashes) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, span)
    at = np.unique(np.arange(len(views)) + span - 1 - np.argmin(views[:, ::-1], axis=1))
    return at, hashes[at]


def item_grams(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Kept runs of the items: hash, size, item_id, at, and the item's words within reach of one window."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for item, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                words = words_of(text)
                if 0 < len(words) < window:
                    size, places = len(words), [(0, window_hashes(words, len(words))[0])]
                else:
                    size, places = gram, zip(*kept_grams(words, window, gram), strict=True)
                for at, h in places:
                    lo = max(0, at - window + size)
                    rows.append({"hash": int(np.uint64(h).view(np.int64)), "size": size, "item_id": item, "offset": int(at - lo),
                                 "near": words[lo:at + window].view(np.int64).tolist()})
            yield pa.RecordBatch.from_pylist(rows, layout)

    layout = pa.schema([("hash", pa.int64()), ("size", pa.int32()), ("item_id", pa.int64()), ("offset", pa.int32()),
                        ("near", pa.list_(pa.int64()))])
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary")))
    return items.mapInArrow(grams, "hash long, size int, item_id long, offset int, near array<long>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Words of each document that benchmark items share.

    Returns doc_id, text_hash, n_words, n_hit and item_ids (array, ascending).
    """
    grams = stored(item_grams(benchmark, window, gram), "benchmark")
    keys = grams.select("hash", "size").distinct()
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_HASHES else keys
    short = sorted(r[0] for r in grams.where(F.col("size") != gram).select("size").distinct().collect())  # below ``window``
    exact = short + [gram] * (not grams.where((F.col("size") == gram) & (F.size("near") == gram)).isEmpty())
    docs = documents(docs).withColumn("text_hash", F.xxhash64("text"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo in range(0, b.num_rows, 500):
                part = b.slice(lo, 500)
                out: list[list[np.ndarray]] = [[], [], [], []]
                for i, text in enumerate(part.column("text").to_pylist()):
                    words = words_of(text)
                    found = [(gram, *kept_grams(words, window, gram))]
                    found += [(s, np.arange(len(h)), h) for s in exact if len(h := window_hashes(words, s))]
                    for size, at, h in found:
                        for column, x in zip(out, (np.full(len(at), i), at, h, np.full(len(at), size)), strict=True):
                            column.append(x)
                row, at, h, size = (np.concatenate(x) for x in out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), part.column("text_hash").take(pa.array(row)),
                     pa.array(h.view(np.int64)), pa.array(size.astype(np.int32)), pa.array(at.astype(np.int64))],
                    ["doc_id", "text_hash", "hash", "size", "at"])

    fingerprints = docs.mapInArrow(places, "doc_id long, text_hash long, hash long, size int, at long")
    hits = fingerprints.join(keys, ["hash", "size"], "left_semi").join(grams, ["hash", "size"]).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("at", "size", "item_id", "offset", "near")).alias("hits"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, key, text, hits in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text_hash", "text", "hits")), strict=True):
                if not hits:
                    rows.append((doc, key, len(text.translate(FOLD).split()), 0, []))
                    continue
                words = words_of(text).view(np.int64)
                hit, items = np.zeros(len(words), bool), set()
                for h in hits:
                    for start, stop in shared_spans(words, h, window):
                        hit[start:stop] = True
                        items.add(h["item_id"])
                rows.append((doc, key, len(words), int(hit.sum()), sorted(items, key=lambda x: (x is None, x))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                ["doc_id", "text_hash", "n_words", "n_hit", "item_ids"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    d, h = docs.alias("d"), hits.alias("h")
    both = d.join(h, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_hash") == F.col("h.text_hash")), "left")
    return both.select("d.doc_id", "d.text_hash", "d.text", "h.hits").mapInArrow(
        extend, "doc_id long, text_hash long, n_words long, n_hit long, item_ids array<long>")


def shared_spans(words: np.ndarray, hit: dict, window: int) -> list[tuple[int, int]]:
    """The span around a joined place that document and item share, if it is a whole window or item."""
    near, at, offset, size = np.array(hit["near"], np.int64), hit["at"], hit["offset"], hit["size"]
    lo = max(0, offset - at)
    first = at - offset + lo
    same = words[first:at - offset + len(near)] == near[lo:lo + len(words) - first]
    inner = offset - lo
    if not same[inner:inner + size].all():
        return []
    gaps = np.flatnonzero(~same)
    before, after = gaps[gaps < inner], gaps[gaps >= inner + size]
    start, stop = (before[-1] + 1 if len(before) else 0), (after[0] if len(after) else len(same))
    return [(first + start, first + stop)] if stop - start >= min(window, len(near)) else []
