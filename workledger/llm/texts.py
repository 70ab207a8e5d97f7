"""Words and word hashes of texts, and blocks of documents of bounded size.

Texts travel as UTF-8 bytes. ``bytes.split()`` cuts at exactly the blanks
U+0020 and U+0009 to U+000D, and ``bytes.lower()`` lower-cases exactly A-Z,
so both agree with those definitions on code points.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.session import shared_root

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of each window of ``size`` words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = words[:n].copy()
    for j in range(1, size):
        h *= MULTIPLIER
        h += words[j:j + n]
    return mix(h)


def covered(starts: np.ndarray, size: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window that begins at one of ``starts``."""
    opened = np.bincount(np.minimum(starts, n), minlength=n + 1)
    closed = np.bincount(np.minimum(starts + size, n), minlength=n + 1)
    return np.cumsum(opened - closed)[:n] > 0


def documents(docs: DataFrame) -> DataFrame:
    """The id and UTF-8 text of each document; a null text is an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary")).alias("text"))


def block_count(docs: DataFrame, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` bytes the texts fill."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total / block_bytes))


def blocked(docs: DataFrame, blocks: int) -> DataFrame:
    """``documents`` with the block that each one belongs to, spread by id."""
    return documents(docs).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage at files that outlive any executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing else uses."""
    return f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


# Hashes on their way to the task that compares them: one row for each bucket
# of hashes, with the owner of each hash in runs.
DEALT = [("bucket", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary()), ("counts", pa.binary())]
DEALT_SQL = "bucket int, hashes binary, owners binary, counts binary"


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def deal(hashes: np.ndarray, owners: np.ndarray, buckets: int) -> list[tuple[int, bytes, bytes, bytes]]:
    """Rows of ``DEALT`` for hashes and the ids of their owners, each bucket in the given order."""
    bucket = bucket_of(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    hashes, owners, bucket = hashes[order], owners[order], bucket[order]
    found, at = np.unique(bucket, return_index=True)
    rows = []
    for b, lo, hi in zip(found.tolist(), at, [*at[1:], len(hashes)], strict=True):
        mine = owners[lo:hi]
        runs = np.flatnonzero(np.concatenate(([True], mine[1:] != mine[:-1])))
        rows.append((b, hashes[lo:hi].tobytes(), mine[runs].tobytes(), np.diff(np.append(runs, hi - lo)).astype(np.uint32).tobytes()))
    return rows


def gather(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and owners of all rows of a bucket, and where each row ends."""
    hashes = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
    owners = [np.repeat(np.frombuffer(o, np.int64), np.frombuffer(n, np.uint32))
              for o, n in zip(table.column("owners").to_pylist(), table.column("counts").to_pylist(), strict=True)]
    return np.concatenate(hashes), np.concatenate(owners), np.cumsum([len(h) for h in hashes])


def as_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)
