"""Byte-level BPE encoding by overlapping chunks, and decoding.

A text up to ``CHUNK`` characters is encoded where it lies. A longer one is
cut into chunks that overlap, and Spark deals the chunks out. Each chunk is
pre-tokenised from its first character, which may lie inside a pre-token, so
neighbouring chunks are stitched at the first pre-token boundary on which
both agree within their overlap. From there on both see the same pre-tokens.
Chunks that agree on no boundary (one endless word) are joined. The pieces
between stitches are encoded apart and their ids put together in order.
Decoding concatenates the raw bytes of the ids.

A null text is an empty one and gives no ids. Repeated rows give repeated
results; other columns of the input are not read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 9
KEY = ["doc_id", "text_hash"]


def rank_file(spark: SparkSession, path: str):
    """The merge ranks of a vocabulary file, sent to the executors once."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def ranks_of(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def encoder(data: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks_of(data), special_tokens={})


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Ends of pre-tokens in ``text[start:end]`` that hold whatever follows them.

    A run of blanks ends differently when the text goes on, and so does the
    last pre-token; neither is listed.
    """
    ends = [m.end() for m in regex.finditer(SPLIT, text[start:end])]
    return [start + e for e in ends[:-1] if not text[start + e - 1].isspace()]


def encode(docs: DataFrame, ranks, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Ids of each text: doc_id, text_hash, ids (little-endian unsigned 32-bit integers)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text")).select(*KEY, "text")
    schema = "doc_id long, text_hash long, ids binary"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks.value)
        for b in batches:
            ids = [np.array(bpe.encode_ordinary(t), "<u4").tobytes() for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(ids, pa.binary())], KEY + ["ids"])

    short = docs.where(F.length("text") <= chunk).mapInArrow(whole, schema)
    long = docs.where(F.length("text") > chunk)
    joined = encode_long(long.dropDuplicates(KEY), ranks, chunk, overlap)
    same = long.select(*KEY).alias("d").join(
        joined.alias("e"), F.col("d.doc_id").eqNullSafe(F.col("e.doc_id")) & (F.col("d.text_hash") == F.col("e.text_hash")))
    return short.unionByName(same.select("d.doc_id", "d.text_hash", "ids"))


def encode_long(docs: DataFrame, ranks, chunk: int, overlap: int) -> DataFrame:
    """``encode`` for texts of several chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, key, text in zip(*(c.to_pylist() for c in b.columns), strict=True):
                for i, at in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": doc, "text_hash": key, "part": i, "piece": text[at:at + chunk + overlap]}], pieces)

    def pretokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.to_pylist()
            for r in rows:
                at, ends = r["part"] * chunk, boundaries(r["piece"], 0, len(r["piece"]))
                r["head"] = [at + e for e in ends if e <= overlap]
                r["tail"] = [at + e for e in ends if e > chunk]
            yield pa.RecordBatch.from_pylist(rows, ended)

    def join(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        first = rows[0]["part"] * chunk
        text = "".join(r["piece"][:chunk] for r in rows[:-1]) + rows[-1]["piece"]
        text = text[(rows[0]["start"] or 0) - first:None if rows[-1]["stop"] is None else rows[-1]["stop"] - first]
        ids = np.array(encoder(ranks.value).encode_ordinary(text), "<u4").tobytes()
        return pa.table({"doc_id": pa.array([rows[0]["doc_id"]], pa.int64()), "text_hash": [rows[0]["text_hash"]],
                         "region": pa.array([rows[0]["region"]], pa.int64()), "ids": pa.array([ids], pa.binary())})

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [b"".join(r["ids"] for r in row) for row in b.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(ids, pa.binary())], KEY + ["ids"])

    pieces = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("part", pa.int64()), ("piece", pa.string())])
    ended = pieces.append(pa.field("head", pa.list_(pa.int64()))).append(pa.field("tail", pa.list_(pa.int64())))
    spec = "doc_id long, text_hash long, part long, piece string"
    chunks = docs.mapInArrow(cut, spec).repartition(*KEY, "part")
    chunks = chunks.mapInArrow(pretokenise, spec + ", head array<long>, tail array<long>")
    order = Window.partitionBy(*KEY).orderBy("part")
    stitched = (
        chunks.withColumn("stop", F.array_min(F.array_intersect("tail", F.lead("head").over(order))))
        .withColumn("start", F.lag("stop").over(order))
        .withColumn("region", F.sum(F.col("start").isNotNull().cast("long")).over(order))
        .drop("head", "tail"))
    encoded = stitched.groupBy(*KEY, "region").applyInArrow(join, "doc_id long, text_hash long, region long, ids binary")
    parts = encoded.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("region", "ids"))).alias("parts"))
    return parts.mapInArrow(concatenate, "doc_id long, text_hash long, ids binary")


def decode(tokens: DataFrame, ranks) -> DataFrame:
    """``tokens`` (doc_id, text_hash, ids) with the decoded bytes of each text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks_of(ranks.value)
        raw = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            raw[rank] = token
        for b in batches:
            out = [b"".join(map(raw.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(out, pa.binary())], [*b.schema.names, "decoded"])

    return tokens.select(*KEY, "ids").mapInArrow(decoded, "doc_id long, text_hash long, ids binary, decoded binary")
