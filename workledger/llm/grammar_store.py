"""Token ids of documents in a file format compressed by Re-Pair.

Documents are sorted by id and encoded in blocks. Within a block the most
frequent pairs of neighbouring ids are replaced by new symbols, again and
again, until no pair is frequent. A block is one row of a Parquet table:

- shard, block: its place; rows in that order hold the documents by id;
- block_start, n_tokens: ids before it in its shard, ids in it;
- doc_ids, doc_lengths: its documents and how many ids each one has;
- first_rule: the symbol of the first rule; smaller symbols are ids;
- rules: left and right symbol of each rule;
- rule_lengths: how many ids each rule expands to;
- symbols: the block's ids after all replacements.

The expansion lengths give the position of every symbol, so a range of ids is
decoded without expanding the rest of its block. Spark's writer commits the
files; a lost task leaves no half-written block behind.

A null text is an empty one, a null id sorts first, rows that repeat an id are
ordered by text, and an empty table gives an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.llm.texts import documents

END = 2
BLOCK_TOKENS = 1 << 20
SCHEMA = ("shard int, block int, block_start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
          "first_rule long, rules binary, rule_lengths binary, symbols binary")


def replace_pairs(ids: np.ndarray, first_rule: int, least: int = 32, border: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules, their expansion lengths and the remaining symbols of ``ids``.

    Each round replaces, together, all pairs that occur ``least`` times or
    more. Where two such pairs overlap, the more frequent one wins; in a run of
    one id, every other place is taken. A pair that was rare stays so unless it
    holds a new symbol, so later rounds count few pairs. No pair holds ``border``.
    """
    seq, rules, lengths = ids.astype(np.uint64), [np.empty((0, 2), np.uint32)], np.ones(0, np.uint32)
    live = np.ones(max(0, len(seq) - 1), bool) if border is None else (seq[:-1] != border) & (seq[1:] != border)
    top = first_rule
    while True:
        place = np.flatnonzero(live)
        keys = (seq[place] << np.uint64(32)) | seq[place + 1]
        hashes = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        maybe = np.bincount(hashes, minlength=1 << 20)[hashes] >= least  # most pairs aren't frequent, nor are their hashes
        place, keys = place[maybe], keys[maybe]
        pairs, counts = np.unique(keys, return_counts=True)
        pairs, counts = pairs[counts >= least], counts[counts >= least]
        if not len(pairs):
            break
        pair = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        frequent = pairs[pair] == keys
        place, pair = place[frequent], pair[frequent]
        taken = chosen(place, counts[pair] * len(pairs) + pair)
        at, (used, rule) = place[taken], np.unique(pair[taken], return_inverse=True)
        new = np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        rules.append(new)
        lengths = np.append(lengths, expansion(new, first_rule, lengths).sum(1)).astype(np.uint32)
        seq[at] = rule.astype(np.uint64) + np.uint64(top)
        live = np.zeros(len(seq), bool)  # a symbol whose pairs can be frequent in the next round
        live[place] = live[at] = True
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        made, live, seq = (seq >= top)[keep], live[keep], seq[keep]
        live, top = live[:-1] | made[1:], top + len(used)
        if border is not None:
            live &= (seq[:-1] != border) & (seq[1:] != border)
    return np.concatenate(rules), lengths, seq.astype(np.uint32)


def chosen(place: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Which pairs to replace: those heavier than overlapping ones, and every other one of a run of equals.

    ``place`` is where each pair starts, ascending.
    """
    beside = np.concatenate(([False], np.diff(place) == 1, [False]))
    before = np.where(beside[:-1], np.roll(weight, 1), 0)
    after = np.where(beside[1:], np.roll(weight, -1), 0)
    starts = np.flatnonzero(weight != before)
    runs = np.diff(np.append(starts, len(weight)))
    odd = (np.arange(len(weight)) - np.repeat(starts, runs) + np.repeat(before[starts] > weight[starts], runs)) % 2
    return np.flatnonzero((weight >= after) & (odd == 0))


def expansion(symbols: np.ndarray, first_rule: int, rule_lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(symbols.shape, np.int64)
    made = symbols >= first_rule
    out[made] = rule_lengths[symbols[made] - first_rule]
    return out


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    parts: list[bytes] = []  # of each rule, in ids of four bytes
    for left, right in rules.tolist():
        parts.append((parts[left - first_rule] if left >= first_rule else left.to_bytes(4, "little"))
                     + (parts[right - first_rule] if right >= first_rule else right.to_bytes(4, "little")))
    sizes = np.array([len(p) // 4 for p in parts], np.int64)
    ids = np.concatenate([np.frombuffer(b"".join(parts), "<u4"), symbols])
    made = symbols >= first_rule
    source, size = len(ids) - len(symbols) + np.arange(len(symbols)), np.ones(len(symbols), np.int64)
    rule = symbols[made] - first_rule
    source[made], size[made] = (np.cumsum(sizes) - sizes)[rule], sizes[rule]
    return ids[np.repeat(source - np.cumsum(size) + size, size) + np.arange(size.sum())]


def token_range(row: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a block, expanding only the symbols that hold them."""
    symbols, lengths = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["rule_lengths"], "<u4")
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    ends = np.cumsum(expansion(symbols, row["first_rule"], lengths))
    if stop <= start:
        return np.empty(0, np.uint32)
    lo, hi = np.searchsorted(ends, [start, stop - 1], "right")
    before = int(ends[lo - 1]) if lo else 0
    return expand(symbols[lo:hi + 1], row["first_rule"], rules)[start - before:stop - before]


class Words:
    """Encodes texts word by word and each different word once.

    This suits a vocabulary that drops blanks, ignores case, and whose tokens
    never cross a blank or hold both letters and marks; then the ids of a text
    are those of its words, and a closing mark is a word of its own. New words
    are encoded many together, with a NUL between them whose id marks the borders.
    """

    MARKS = b".,;:!?"

    def __init__(self, tokenizer, most: int = 1_000_000, together: int = 200):
        self.tokenizer, self.most, self.together, self.known = tokenizer, most, together, {}
        self.border = self.encode(["\0"])[0]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Store the ids of new words."""
        closed = [w for w in words if w[-1:] in self.MARKS and w[-2:-1].isalpha()]
        parts = {w[:-1] for w in closed} | {w[-1:] for w in closed}
        self.encode_words([w for w in parts.union(set(words).difference(closed)) if w not in self.known])
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in closed)

    def encode_words(self, words: list[bytes]) -> None:
        plain = [w for w in words if b"\0" not in w] if len(self.border) == 1 else []
        groups = [plain[i:i + self.together] for i in range(0, len(plain), self.together)]
        for group, ids in zip(groups, self.encode([b" \0 ".join(g).decode("utf-8", "replace") for g in groups]), strict=True):
            ends = [*(4 * np.flatnonzero(ids == self.border[0])).tolist(), 4 * len(ids)]
            packed = ids.tobytes()
            self.known.update((w, packed[s:e]) for w, s, e in zip(group, [0, *(e + 4 for e in ends)], ends))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, (ids.tobytes() for ids in self.encode([w.decode("utf-8", "replace") for w in rest])), strict=True))

    def ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        if len(self.known) > self.most:  # start afresh rather than grow with the data
            self.known = {}
        texts = [text.lower() for text in texts]
        self.learn(list(set(chain.from_iterable(map(bytes.split, texts))).difference(self.known)))
        for text in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, text.split())), np.uint32)


def write_store(docs: DataFrame, vocabulary: str, path: str, end_id: int = END, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every text by the vocabulary file, end each with ``end_id``, and write the store to ``path``."""
    with open(vocabulary, encoding="utf-8") as f:
        # A Python worker keeps the dictionary from task to task, and in it the words it has encoded.
        kept = docs.sparkSession.sparkContext.broadcast({"vocabulary": f.read()})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        if "words" not in kept.value:
            tokenizer = Tokenizer.from_str(kept.value["vocabulary"])
            tokenizer.encode_special_tokens = True
            kept.value["words"] = Words(tokenizer)
        words = kept.value["words"]
        first_rule = max(words.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        names, held, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.concatenate(held)
            rules, lengths, symbols = replace_pairs(ids, first_rule)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "block_start": start, "n_tokens": len(ids), "doc_ids": names,
                "doc_lengths": [len(x) for x in held], "first_rule": first_rule, "rules": rules.astype("<u4").tobytes(),
                "rule_lengths": lengths.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes()}], layout)

        for b in batches:
            for doc, ids in zip(b.column("doc_id").to_pylist(), words.ids(b.column("text").to_pylist()), strict=True):
                names.append(doc)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= block_tokens:
                    yield packed()
                    block, start = block + 1, start + size
                    names, held, size = [], [], 0
        if held:
            yield packed()

    layout = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("block_start", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())), ("first_rule", pa.int64()),
        ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())])
    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, SCHEMA).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian unsigned 32-bit)."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row for each file written
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                ids = token_range(row, 0, row["n_tokens"]).astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                base = row["shard_start"] + row["block_start"]
                texts = [ids[s:e].tobytes() for s, e in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + base, pa.int64()),
                     pa.array(row["doc_lengths"], pa.int64()), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(shards, "shard").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
