"""Language-model scores by prediction by partial matching over bytes.

A text is its lower-cased words, each closed by a blank, and one end mark. Each
symbol is predicted from up to ``order`` bytes before it in the text, also across
blanks; before its first word a text counts as blank. A context gives an unseen symbol the escape probability q / (n + q), for n observations
of q different symbols, and hands over to the context one byte shorter, where
the symbols already ruled out are excluded from the counts. What no context has
seen is spread evenly over the symbols left. So the probabilities of all
continuations sum to one at most.

Contexts and words are counted in two steps. A block of documents lists its
different words and contexts once, with their counts in training texts; Spark
adds them up by key and sends each block the figures for its own keys. Contexts
that end in the same two bytes meet in one task, which holds that branch of the
context tree. No model has to fit into one machine's memory.

A null text is an empty one: an end mark only. Repeated rows count each time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.llm.texts import block_count, blocked, stored

ORDER = 5  # at most 7, as a context and its next byte travel as one 64-bit number
BLOCK_BYTES = 48 << 20  # larger blocks share more words and contexts, so fewer figures travel
SLICE_BYTES = 1 << 20
BLANK, STOP = b" ", b"\n"
# Byte values a lower-cased word can hold, and the one mark that may follow it or stand in its place.
SYMBOLS = 256 - 6 - 26 + 1


def events(texts: list[list[bytes]], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Context and next symbol, as one number, of each byte of the texts (lists of words), and how many each text has."""
    sizes = np.array([sum(map(len, words)) + len(words) + 1 for words in texts], np.int64)
    lines = b"".join(BLANK * order + b"".join(w + BLANK for w in words) + STOP for words in texts)
    line = np.frombuffer(lines, np.uint8).astype(np.uint64)
    keys = np.zeros(max(0, len(line) - order), np.uint64)
    for i in range(order + 1 if len(keys) else 0):
        keys = (keys << np.uint64(8)) | line[i:i + len(keys)]
    starts = np.cumsum(sizes + order)[:-1]
    inside = np.ones(len(keys), bool)
    inside[(starts[:, None] - order + np.arange(order)).ravel()] = False  # the next symbol would be a blank before a text
    return keys[inside].view(np.int64), sizes


def slices(table: pa.Table, size: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """The rows of a block, about ``size`` bytes of text at a time, so that only little is taken apart at once."""
    part = np.cumsum(pc.binary_length(table.column("text")).to_numpy()) // size
    cuts = [0, *(1 + np.flatnonzero(np.diff(part))).tolist(), table.num_rows]
    for lo, hi in zip(cuts, cuts[1:], strict=False):
        yield table.slice(lo, hi - lo)


def merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, ascending, and their summed counts."""
    keys, n = (np.concatenate(c) for c in zip(*counts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(n, first)


def distribution(context: bytes, wanted: list[int], seen: dict[bytes, dict[int, int]]) -> list[float]:
    """log10 probability of each wanted symbol after ``context``."""
    found, ruled_out, escape = {}, {BLANK[0] if context[-1:] == BLANK else STOP[0]}, 0.0
    for start in range(len(context) + 1):
        if len(found) == len(wanted):
            break
        counts = {s: n for s, n in seen.get(context[start:], {}).items() if s not in ruled_out}
        if not counts:
            continue
        total = sum(counts.values()) + len(counts)
        for s in wanted:
            if s in counts:
                found[s] = escape + math.log10(counts[s] / total)
        escape += math.log10(len(counts) / total)
        ruled_out.update(counts)
    rest = escape - math.log10(max(1, SYMBOLS + 1 - len(ruled_out)))
    return [found.get(s, rest) for s in wanted]


def score(docs: DataFrame, held_out: Column, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores of each text by a model of the texts that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (smoothed word frequencies) and score, both log10
    probabilities of the words and the end mark.
    """
    texts = blocked(docs, block_count(docs, block_bytes)).withColumn("held_out", F.coalesce(held_out, F.lit(False)))

    def split(some: pa.Table) -> list[list[bytes]]:
        return [t.lower().split() for t in some.column("text").to_pylist()]

    def count(table: pa.Table) -> pa.Table:
        words, found, new = Counter(), [], 0
        for some in slices(table):
            texts, out = split(some), some.column("held_out").to_numpy()
            training = [w for w, o in zip(texts, out, strict=True) if not o]
            words.update(chain.from_iterable(training))
            words.update({b"": len(training)})
            words.update(dict.fromkeys(chain.from_iterable(texts), 0))
            for learned, some_texts in ((1, training), (0, [w for w, o in zip(texts, out, strict=True) if o])):
                if some_texts:
                    keys, n = np.unique(events(some_texts, order)[0], return_counts=True)
                    found.append((keys, learned * n.astype(np.int32)))
                    new += len(keys)
            if new > len(found[0][0]):  # merge as soon as it halves what is held
                found, new = [merged(found)], 0
        contexts, n = merged(found)
        return pa.table({
            "block": pa.array(np.full(len(words) + len(n), table.column("block")[0].as_py(), np.int32)),
            "word": pa.concat_arrays([pa.array(list(words), pa.binary()), pa.nulls(len(n), pa.binary())]),
            "context": pa.concat_arrays([pa.nulls(len(words), pa.int64()), pa.array(contexts)]),
            "n": pa.array(np.concatenate([np.fromiter(words.values(), np.int64, len(words)), n]), pa.int64())})

    counts = stored(texts.groupBy("block").applyInArrow(count, "block int, word binary, context long, n long"), "counts")
    words = counts.where("word is not null")
    totals = stored(words.groupBy("word").agg(F.sum("n").alias("total")), "words")
    tokens, different = totals.agg(F.sum("total"), F.count_if(F.col("total") > 0)).first()
    tokens = tokens or 0
    contexts = counts.where("word is null").select("block", "context", "n")
    learned = contexts.join(predictions(contexts.groupBy("context").agg(F.sum("n").alias("n")), order), "context")
    sent = words.join(totals, "word").select("block", "word", F.lit(None).cast("long").alias("context"), F.col("total").cast("double").alias("value"))
    sent = sent.unionByName(learned.select("block", F.lit(None).cast("binary").alias("word"), "context", "value"))

    def rate(table: pa.Table, figures: pa.Table) -> pa.Table:
        is_context = figures.column("context").is_valid()
        learned, totals = figures.filter(is_context), figures.filter(pc.invert(is_context))
        totals = dict(zip(totals.column("word").to_pylist(), totals.column("value").to_pylist(), strict=True))
        contexts = learned.column("context").to_numpy()
        by_context = np.argsort(contexts)
        contexts, values = contexts[by_context], learned.column("value").to_numpy()[by_context]
        rows = []
        for some in slices(table):
            texts = split(some)
            found, sizes = events(texts, order)
            model = np.add.reduceat(values[np.searchsorted(contexts, found)], np.cumsum(sizes) - sizes)
            n = [len(words) + 1 for words in texts]
            total = np.fromiter((totals[w] for words in texts for w in chain(words, (b"",))), np.float64, sum(n))
            starts = np.cumsum(n) - n
            base = np.add.reduceat(np.log10((total + 0.5) / (tokens + 0.5 * (different + 1))), starts)
            rows.append(pa.table({
                "doc_id": some.column("doc_id"), "held_out": some.column("held_out"), "n_tokens": pa.array(n, pa.int64()),
                "n_known": pa.array(np.add.reduceat((total > 0).astype(np.int64), starts)),
                "train_tokens": pa.array([tokens] * len(n), pa.int64()), "base_score": pa.array(base), "score": pa.array(model)}))
        return pa.concat_tables(rows)

    return texts.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        rate, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def predictions(contexts: DataFrame, order: int) -> DataFrame:
    """context and value (log10 probability of its last byte after the others) from context and n."""
    last = F.col("context").bitwiseAND(0xFFFF)  # one byte of context and the symbol: at most 2**16 rows
    pairs: dict[bytes, dict[int, int]] = {}
    for pair, n in contexts.groupBy(last.alias("pair")).agg(F.sum("n")).where("`sum(n)` > 0").collect():
        before, symbol = divmod(pair, 256)
        for context in (bytes([before]), b""):
            seen = pairs.setdefault(context, {})
            seen[symbol] = seen.get(symbol, 0) + n

    def predict(table: pa.Table) -> pa.Table:
        seen, wanted = dict(pairs), {}
        for key, n in zip(table.column("context").to_pylist(), table.column("n").to_pylist(), strict=True):
            context, symbol = (key >> 8) % 256 ** order, key % 256
            wanted.setdefault(context.to_bytes(order), []).append((symbol, key))
            for size in range(2, order + 1 if n else 0):
                counts = seen.setdefault((context % 256 ** size).to_bytes(size), {})
                counts[symbol] = counts.get(symbol, 0) + n
        keys = [key for symbols in wanted.values() for _, key in symbols]
        values = [p for c, symbols in wanted.items() for p in distribution(c, [s for s, _ in symbols], seen)]
        return pa.table({"context": pa.array(keys, pa.int64()), "value": pa.array(values, pa.float64())})

    branch = F.shiftright("context", 8).bitwiseAND(0xFFFF)
    return contexts.groupBy(branch.alias("branch")).applyInArrow(predict, "context long, value double")
