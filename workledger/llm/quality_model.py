"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins. Boosting goes round the features in
turn and adds a small step from a shallow tree on that feature alone, so the
sum of a feature's trees is a table with one value for each bin. The pairs of
features that explain most of what is left get tables of their own in the same
way. A text's score is the sum of its table entries, passed through the
logistic function.

The model is fitted on ``TRAINING_ROWS`` labelled texts at most, those whose
ids have the smallest hashes, and rates every text. A null text is an empty
one and gets a score like any other. Repeated labels of a text count as its
lowest one; unlabelled texts aren't trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.llm.texts import documents

TRAINING_ROWS = 10_000
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
SYMBOLS, STOPS, MARKS = b"#*$%&|<>", b".,;:", b"!?"
FEATURES = ("words", "word_length", "upper", "digits", "symbols", "stops", "marks", "non_ascii", "lines",
            "repeated_lines", "different_words", "different_pairs", "line_words")


def features(text: bytes) -> tuple[float, ...]:
    """The values of ``FEATURES``, mostly shares, so that long and short texts compare."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n, size, rows = max(1, len(words)), max(1, len(text)), max(1, len(lines))
    share = [(len(text) - len(text.translate(None, group))) / size for group in (UPPER, DIGITS, SYMBOLS, STOPS, MARKS)]
    return (float(len(words)), len(text) / n, *share, len(text.translate(None, bytes(range(128)))) / size, float(len(lines)),
            1 - len(set(lines)) / rows if lines else 0.0, len(set(words)) / n, len(set(zip(words, words[1:], strict=False))) / n, n / rows)


@dataclass
class Model:
    """Bin edges of each feature, one table for each feature, and tables for pairs of features."""

    edges: list[np.ndarray]
    start: float
    single: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(self.edges)]
        total = self.start + sum(t[b] for t, b in zip(self.single, bins, strict=True))
        return 1 / (1 + np.exp(-(total + sum(t[bins[i], bins[j]] for i, j, t in self.pairs))))


def best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of ordered bins with gradients g and curvatures h."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def shallow_tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Value of each bin in a tree of a few leaves over one feature."""
    spans = [(0, len(g))]
    while len(spans) < leaves:
        cuts = [(*best_cut(g[a:b], h[a:b]), a, b) for a, b in spans]
        gain, at, a, b = max(cuts)
        if gain <= 1e-9:
            break
        spans.remove((a, b))
        spans += [(a, a + at), (a + at, b)]
    out = np.empty(len(g))
    for a, b in spans:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts the first feature, then the second on either side."""
    _, at = best_cut(g.sum(1), h.sum(1))
    out, gain = np.zeros_like(g), -g.sum() ** 2 / (h.sum() + 1)
    for rows in (slice(0, at), slice(at, len(g))):
        _, cut = best_cut(g[rows].sum(0), h[rows].sum(0))
        for columns in (slice(0, cut), slice(cut, g.shape[1])):
            a, b = g[rows, columns].sum(), h[rows, columns].sum() + 1
            out[rows, columns], gain = a / b, gain + a * a / b
    return float(gain), out


def fit(values: np.ndarray, good: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.1, pairs: int = 6) -> Model:
    """Fit the tables to rows of features and whether each row is good."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) if len(v) else np.empty(0) for v in values.T]
    cells = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(edges)]
    sizes, share = [len(e) + 1 for e in edges], (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    single, total = [np.zeros(n) for n in sizes], np.full(len(good), start)

    def slopes(cell: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, good - p, n), np.bincount(cell, p * (1 - p), n)

    for _ in range(rounds if len(good) else 0):
        for i, cell in enumerate(cells):
            step = rate * shallow_tree(*slopes(cell, sizes[i]))
            single[i] += step
            total += step[cell]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell, shape = cells[i] * sizes[j] + cells[j], (sizes[i], sizes[j])
        g, h = slopes(cell, sizes[i] * sizes[j])
        return cell, g.reshape(shape), h.reshape(shape)

    ranked = sorted(((pair_tree(*grid(i, j)[1:])[0], i, j) for i in range(len(edges)) for j in range(len(edges)) if i != j), reverse=True)
    tables = [(i, j, np.zeros((sizes[i], sizes[j]))) for _, i, j in ranked[:pairs]]
    for _ in range(rounds // 3 if len(good) else 0):
        for i, j, table in tables:
            cell, g, h = grid(i, j)
            step = rate * pair_tree(g, h)[1]
            table += step
            total += step.ravel()[cell]
    return Model(edges, start, single, tables)


def measured(texts: list[bytes]) -> np.ndarray:
    return np.array([features(t) for t in texts], np.float64).reshape(-1, len(FEATURES))


def train(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model to ``labels`` (doc_id, quality 0 or 1) where ``usable``, a condition on doc_id, holds."""
    known = labels.select(F.col("doc_id").cast("long"), "quality").where(usable & F.col("quality").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("quality"), pa.array(measured(b.column("text").to_pylist()).tolist(),
                                                                             pa.list_(pa.float64()))], ["quality", "features"])

    # The labels have at most ``rows`` rows, so they go to every task.
    sample = documents(docs).join(F.broadcast(known), "doc_id").select("text", F.col("quality").cast("int"))
    found = sorted(map(tuple, sample.mapInArrow(measure, "quality int, features array<double>").collect()))
    return fit(np.array([f for _, f in found], np.float64).reshape(-1, len(FEATURES)), np.array([q for q, _ in found], np.float64))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column quality_score, from 0 to 1, after its own columns."""
    schema = [*docs.schema.fields]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t or b"" for t in b.column(at).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(model.score(measured(texts)), pa.float64())],
                                             [*b.schema.names, "quality_score"])

    at = docs.columns.index("text")
    return docs.mapInArrow(rate, type(docs.schema)(schema).add("quality_score", "double"))


def keep_good(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, whatever their other columns are called."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t or b"" for t in b.column(at).cast(pa.binary()).to_pylist()]
            yield b.filter(pa.array(model.score(measured(texts)) >= least))

    at = docs.columns.index("text")
    return docs.mapInArrow(keep, docs.schema)
