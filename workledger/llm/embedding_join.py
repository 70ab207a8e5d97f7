"""Embeddings that point almost the same way, found by counting collisions.

A random projection turns each vector into one number, and vectors with a high
cosine into close numbers. On each of many projections the vectors are sorted,
and a window around every vector holds those whose number is near its own. Pairs
that meet in enough windows are verified by their cosine in double precision. The
least count follows from the wanted recall: for a pair at the threshold, each
window is a hit with a known probability, whatever the data are.

Windows are compared within cells, which are bounded tasks. A cell holds vectors
whose first projections have the same signs. More vectors give more signs, and
there are enough tables of cells, each with other projections, for the recall to
stay the same. A pair counts in the first table in which it shares a cell.

Groups that fill a cell are split. Equal vectors are one node with a number of
copies. Vectors close to a common head all link with each other: such a ball is
counted, not compared, and its members meet only the vectors outside of it, in
blocks of bounded size.

Null, zero and empty vectors and those with null, infinite or NaN entries link
with nothing, as do vectors of different width. Repeated rows are linked copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.llm.components import components
from workledger.llm.texts import stored
from workledger.llm.whitening import usable

CELL = 2048
PROJECTIONS = 24
MISSED = 0.001  # share of pairs at the threshold that the tables, and the windows, may miss
HEADS = 4  # candidates for the head of a ball in each crowded cell
CROWDED = 1024  # a cell is crowded if it holds more than this part of all vectors, so there are few of them
QUERIES = 256


def directions(width: int, number: int, seed: int) -> np.ndarray:
    """``number`` random directions for vectors of a width, the same on every machine."""
    return np.random.default_rng([width, seed]).standard_normal((width, number))


def least_count(chance: float, tries: int) -> int:
    """The count that ``tries`` hits of a chance reach with a probability of 1 - MISSED."""
    total = 0.0
    for k in range(tries + 1):
        total += math.comb(tries, k) * chance ** k * (1 - chance) ** (tries - k)
        if total > MISSED:
            return k
    return tries


class Plan:
    """How many signs and tables a number of vectors needs."""

    def __init__(self, vectors: int, cosine: float, cell: int):
        self.cosine = cosine
        self.signs = max(0, math.ceil(math.log2(max(1, vectors) / cell)))
        together = (1 - math.acos(cosine) / math.pi) ** self.signs  # the chance to share a cell at the threshold
        self.tables = 1 if together == 1 else math.ceil(math.log(MISSED) / math.log(1 - together))
        distance = math.sqrt(2 - 2 * cosine)
        self.window = 2 * distance  # holds 95 % of the numbers of vectors that far apart
        self.least = least_count(math.erf(self.window / distance / math.sqrt(2)), PROJECTIONS)

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        signs = unit @ directions(unit.shape[1], self.signs * self.tables, 0) > 0
        return signs.reshape(len(unit), self.tables, self.signs) @ (1 << np.arange(self.signs, dtype=np.int64))

    def pairs(self, unit: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Which vectors have at least the wanted cosine with each of the queries (row numbers)."""
        numbers = unit @ directions(unit.shape[1], PROJECTIONS, 1)
        hits = np.zeros((len(queries), len(unit)), np.uint8)
        for line in numbers.T:
            order = np.argsort(line)
            rank = np.empty(len(line), np.uint32)
            rank[order] = np.arange(len(line), dtype=np.uint32)
            low, high = (np.searchsorted(line[order], line[queries] + w, side).astype(np.uint32)
                         for w, side in ((-self.window, "left"), (self.window, "right")))
            hits += rank - low[:, None] < (high - low)[:, None]  # ranks below the window wrap around
        query, other = np.nonzero(hits >= self.least)
        linked = np.zeros(hits.shape, bool)
        linked[query, other] = np.einsum("ij,ij->i", unit[queries[query]], unit[other]) >= self.cosine
        return linked


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one width as rows of length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def node_of(vector: Column) -> Column:
    """The name of a vector; adding 0.0 makes the two zeros one."""
    return F.xxhash64(F.transform(vector, lambda c: c.cast("double") + 0.0))


def nodes(embeddings: DataFrame, plan: Plan) -> DataFrame:
    """Each different vector that can link: node, copies, vec_id (the smallest), width, vector and its cells."""
    whole = embeddings.where(usable(F.col("embedding"))).where(F.exists("embedding", lambda c: c != 0))
    vector = F.transform("embedding", lambda c: c.cast("double"))
    found = whole.groupBy(node_of(F.col("embedding")).alias("node")).agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first(vector).alias("vector")).withColumn("width", F.size("vector"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in by_width(batches):
            cells = plan.cells(unit_vectors(some.column("vector")))
            yield some.append_column("cells", pa.array(list(cells), pa.list_(pa.int64()))).combine_chunks().to_batches()[0]

    return stored(found.mapInArrow(place, "node long, copies long, vec_id long, vector array<double>, width int, cells array<long>"), "vectors")


def by_width(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each batch, vectors of one width at a time."""
    for b in batches:
        width = b.column("width").to_numpy()
        for w in np.unique(width):
            yield pa.Table.from_batches([b]).filter(pa.array(width == w))


def with_balls(found: DataFrame, plan: Plan, crowded: float) -> DataFrame:
    """``found`` with ball: a head within half the threshold's angle, so that all members of a ball link.

    Heads come from crowded cells, the same few for all cells of a group. There
    are at most ``CROWDED`` times ``HEADS`` for each table.
    """
    key = ["width", "table", "cell"]
    cells = found.select("node", "width", F.posexplode("cells").alias("table", "cell"))
    large = cells.groupBy(*key).count().where(F.col("count") > crowded).drop("count")
    first = F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64(F.lit(1), "node")))
    heads = cells.join(F.broadcast(large), key).withColumn("first", first).where(F.col("first") <= HEADS).select("node").distinct()
    heads = found.join(F.broadcast(heads), "node").select("node", "vector").orderBy(F.xxhash64(F.lit(1), "node")).collect()
    if not heads:
        return found.withColumn("ball", F.lit(None).cast("long"))
    known = {}
    for node, vector in heads:
        known.setdefault(len(vector), []).append((node, vector))
    known = {w: (np.array([n for n, _ in some]), unit_vectors(pa.array([v for _, v in some]))) for w, some in known.items()}
    near = math.cos(math.acos(plan.cosine) / 2 - 1e-7)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in by_width(batches):
            ball = pa.nulls(len(some), pa.int64())
            if len(some) and (w := some.column("width")[0].as_py()) in known:
                names, units = known[w]
                inside = unit_vectors(some.column("vector")) @ units.T >= near
                ball = pa.array(names[inside.argmax(1)], mask=~inside.any(1))
            yield some.append_column("ball", ball).combine_chunks().to_batches()[0]

    return stored(found.mapInArrow(assign, "node long, copies long, vec_id long, vector array<double>, width int, cells array<long>, ball long"), "balls")


def dealt(found: DataFrame, cell: int) -> DataFrame:
    """The vectors of each task: one for a cell, more for a large one.

    In a large cell, blocks of all its vectors (row) meet blocks of those outside
    its largest ball (column).
    """
    key = ["width", "table", "cell"]
    cells = found.select("node", "width", "ball", F.posexplode("cells").alias("table", "cell"))
    sizes = cells.groupBy(*key, "ball").agg(F.count("*").alias("n")).groupBy(*key).agg(
        F.sum("n").alias("all"), F.max(F.when(F.col("ball").isNotNull(), F.struct("n", "ball"))).alias("most")).where(F.col("all") > cell)
    outside = F.col("all") - F.coalesce("most.n", F.lit(0))
    sizes = sizes.select(*key, F.ceil(F.col("all") / cell).cast("int").alias("rows"), F.col("most.ball").alias("main"),
                         F.greatest(F.ceil(outside / cell), F.lit(1)).cast("int").alias("columns"))
    cells = cells.join(sizes, key, "left").fillna(1, ["rows", "columns"])
    cells = cells.withColumn("outside", F.coalesce(F.col("ball") != F.col("main"), F.lit(True)))
    cells = cells.withColumn("row", F.pmod(F.xxhash64("node"), "rows").cast("int")).withColumn("column", F.pmod(F.hash("node"), "columns").cast("int"))
    met = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(F.col("row").alias("i"), c.alias("j")))
    meets = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.alias("i"), F.col("column").alias("j")))
    task = F.explode(F.when(F.col("outside"), F.array_union(met, meets)).otherwise(met)).alias("task")
    each = cells.select("node", "table", "cell", "row", "column", "outside", task)
    return each.join(found.select("node", "copies", "width", "vector", "cells", "ball"), "node")


def near_copies(embeddings: DataFrame, cosine: float, cell: int = CELL) -> DataFrame:
    """vec_id, n_links (other vectors that link directly) and component_id (the smallest vec_id reachable by links) of each vector."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    number = rows.count()
    plan = Plan(number, cosine, cell)
    found = with_balls(nodes(rows, plan), plan, max(4 * cell, number / CROWDED))

    def link(table: pa.Table) -> pa.Table:
        unit, codes = unit_vectors(table.column("vector")), np.array(table.column("cells").to_pylist())
        before = codes[:, :table.column("table")[0].as_py()]
        task = table.column("task")[0].as_py()
        node, copies, outside = (table.column(c).to_numpy() for c in ("node", "copies", "outside"))
        ball = table.column("ball").fill_null(0).to_numpy()
        alone = table.column("ball").is_null().to_numpy()
        met = table.column("row").to_numpy() == task["i"]
        queries = np.flatnonzero(outside & (table.column("column").to_numpy() == task["j"]))
        links, group = np.zeros(len(node), np.int64), np.arange(len(node))
        for some in np.split(queries, range(QUERIES, len(queries), QUERIES)):
            linked = plan.pairs(unit, some) & met & (alone | (ball != ball[some][:, None]) | alone[some][:, None])
            linked[np.arange(len(some)), some] = False
            query, other = np.nonzero(linked)
            new = ~(before[some[query]] == before[other]).any(1)
            np.add.at(links, some[query[new]], copies[other[new]])
            back = new & ~outside[other]  # pairs outside the ball are met from both sides
            np.add.at(links, other[back], copies[some[query[back]]])
            for q in np.unique(query):
                joined = np.unique(np.append(group[linked[q]], group[some[q]]))
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        moved = np.flatnonzero((links > 0) | (group != np.arange(len(node))))
        return pa.table({"a": node[moved], "b": node[group[moved]], "n": links[moved]})

    links = stored(dealt(found, 2 * cell).groupBy("width", "table", "cell", "task").applyInArrow(link, "a long, b long, n long"), "links")
    edges = links.select("a", "b").unionByName(found.where("ball is not null").select(F.col("node").alias("a"), F.col("ball").alias("b")))
    joined = components(edges.where("a <> b")).withColumnRenamed("component", "group")
    in_ball = found.where("ball is not null").groupBy("ball").agg(F.sum("copies").alias("members"))
    each = found.select("node", "copies", "vec_id", "ball").join(links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
    each = each.join(in_ball, "ball", "left").join(joined, "node", "left").withColumn("group", F.coalesce("group", "node"))
    own = F.coalesce(F.col("members"), F.col("copies")) - 1 + F.coalesce("n", F.lit(0))
    each = each.withColumn("n_links", own).where((F.col("n_links") > 0) & F.col("n_links").isNotNull())
    least = each.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    linked = each.join(least, "group").select("node", "n_links", "component_id")
    named = rows.select("vec_id", F.when(usable(F.col("embedding")), node_of(F.col("embedding"))).alias("node"))
    return named.join(linked, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
