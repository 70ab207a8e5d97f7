"""Documents whose word n-gram sets are alike, joined through prefix trees.

A document's set holds its different runs of ``shingle`` lower-cased words (its
whole word sequence if it is shorter). Two documents link when their sets have
a Jaccard similarity of ``percent`` or more. The join finds all such links:

1. Documents with equal sets are one node, known by a 64-bit hash of its set.
2. Sets that link differ in at most d n-grams, where d follows from their
   sizes. Every set is split by hash into more than d parts, so two such sets
   agree in whole parts. Hashes of the parts group the nodes into clusters.
   N-grams of common passages are counted first and left out of the parts
   where that is safe, so that a passage doesn't tie its documents together.
3. The texts of a cluster meet in one task, which stores how each set differs
   from the usual n-grams in a prefix tree, frequent differences first. Each
   set is held against the tree once: sets with a common beginning share its
   overlap.

A cluster of more than ``cell`` sets is split into cells, each with the
cluster's first set, which joins most near copies. Sets that stay outside its
component then meet every cell, again in tasks of bounded size.

A null text or one without words has no n-grams and links with nothing.
Repeated rows and repeated ids are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.components import components, labels
from workledger.llm.texts import (
    DEALT, DEALT_SQL, as_table, block_count, deal, documents, gather, mix, stored, window_hashes, word_hashes)

CELL = 4096
BUCKET_BYTES = 8 << 20  # of text; sorting its part hashes takes up to 15 times as much memory
SLOTS = 1 << 20
SLOT_PARTS = 64  # pieces in which their counts are added up
CHUNK = 2000  # documents whose equal parts are merged before the shuffle


def shingles(text: bytes, size: int) -> np.ndarray:
    """Hashes of a text's different n-grams, ascending."""
    words = word_hashes(text.lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def name_of(grams: np.ndarray) -> int:
    """The node of a set, a signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def needed(a: int, b: int, percent: int) -> int:
    """The smallest overlap with which sets of sizes a and b link."""
    return -(-percent * (a + b) // (100 + percent))


class SizeClasses:
    """Ranges of set sizes such that linked sets lie in one range or in neighbours."""

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [0]

    def of(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append((self.tops[-1] + 1) * 100 // self.percent)
        return int(np.searchsorted(self.tops, size))

    def differ(self, k: int) -> int:
        """The most n-grams in which linked sets differ whose smaller one is in range k."""
        most = self.tops[k] + self.tops[k] * 100 // self.percent
        return max(t - 2 * needed(t, 0, self.percent) for t in range(max(0, most - 3), most + 1))


def part_hashes(grams: np.ndarray, classes: SizeClasses, frequent: np.ndarray) -> np.ndarray:
    """Hashes of which any two linked sets share one, unless they are equal.

    Only the n-grams outside ``frequent`` slots are split into parts: linked
    sets differ in no more of them than of all. Too many empty parts could hide
    the parts that agree, so sets with few rare n-grams split all theirs too,
    and very small sets add their first n-grams, one of which is shared.
    """
    own, out = classes.of(len(grams)), []
    rare = grams[~frequent[(grams & np.uint64(len(frequent) - 1)).astype(np.int64)]]
    for k in (own - 1, own):
        if k < 1 or not (differ := classes.differ(k)):
            continue
        spare = 1 + differ // 3
        parts = differ + 1 + spare  # 1 + spare of them agree
        for level, some in enumerate((rare, grams)):
            part = (some >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            at = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))[:len(part)])
            if len(at):  # of the first differ + 1 parts that aren't empty, one agrees
                sums = (np.add.reduceat(mix(some), at) + part[at])[:differ + 1]
                out.append(mix(sums * np.uint64(4 * k + 2 * level + 1)))
            if parts - len(at) <= spare:
                break
        else:
            first = len(grams) - -(-classes.percent * len(grams) // 100) + 1
            out.append(mix(~grams[:first] * np.uint64(2 * k + 1)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def frequent_slots(docs: DataFrame, shingle: int) -> np.ndarray:
    """Which of ``SLOTS`` slots, by hash, hold n-grams of unusually many documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.int64)
        for b in batches:
            for text in b.column("text").to_pylist():
                np.add.at(seen, (shingles(text, shingle) & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        yield from sent(dict(enumerate(seen.reshape(SLOT_PARTS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for part, counts in zip(b.column("part").to_pylist(), b.column("counts").to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield from sent(total)

    def sent(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, n in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([n.tobytes()])], ["part", "counts"])

    counts = documents(docs).mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(add, "part int, counts binary")
    found = {part: np.frombuffer(n, np.int64) for part, n in counts.collect()}  # SLOTS numbers
    if not found:
        return np.zeros(SLOTS, bool)
    seen = np.concatenate([found[part] for part in range(SLOT_PARTS)])
    return seen > 2 * seen.mean() + 20


def prefix_tree(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sets in lexicographic order as a tree of their common beginnings.

    A node holds the elements that its sets have in common below the node above
    it. Returns the elements of all nodes, and for each one the first set and
    the last set + 1 of its node.
    """
    sizes = np.array([len(s) for s in sets])
    shared = np.array([0] + [common(a, b) for a, b in zip(sets, sets[1:], strict=False)])
    firsts, ends, elements, todo = [], [], [np.empty(0, np.int64)], [(0, len(sets), 0)]
    while todo:
        first, end, above = todo.pop()
        depth = int(sizes[first] if end == first + 1 else shared[first + 1:end].min())
        firsts += [first] * (depth - above)
        ends += [end] * (depth - above)
        elements.append(sets[first][above:depth])
        if end > first + 1:
            cuts = [first, *(first + 1 + np.flatnonzero(shared[first + 1:end] == depth)).tolist(), end]
            todo += [(lo, hi, depth) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    return np.concatenate(elements), np.array(firsts, np.int64), np.array(ends, np.int64)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    other = np.flatnonzero(a[:n] != b[:n])
    return int(other[0]) if len(other) else n


def join_sets(sets: list[np.ndarray], before: np.ndarray, percent: int) -> np.ndarray:
    """Merge the labels of all sets that link; sets with one label need no link."""
    label = before.copy()
    for group in families(sets, percent):
        found = join_family([sets[i] for i in group], label[group], percent)
        for old, new in set(zip(label[group].tolist(), found.tolist(), strict=True)):
            label[label == old] = new
    return label


def families(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Groups of sets, outside of which no set links: linked sets share one of their rarest n-grams."""
    _, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.lexsort((ranks, counts[ranks], owner))
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    first = np.array([len(s) - -(-percent * len(s) // 100) + 1 for s in sets])
    keep = np.arange(len(ranks)) - starts[owner] < first[owner]
    gram, owner = ranks[order][keep], owner[keep]
    family, changed = np.arange(len(sets)), True
    while changed:
        least = np.full(len(counts), len(sets))
        np.minimum.at(least, gram, family[owner])
        after = family.copy()
        np.minimum.at(after, owner, least[gram])
        after = after[after]
        changed = bool((after != family).any())
        family = after
    order = np.argsort(family, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(family[order])) + 1)
    return [g for g in groups if len(g) > 1]


def join_family(sets: list[np.ndarray], before: np.ndarray, percent: int) -> np.ndarray:
    """``join_sets`` through one prefix tree.

    The tree holds how each set differs from the n-grams that most of the
    family have, without what is peculiar to one set. Near copies differ in
    little, so the tree is small, and one pass over it gives a set's overlap
    with all others.
    """
    grams, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    usual = np.flatnonzero(2 * counts > len(sets))
    counts[usual] = len(sets) - counts[usual]  # sets that differ in an n-gram
    order = np.empty(len(grams), np.int64)
    order[np.lexsort((grams, -counts))] = np.arange(len(grams))  # frequent first, so that many sets begin alike
    sizes = np.array([len(s) for s in sets])
    other = [np.sort(order[np.setxor1d(r, usual, assume_unique=True)]) for r in np.split(ranks, np.cumsum(sizes)[:-1])]
    places = np.array(sorted(range(len(sets)), key=lambda i: other[i].astype(">u4").tobytes()))
    other, sizes, label = [other[i] for i in places], sizes[places], before[places]
    differ = np.array([len(o) for o in other])
    elements, firsts, ends = prefix_tree([o[:np.searchsorted(o, (counts > 1).sum())] for o in other])
    member = np.zeros(len(grams), bool)
    for i, own in enumerate(other):
        if (label[i:] == label[i]).all():
            continue
        member[own] = True
        hit = np.flatnonzero(member[elements])
        member[own] = False
        alike = np.cumsum(np.bincount(firsts[hit], minlength=len(sets) + 1) - np.bincount(ends[hit], minlength=len(sets) + 1))[:-1]
        overlap = (sizes[i] + sizes - differ[i] - differ) // 2 + alike
        linked = label[overlap >= needed(sizes[i], sizes, percent)]
        label[np.isin(label, linked)] = label[i]
    out = np.empty_like(label)
    out[places] = label
    return out


def profiles(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and node of each document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, nodes = [], []
            for text in b.column("text"):  # one at a time, as n-grams take more room than their text
                grams = shingles(text.as_py(), shingle)
                sizes.append(len(grams))
                nodes.append(name_of(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                ["doc_id", "text_hash", "n_shingles", "node"])

    docs = documents(docs).withColumn("text_hash", F.xxhash64("text"))
    return docs.mapInArrow(profile, "doc_id long, text_hash long, n_shingles long, node long")


def candidates(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect all nodes which agree in a part."""
    buckets = block_count(docs, BUCKET_BYTES)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_slots(docs, shingle))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for b in batches:
            for lo in range(0, b.num_rows, CHUNK):
                sets = {}
                for text in b.column("text").slice(lo, CHUNK).to_pylist():
                    if len(grams := shingles(text, shingle)) and (node := name_of(grams)) not in sets:
                        sets[node] = part_hashes(grams, classes, frequent.value)
                if not any(map(len, sets.values())):
                    continue
                hashes = np.concatenate(list(sets.values()))
                nodes = np.repeat(np.array(list(sets), np.int64), [len(h) for h in sets.values()])
                hashes, nodes, a, b_ = stars(hashes, nodes)
                order = np.argsort(nodes, kind="stable")
                rows = deal(hashes[order], nodes[order], buckets)
                with_edges = int(hashes[0]) % len(rows)  # any bucket can take the chunk's own edges
                yield as_table([(*r, a.tobytes(), b_.tobytes()) if i == with_edges else (*r, None, None)
                                for i, r in enumerate(rows)], dealt).to_batches()[0]

    def meet(table: pa.Table) -> pa.Table:
        hashes, nodes, _ = gather(table)
        _, _, a, b = stars(hashes, nodes)
        local = [np.frombuffer(b"".join(x for x in table.column(c).to_pylist() if x), np.int64) for c in ("a", "b")]
        pairs = np.unique(np.stack([np.concatenate((a, local[0])), np.concatenate((b, local[1]))]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    dealt = pa.schema([*DEALT, ("a", pa.binary()), ("b", pa.binary())])
    return (documents(docs).mapInArrow(parts, DEALT_SQL + ", a binary, b binary")
            .groupBy("bucket").applyInArrow(meet, "a long, b long"))


def stars(hashes: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each different hash with its smallest node, and different edges from the other nodes to that one."""
    order = np.lexsort((nodes, hashes))
    hashes, nodes = hashes[order], nodes[order]
    first = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    least = nodes[first][np.cumsum(first) - 1]
    other = nodes != least
    pairs = np.unique(np.stack([nodes[other], least[other]]), axis=1)
    return hashes[first], nodes[first], pairs[0], pairs[1]


def near_copies(docs: DataFrame, shingle: int, percent: int, cell: int = CELL) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id (the smallest doc_id reachable by links) of each document."""
    found = stored(profiles(docs, shingle), "profiles")
    clusters = components(candidates(docs, shingle, percent)).withColumnRenamed("component", "cluster")
    copies = found.join(clusters, "node").groupBy("cluster", "node").agg(F.min(F.struct("doc_id", "text_hash")).alias("doc"))
    sizes = copies.groupBy("cluster").agg(F.count("*").alias("size"), F.min("node").alias("head"))
    copies = copies.join(sizes, "cluster").select(
        "cluster", "node", "doc.*", "head", F.ceil(F.col("size") / cell).cast("int").alias("cells"))
    d, c = documents(docs).withColumn("text_hash", F.xxhash64("text")).alias("d"), copies.alias("c")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_hash") == F.col("c.text_hash"))
    texts = stored(d.join(c, same).select("cluster", "node", "head", "cells", "text"), "copies")

    # Every cell holds the cluster's head.
    every = F.sequence(F.lit(0), F.col("cells") - 1)
    own = F.array(F.pmod(F.xxhash64("node"), F.col("cells")).cast("int"))
    dealt = texts.withColumn("cell", F.explode(F.when(F.col("node") == F.col("head"), every).otherwise(own)))
    links = stored(link(dealt.withColumn("label", F.col("node")), shingle, percent), "links")
    large = texts.where("cells > 1")
    if large.isEmpty():  # one cell for each cluster: its links are stars
        joined = labels(links).withColumnRenamed("component", "label")
    else:
        joined = components(links).withColumnRenamed("component", "label")
        links = links.unionByName(across(large, joined, shingle, percent, cell))
        joined = components(links).withColumnRenamed("component", "label")

    labelled = found.join(joined, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "label", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def across(texts: DataFrame, joined: DataFrame, shingle: int, percent: int, cell: int) -> DataFrame:
    """Links between the cells of large clusters: sets outside the head's component meet all others."""
    texts = texts.join(joined, "node", "left").withColumn("label", F.coalesce("label", "node"))
    heads = texts.where("node = head").select("cluster", F.col("label").alias("main")).distinct()
    texts = texts.join(heads, "cluster")
    outside = texts.where("label <> main")
    blocks = outside.groupBy("cluster").agg(F.ceil(F.count("*") / cell).cast("int").alias("blocks"))
    texts, outside = texts.join(blocks, "cluster"), outside.join(blocks, "cluster")
    own = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    rows = texts.withColumn("row", own).withColumn("column", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = outside.withColumn("column", F.pmod(F.hash("node"), F.col("blocks")).cast("int")).withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    cells = rows.select("cluster", "row", "column", "node", "label", "text").unionByName(
        columns.select("cluster", "row", "column", "node", "label", "text"))
    return link(cells.withColumn("cell", F.struct("row", "column")), shingle, percent)


def link(cells: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Edges (a, b) between the labels of sets that link, cell by cell."""

    def join(table: pa.Table) -> pa.Table:
        rows = dict(zip(table.column("node").to_pylist(),
                        zip(table.column("text").to_pylist(), table.column("label").to_pylist(), strict=True), strict=True))
        before = np.array([label for _, label in rows.values()], np.int64)
        after = join_sets([shingles(text, shingle) for text, _ in rows.values()], before, percent)
        moved = after != before
        return pa.table({"a": before[moved], "b": after[moved]})

    return cells.select("cluster", "cell", "node", "label", "text").groupBy("cluster", "cell").applyInArrow(join, "a long, b long")
