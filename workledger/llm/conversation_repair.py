"""The cheapest repair of conversations with missing, repeated or mislabelled messages.

A sound conversation is empty, or pairs of user and assistant messages after at
most one system message. Each message is kept (K, free), given the other role
(R, 3) or deleted (D, 4), and empty messages can be inserted anywhere (I, 3).
Blank and repeated messages must go; a truncated one that stays costs 3 more.

A message's role and fault make one of nine symbols. Re-Pair replaces frequent
pairs of neighbouring symbols by rules. Each rule gets one matrix: from each
state of a conversation to each other one, the least cost and the edits that
reach it, as a rope that shares the ropes of the rule's parts. Matrices are
combined bottom-up, once for all conversations of a block that hold the rule.

Long conversations are cut into pieces that fit a block. The matrices of pieces
combine like those of rules, so no task needs to hold a whole conversation.

Messages are taken by turn (null first), then role and text. A null role is none
of the three, a null text is blank, messages without a conversation id belong
together, and repeated rows are repeated messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.grammar_store import replace_pairs
from workledger.llm.texts import stored

BLOCK_ROWS = 1 << 18
EMPTY, BEGUN, ASKED, ANSWERED = range(4)  # states: no message yet, or the last one's role
FINISH = {  # cost and insertions that complete a conversation
    EMPTY: (0, ""), BEGUN: (6, "IJ"), ASKED: (3, "J"), ANSWERED: (0, "")}
SYSTEM, USER, ASSISTANT, OTHER = range(4)
TRUNCATED, REMOVED = 4, 8  # added to the role; removed messages are one symbol, whatever their role
FIRST_RULE = 10
BORDER = 9

Rope = str | tuple  # a string, or two ropes one after the other
Matrix = dict[tuple[int, int], tuple[int, Rope]]  # cost and edits from state to state
# In the edits, J and S make a message of the assistant where I and R make one of the user. They are shown as I and R in the end.


def characters(rope: Rope) -> Iterator[str]:
    """The characters of a rope in order."""
    todo = [rope]
    while todo:
        if isinstance(part := todo.pop(), str):
            yield from part
        else:
            todo += (part[1], part[0])


def cheaper(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether edits ``a`` cost less than ``b``, or as much and come first in ASCII order."""
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    return next((x < y for x, y in zip(characters(a[1]), characters(b[1]), strict=False) if x != y), False)


def symbol_matrix(symbol: int) -> Matrix:
    """What one message can do to the state, insertions before it included."""
    moves = {(s, s): (4, "D") for s in range(4)}
    if symbol != REMOVED:
        extra, role = 3 * (symbol >= TRUNCATED), symbol % TRUNCATED
        moves |= {(s, ASKED): (3 + extra, "R") for s in (EMPTY, BEGUN, ANSWERED)} | {(ASKED, ANSWERED): (3 + extra, "S")}
        moves |= {SYSTEM: {(EMPTY, BEGUN): (extra, "K")}, USER: {(s, ASKED): (extra, "K") for s in (EMPTY, BEGUN, ANSWERED)},
                  ASSISTANT: {(ASKED, ANSWERED): (extra, "K")}, OTHER: {}}[role]
    inserted = {(s, s): (0, "") for s in range(4)} | {(s, ASKED): (3, "I") for s in (EMPTY, BEGUN, ANSWERED)}
    inserted |= {(ASKED, ANSWERED): (3, "J"), (EMPTY, ANSWERED): (6, "IJ"), (BEGUN, ANSWERED): (6, "IJ")}
    return product(inserted, moves)


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest edits through ``a`` and then ``b``.

    Edits of one cost never begin with one another, so ties are settled alike in any order of products.
    """
    out: Matrix = {}
    for (start, middle), (cost, edits) in a.items():
        for end in range(4):
            if step := b.get((middle, end)):
                way = cost + step[0], (edits, step[1]) if edits and step[1] else edits or step[1]
                if cheaper(way, out.get((start, end))):
                    out[start, end] = way
    return out


def piece_matrices(symbols: np.ndarray, starts: np.ndarray) -> list[Matrix]:
    """The matrix of each piece of ``symbols``; pieces begin at ``starts``."""
    ends = np.append(starts[1:], len(symbols))
    rules, _, packed = replace_pairs(np.insert(symbols, ends, BORDER), FIRST_RULE, least=8, border=BORDER)
    known = {s: symbol_matrix(s) for s in range(REMOVED + 1)}
    for rule, (left, right) in enumerate(rules.tolist(), FIRST_RULE):
        known[rule] = product(known[left], known[right])
    found, shared = [], {}
    for piece in np.split(packed, np.flatnonzero(packed == BORDER) + 1)[:-1]:
        key = piece.tobytes()
        if key not in shared:
            first, *rest = piece[:-1].tolist()
            shared[key] = known[first]
            for s in rest:
                shared[key] = product(shared[key], known[s])
        found.append(shared[key])
    return found


def in_order(messages: DataFrame) -> DataFrame:
    """The messages with their place: by conversation, turn, role and text.

    Ranges of places are tasks of similar size, also where one conversation or turn has most rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    messages = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                               F.col("role").cast("string").alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    ranges = messages.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32), "row")
    placed = ranges.sortWithinPartitions("conv_id", "turn", "role", "text").drop("row")
    return stored(placed.withColumn("place", F.monotonically_increasing_id()), "messages")


def with_faults(placed: DataFrame) -> DataFrame:
    """The messages with ``fault``: blank, duplicate, truncated or null."""
    ending = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    same = ["conv_id", "role", F.xxhash64("text").alias("hash"), F.md5(F.col("text").cast("binary")).alias("digest")]
    first = placed.groupBy(*same).agg(F.min("place").alias("first")).select("first")
    marked = placed.join(first, F.col("place") == F.col("first"), "left")
    return marked.withColumn("fault", F.when(ending == "", "blank").when(F.col("first").isNull(), "duplicate")
                             .when(~ending.isin(".", "!", "?"), "truncated")).drop("first")


def pieces(marked: DataFrame, block_rows: int) -> DataFrame:
    """Runs of messages of one conversation with their matrices: costs, ranks (order of the edits from one state) and edits."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    slim = marked.select("conv_id", "place", role.cast("int").alias("role"), F.when(F.col("fault").isin("blank", "duplicate"), REMOVED)
                         .when(F.col("fault") == "truncated", TRUNCATED).otherwise(0).cast("int").alias("fault"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            held.append(b)
            size += b.num_rows
            if size >= block_rows:
                yield solved(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield solved(pa.Table.from_batches(held))

    def solved(block: pa.Table) -> pa.RecordBatch:
        block = block.combine_chunks()
        conv, place = block.column("conv_id").fill_null(0).to_numpy(), block.column("place").to_numpy()
        none, role, fault = block.column("conv_id").is_null().to_numpy(), block.column("role").to_numpy(), block.column("fault").to_numpy()
        same = (conv[1:] == conv[:-1]) & (none[1:] == none[:-1]) & (place[1:] == place[:-1] + 1)
        starts = np.concatenate(([0], 1 + np.flatnonzero(~same)))
        sound = np.isin(4 * role[:-1] + role[1:], [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
        illegal = np.add.reduceat(np.append(same & ~sound, False).astype(np.int64), starts)
        rows, flat = [], {}
        for matrix in piece_matrices(np.where(fault == REMOVED, REMOVED, role + fault), starts):
            if id(matrix) not in flat:
                edits = ["".join(characters(matrix[s, e][1])) if (s, e) in matrix else None for s in range(4) for e in range(4)]
                order = [sorted(range(4), key=lambda e, s=s: edits[4 * s + e] or "~") for s in range(4)]
                flat[id(matrix)] = ([matrix[s, e][0] if (s, e) in matrix else None for s in range(4) for e in range(4)],
                                    [order[s].index(e) for s in range(4) for e in range(4)], edits)
            rows.append(flat[id(matrix)])
        costs, ranks, edits = zip(*rows, strict=True)
        last = np.append(starts[1:], len(role)) - 1
        return pa.RecordBatch.from_arrays(
            [block.column("conv_id").combine_chunks().take(pa.array(starts)), pa.array(place[starts]), pa.array(illegal), pa.array(role[starts]),
             pa.array(role[last]), pa.array(costs, pa.list_(pa.int64())), pa.array(ranks, pa.list_(pa.int32())), pa.array(edits, pa.list_(pa.string()))],
            ["conv_id", "first_place", "illegal", "first_role", "last_role", "costs", "ranks", "edits"])

    return stored(slim.repartitionByRange("conv_id", "place").sortWithinPartitions("place").mapInArrow(
        solve, "conv_id long, first_place long, illegal long, first_role int, last_role int, costs array<long>, ranks array<int>, edits array<string>"), "pieces")


def ways(found: DataFrame) -> DataFrame:
    """Which of its matrix's ways each piece takes on the cheapest repair of its conversation.

    Returns conv_id, first_place, way, finish (edits after the last piece), cost
    (of the whole conversation) and illegal (in and after the piece).
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, steps, now, after, rest = [], [], None, None, {}  # steps: from a conversation's end to its start

        def follow() -> None:
            state, cost = EMPTY, rest[EMPTY]
            for left, (place, ends, illegal) in zip(range(len(steps) - 1, -1, -1), reversed(steps), strict=True):
                end = ends[state]
                rows.append((now, place, 4 * state + end, "" if left else FINISH[end][1], cost, illegal))
                state = end

        def sent() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pylist([dict(zip(layout.names, r, strict=True)) for r in rows], layout)
            rows.clear()
            return out

        for b in batches:
            for conv, place, illegal, first, last, costs, ranks in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if steps and conv != now:
                    follow()
                    steps = []
                if not steps:
                    now, after, rest = conv, None, {s: cost for s, (cost, _) in FINISH.items()}
                best = [min((costs[4 * s + e] + rest[e], ranks[4 * s + e], e) for e in range(4) if costs[4 * s + e] is not None) for s in range(4)]
                joint = after is not None and (last, after) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
                steps.append((place, [end for _, _, end in best], illegal + joint))
                rest, after = {s: cost for s, (cost, _, _) in enumerate(best)}, first
            if rows:
                yield sent()
        if steps:
            follow()
            yield sent()

    layout = pa.schema([("conv_id", pa.int64()), ("first_place", pa.int64()), ("way", pa.int32()), ("finish", pa.string()),
                        ("cost", pa.int64()), ("illegal", pa.int64())])
    slim = found.select("conv_id", "first_place", "illegal", "first_role", "last_role", "costs", "ranks")
    return slim.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("first_place")).mapInArrow(
        walk, "conv_id long, first_place long, way int, finish string, cost long, illegal long")


def repair(messages: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Repair conversations (conv_id, turn, role, text); returns a report and the repaired messages.

    The report has a row for each conversation: conv_id, gaps (turn numbers that
    are missing between its first and last), blank, duplicate, truncated,
    illegal (neighbours whose roles can't follow one another), cost, and audit
    (the edits in order). The messages have conv_id, place and step (their
    order), role and text.
    """
    placed = in_order(messages)
    marked = stored(with_faults(placed).drop("text"), "faults")
    found = pieces(marked, block_rows)
    taken = found.select(F.col("first_place").alias("start"), "edits").join(ways(found), F.col("start") == F.col("first_place"))
    taken = stored(taken.select("conv_id", "first_place", "cost", "illegal", F.concat(F.col("edits")[F.col("way")], "finish").alias("edits")), "edits")

    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    ordered = F.array_sort(F.collect_list(F.struct("first_place", "edits")))  # of pieces, not messages
    repairs = taken.groupBy(F.col("conv_id").alias("of")).agg(
        F.sum("illegal").alias("illegal"), F.max("cost").alias("cost"),
        F.translate(F.array_join(F.transform(ordered, lambda p: p["edits"]), ""), "JS", "IR").alias("audit"))
    report = counts.join(repairs, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    # One string of edits for each message: insertions before it, its own edit, and insertions at the conversation's end.
    each = F.posexplode(F.regexp_extract_all("edits", F.lit("[IJ]*[DKRS](?:[IJ]+$)?"), F.lit(0))).alias("n", "edit")
    each = taken.select("first_place", each).select((F.col("first_place") + F.col("n")).alias("at"), "edit").where("edit <> 'D'")
    edited = placed.join(each, F.col("place") == F.col("at")).select("conv_id", "place", "role", "text", F.posexplode(F.split("edit", "")).alias("step", "edit"))
    role = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role"))
    return report, edited.where("edit in ('I', 'J', 'K', 'R', 'S')").select(
        "conv_id", "place", "step", role.alias("role"), F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text")).alias("text"))


def digests(messages: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each repaired conversation, a line ``role:text`` for each message.

    Messages pass through one after the other, so that long conversations need no more memory than short ones.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for b in batches:
            done = []
            for conv, line in zip(b.column("conv_id").to_pylist(), b.column("line").to_pylist(), strict=True):
                if state is None or conv != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = conv, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    lines = messages.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line").mapInArrow(
        digest, "conv_id long, sha256 string")
