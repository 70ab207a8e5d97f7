r"""Conversations from reply trees, in a chat template with a loss mask.

Messages name the message they reply to. Iterative self-joins of the reply
links, each doubling the distance covered, enumerate every root-to-leaf path;
the paths of a tree are ranked by the mean score of their messages, and each
chosen path becomes one conversation:

    <|im_start|>role
    text<|im_end|>

A control string inside a role or text gets a backslash after its "<"
(``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on), and a line break
inside a role becomes ``<\n``, so the formatted text reads back exactly. The
loss mask lists the spans of the assistant's texts in the formatted text.

A null role or text is an empty one, a null score counts as 0. A message whose
parent is missing is a root. Messages need distinct ids within their tree; a null
tree is a tree like others, and a message with a null id can't have replies.
Replies that form a circle have no root and give no path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.llm.texts import stored

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def escape_role(role: Column) -> Column:
    """``escape`` for a role, which must stay on one line."""
    return F.replace(escape(F.regexp_replace(role, r"<(\\*)n", r"<\\$1n")), F.lit("\n"), F.lit("<n"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: tree, leaf, node, up (steps from the leaf to the node).

    ``messages`` has tree, node and parent. There are as many passes as the
    longest path has binary digits.
    """
    nodes = messages.select("tree", "node", "parent")
    jumps = stored(nodes.join(nodes.select("tree", F.col("node").alias("parent")), ["tree", "parent"], "left_semi")
                   .select("tree", "node", F.col("parent").alias("above")), "replies")
    leaves = nodes.join(jumps.select("tree", F.col("above").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    step = 1
    while not jumps.isEmpty():
        higher = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up"))
        paths = stored(paths.unionByName(higher), "paths")
        further = jumps.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        jumps = stored(jumps.join(further, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")), "replies")
        step *= 2
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One conversation for each of the ``branches`` best paths of a tree.

    ``messages``: tree, node, parent, role, text, score. Returns tree, leaf,
    formatted (the conversation) and loss (spans of the trained texts, in code
    points, end exclusive). Paths of equal score rank by leaf.
    """
    messages = messages.select(
        # Within structs, nulls equal each other in joins; a null parent stays null and equals nothing.
        F.struct(F.col("tree").alias("id")).alias("tree"), F.struct(F.col("node").alias("id")).alias("node"),
        F.when(F.col("parent").isNotNull(), F.struct(F.col("parent").alias("id"))).alias("parent"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = reply_paths(messages)
    steps = paths.join(messages.select("tree", "node", "role", "text", "score"), ["tree", "node"])
    ranked = steps.groupBy("tree", "leaf").agg(F.avg("score").alias("mean")).withColumn(
        "place", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
    chosen = steps.join(ranked.where(F.col("place") <= branches).select("tree", "leaf"), ["tree", "leaf"])
    head, body = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n")), escape(F.col("text"))
    pieces = chosen.select("tree", "leaf", (-F.col("up")).alias("turn"), (F.col("role") == TRAINED_ROLE).alias("trained"),
                           head.alias("head"), body.alias("body"))
    so_far = Window.partitionBy("tree", "leaf").orderBy("turn")
    pieces = pieces.withColumn("stop", F.sum(F.length("head") + F.length("body") + len(END)).over(so_far) - len(END))
    turns = F.array_sort(F.collect_list(F.struct(
        "turn", F.concat("head", "body", F.lit(END)).alias("piece"), "trained",
        (F.col("stop") - F.length("body")).alias("start"), "stop")))
    return pieces.groupBy("tree", "leaf").agg(turns.alias("turns")).select(
        F.col("tree.id").alias("tree"), F.col("leaf.id").alias("leaf"), F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]),
                    lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("stop"))).alias("loss"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Turns of formatted conversations: tree, leaf, turns (role, text) and trained (texts under the mask)."""

    def plain(text: str) -> str:
        return re.sub(r"<\\(\\*)\|", r"<\1|", text)

    def plain_role(role: str) -> str:
        return re.sub(r"<\\(\\*)n", r"<\1n", plain(role.replace("<n", "\n")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for r in b.to_pylist():
                turns = [t[len(START):].partition("\n") for t in r["formatted"].split(END)[:-1]]
                rows.append({"tree": r["tree"], "leaf": r["leaf"],
                             "turns": [{"role": plain_role(role), "text": plain(text)} for role, _, text in turns],
                             "trained": [plain(r["formatted"][s["start"]:s["stop"]]) for s in r["loss"]]})
            yield pa.RecordBatch.from_pylist(rows, layout)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    layout = pa.schema([("tree", pa.int64()), ("leaf", pa.int64()), ("turns", pa.list_(turn)), ("trained", pa.list_(pa.string()))])
    return conversations.select("tree", "leaf", "formatted", "loss").mapInArrow(
        parse, "tree long, leaf long, turns array<struct<role string, text string>>, trained array<string>")
