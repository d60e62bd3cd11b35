"""Training conversations from reply trees.

Messages answer each other and so form trees. Each path from a first message to
a message without replies is one possible conversation. Self-joins enumerate
the paths: in round r every message knows the one 2^r steps above it, so paths
of n messages need about log2(n) rounds. A tree's paths are ranked by the mean
score of their messages, and each chosen one is formatted as one text.

Each turn is written as ``<|role|>``, a line break, its text, ``<|end|>`` and a
line break. Inside roles and texts a backslash breaks up every string that
could be read as a control string, here or in other common templates, and
backslashes are doubled; ``read_back`` undoes both. ``loss_mask`` marks the
texts of assistant turns by start and length in code points.

Everything is made of DataFrame functions. Defined results: a null text or role
is empty. Messages with a null tree form one tree. A parent that does not exist counts as none. Messages that answer
each other in a circle, and replies to them, belong to no path. Equal scores
prefer the longer path, then the smaller last message.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stage

TURN_END = "<|end|>\n"
#: Places where a backslash goes: within ``<|``, ``|>``, ``<s>``, ``</s>``, ``<<SYS>>``, ``[INST]`` and the like.
CONTROL = r"<(?=\||/?s>|<?/?SYS>|</SYS>)|\|(?=>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    doubled = F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\")
    return F.regexp_replace(doubled, CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def linear_replies(turns: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """Messages of plain conversations, each answering the one before it.

    Returns ``tree``, ``node``, ``parent``, ``score``, ``role`` and ``text``.
    """
    place = F.row_number().over(Window.partitionBy(conversation).orderBy(*order)).cast("long")
    return (turns.select(F.col(conversation).alias("tree"), place.alias("node"), "role", "text")
            .withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0)))


def branches(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: ``tree``, ``leaf``, ``node`` and its distance ``up`` from the leaf."""
    nodes = messages.select("tree", "node").distinct()
    parents = messages.where("parent is not null").select("tree", "node", "parent").distinct()
    above = stage(parents.join(nodes.withColumnRenamed("node", "parent"), ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")), "replies")
    answered = above.select("tree", F.col("above").alias("node")).distinct()
    paths = stage(nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")), "paths")
    first = above
    left = above.count()
    for r in range(math.ceil(math.log2(left + 2)) + 1):
        if not left:
            return paths
        longer = paths.join(above, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), F.col("up") + 2**r)
        paths = stage(paths.union(longer), "paths")
        higher = above.withColumnRenamed("above", "middle").join(
            above.select("tree", F.col("node").alias("middle"), "above"), ["tree", "middle"])
        above = stage(higher.select("tree", "node", "above"), "replies")
        left = above.count()
    # Only circles are left: keep the paths that reach a first message.
    rooted = paths.join(first, ["tree", "node"], "left_anti").select("tree", "leaf").distinct()
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best ``per_tree`` paths of each tree as ``tree``, ``leaf``, ``formatted`` and ``loss_mask``."""
    messages = messages.withColumn("tree", F.struct("tree"))  # joins match a null within a struct
    paths = branches(messages)
    turns = paths.join(messages.select("tree", "node", "score", "role", "text"), ["tree", "node"])
    if per_tree is not None:
        ranked = turns.groupBy("tree", "leaf").agg(F.avg("score").alias("mean"), F.count("*").alias("turns"))
        best = Window.partitionBy("tree").orderBy(F.desc("mean"), F.desc("turns"), "leaf")
        chosen = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree).select("tree", "leaf", "rank")
        turns = turns.join(chosen, ["tree", "leaf"])
    head = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n"))
    written = turns.select("tree", "leaf", "up", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    length = F.char_length("head") + F.char_length("body") + len(TURN_END)
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.char_length("head"))
    mask = F.when(F.col("role") == "assistant", F.struct(F.col("start").cast("int").alias("start"), F.char_length("body").alias("length")))
    return (placed.groupBy("tree", "leaf")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("place"), F.concat("head", "body", F.lit(TURN_END)).alias("turn"), mask.alias("mask")))).alias("turns"))
            .select("tree.tree", "leaf", F.array_join("turns.turn", "").alias("formatted"),
                    F.filter("turns.mask", lambda m: m.isNotNull()).alias("loss_mask")))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|end\|>\n", -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring(t, F.lit(3), F.instr(t, "|>\n") - 3)).alias("role"),
        unescape(F.substring(t, F.instr(t, "|>\n") + 3, F.char_length(t))).alias("text")))


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss_mask, lambda m: unescape(F.substring(formatted, m["start"] + 1, m["length"]))), "")
