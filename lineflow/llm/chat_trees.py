"""Chat training text from reply trees.

A tree's root-to-leaf paths are enumerated by self-joins of its reply links,
ranked by score, and each chosen path becomes one formatted conversation::

    <|turn|>user<|text|>How are you?<|end|><|turn|>assistant<|text|>Fine.<|end|>

Control strings start with ``<|``.  Inside roles and texts that start is
escaped with a backslash, so no content can imitate a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.session import freeze

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MAX_DOUBLINGS = 40


def escape(text: Column) -> Column:
    """Add a backslash to every ``<|``, also to one that already has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chain_replies(turns: DataFrame) -> DataFrame:
    """Conversations as reply trees: every row answers the one before it.

    Takes ``conv_id``, ``turn``, ``role``, ``text``; rows are ordered by turn
    (null first), then role and text, so repeated turns are all kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select("conv_id", "turn", "role", "text")
            .withColumn("node", F.row_number().over(order).cast("long"))
            .select("conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def reply_paths(nodes: DataFrame) -> DataFrame:
    """All root-to-leaf paths as rows (conv_id, leaf, node, height above the leaf).

    The links are joined with themselves, which doubles the reach of a link
    each time: a tree of depth d takes log2(d) joins.  A node whose parent is
    missing is a root.  Replies in a circle raise an error.
    """
    # A null conv_id is a conversation of its own; joins need a plain key for it.
    links = nodes.select("conv_id", "node", "parent")
    ups = freeze(links.filter("parent is not null").join(
        links.select(F.col("conv_id").alias("c"), F.col("node").alias("n")),
        F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("parent") == F.col("n")), "left_semi"))
    answered = ups.select(F.col("conv_id").alias("c"), F.col("parent").alias("n"))
    paths = freeze(links.join(
        answered, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("node") == F.col("n")), "left_anti")
        .select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")))
    for doubling in range(MAX_DOUBLINGS):
        if ups.isEmpty():
            return paths
        above = ups.select(F.col("conv_id").alias("c"), F.col("node").alias("n"), F.col("parent").alias("up"))
        same_tree = F.col("conv_id").eqNullSafe(F.col("c"))
        paths = freeze(paths.unionByName(
            paths.join(above, same_tree & (F.col("node") == F.col("n")))
            .select("conv_id", "leaf", F.col("up").alias("node"), (F.col("height") + 2 ** doubling).alias("height"))))
        ups = freeze(ups.join(above, same_tree & (F.col("parent") == F.col("n")))
                     .select("conv_id", "node", F.col("up").alias("parent")))
    raise ValueError("replies form a circle")


def format_trees(nodes: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The ``branches`` best-scored paths of each tree, one formatted conversation each.

    Takes ``conv_id``, ``node`` (unique in its tree), ``parent``, ``role``,
    ``text`` and ``score``; a path's score is the sum of its nodes' (null
    counts 0), ties go to the smaller leaf.  Returns conv_id, leaf, score,
    formatted and loss_mask: the [start, end) code point ranges of the texts
    by ``trained_role``.  Null roles and texts are empty.
    """
    right = nodes.select(F.col("conv_id").alias("c"), F.col("node").alias("n"), "role", "text",
                         F.coalesce("score", F.lit(0.0)).alias("node_score"))
    steps = reply_paths(nodes).join(right, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("node") == F.col("n")))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    body = escape(F.coalesce("text", F.lit("")))
    path = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("height"))
    steps = (steps.select("conv_id", "leaf", "height", "node_score", (F.col("role") == trained_role).alias("trained"),
                          head.alias("head"), body.alias("body"))
             .withColumn("end", F.sum(F.length("head") + F.length("body") + len(END)).over(path) - len(END))
             .withColumn("start", F.col("end") - F.length("body")))
    turn = F.struct((-F.col("height")).alias("at"), F.concat("head", "body", F.lit(END)).alias("piece"),
                    "trained", "start", "end")
    ranked = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")
    return (steps.groupBy("conv_id", "leaf")
            .agg(F.sum("node_score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= branches)
            .select("conv_id", "leaf", "score", F.array_join("turns.piece", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["trained"]),
                                lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
                    .alias("loss_mask")))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = (piece.removesuffix(END).split(TEXT, 1) for piece in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, text in turns]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, digests of all text and of the text under the loss mask."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, mask in zip(batch["conv_id"], batch["formatted"], batch["loss_mask"]):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                trained = "".join(unescape(text[span["start"]:span["end"]]) for span in mask)
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(trained),
                             hashlib.sha256(trained.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"]).astype({"conv_id": "Int64"})

    return formatted.select("conv_id", "formatted", "loss_mask").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
