"""Reply trees as training conversations.

A tree's messages each name the message they answer.  Every leaf ends one
branch.  Branches are ranked by the mean score of their messages, and each
chosen branch becomes one formatted conversation in which control strings
inside texts are escaped, so that turns can be read back exactly.

Paths are enumerated by self-joins whose reach doubles: after k joins each
message knows its ancestor 2**k steps up, so a thread of a thousand replies
takes ten joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import written

TURN, END = "<|im_start|>", "<|im_end|>"
TREE = ["tree_id"]


def escaped(text: Column) -> Column:
    """`text` without any "<|": a backslash parts the two signs, one more where some stand already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """`role` on one line: backslashes doubled, newlines written as \\n."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _read_role(role: Column) -> Column:
    # A lone \n stands for a newline only where the backslashes before it pair up.
    newline = F.regexp_replace(unescaped(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(newline, F.lit("\\\\"), F.lit("\\"))


def branch_paths(messages: DataFrame) -> DataFrame:
    """tree_id, leaf_id, node_id and steps (0 at the leaf) for every message on every branch.

    `messages` has tree_id, node_id (unique in its tree) and parent_id, NULL
    at a root.  A parent that isn't there makes its answer a root.  Messages
    that only answer each other in a ring belong to no branch.
    """
    nodes = messages.select("tree_id", "node_id", "parent_id")
    parents = nodes.select("tree_id", F.col("parent_id").alias("node_id")).where("node_id is not null").distinct()
    leaves = nodes.join(parents, ["tree_id", "node_id"], "left_anti")
    known = nodes.select("tree_id", F.col("node_id").alias("up"))
    hops = nodes.select("tree_id", "node_id", F.col("parent_id").alias("up")).join(known, ["tree_id", "up"], "left_semi")
    paths = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("steps"))
    reach = 1
    hops = written(hops.select("tree_id", "node_id", "up"), "chat-hops")
    while not hops.isEmpty():
        farther = paths.join(hops, ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("node_id"), (F.col("steps") + reach).alias("steps")
        )
        paths = written(paths.unionByName(farther), "chat-paths")
        next_hops = hops.select("tree_id", F.col("node_id").alias("from_id"), F.col("up").alias("node_id"))
        hops = written(next_hops.join(hops, ["tree_id", "node_id"]).select("tree_id", F.col("from_id").alias("node_id"), "up"), "chat-hops")
        reach *= 2
        if reach > 1 << 40:
            raise ValueError("messages answer each other in a ring")
    return paths


def format_branches(messages: DataFrame, branches: int = 1, loss_role: str = "assistant") -> DataFrame:
    """The best `branches` branches of each tree, each as one conversation.

    `messages` has tree_id, node_id, parent_id, role, text and score; other
    columns are ignored.  NULL roles and texts are empty, a NULL score is 0.
    Returns tree_id, leaf_id, branch_rank (from 1; ties to the smaller
    leaf_id), branch_score and segments: pieces of text with a loss flag that
    make up the formatted conversation in order.
    """
    rows = messages.select(
        "tree_id", "node_id", "parent_id",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    paths = branch_paths(rows)
    scored = paths.join(rows.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
    scores = scored.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("branch_score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "leaf_id")
    chosen = scores.withColumn("branch_rank", F.row_number().over(best)).where(F.col("branch_rank") <= branches)
    texts = paths.join(chosen, ["tree_id", "leaf_id"]).join(rows.drop("score", "parent_id"), ["tree_id", "node_id"])
    turns = texts.groupBy("tree_id", "leaf_id", "branch_rank", "branch_score").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), "role", "text"))).alias("turns")
    )
    return turns.select(
        "tree_id", "leaf_id", "branch_rank", "branch_score",
        F.flatten(F.transform("turns", lambda t: _segments(t, loss_role))).alias("segments"),
    )


def _segments(turn: Column, loss_role: str) -> Column:
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.array(
        piece(F.concat(F.lit(TURN), _role(turn["role"]), F.lit("\n")), F.lit(False)),
        piece(escaped(turn["text"]), turn["role"] == loss_role),
        piece(F.lit(f"{END}\n"), F.lit(False)),
    )


def formatted(segments: Column) -> Column:
    """The whole conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(conversation: Column) -> Column:
    """Roles and texts, in order, of a formatted conversation."""
    turns = F.filter(F.split(conversation, r"<\|im_start\|>"), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            _read_role(F.substring_index(t, "\n", 1)).alias("role"),
            unescaped(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
