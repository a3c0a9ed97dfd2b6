"""Conversations from trees of replies.

A prompt may have several answers, each answered again: the turns form a tree,
and every path from the first turn to a last one is a possible conversation.
The best branches of each tree are picked by score and written out as one
training text each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.llm.tables import Steps

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Write '<|' so that no text can hold a control string; ``unescape`` gives the text back."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("<\\\\"), F.lit("<\\"))


def _branches(nodes: DataFrame, steps: Steps) -> tuple[list[DataFrame], DataFrame]:
    """Ancestors at a distance of 1, 2, 4, ... turns, one table each, and the summed score of every path from a root.

    Each self-join doubles the distance, so a tree of any depth takes log2(depth) joins.
    Turns on a cycle, or below one, never reach a root and drop out.
    """
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    at = nodes.select("tree", "node", "parent", "score").join(known, ["tree", "parent"], "left")
    at = steps.save(
        at.select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("turns")), "above"
    )
    levels, finished = [], at.where("up IS NULL")
    for _ in range(at.count().bit_length() + 1):
        # Only turns that have not reached their root go on.
        going = at.where("up IS NOT NULL")
        if going.isEmpty():
            break
        levels.append(going.select("tree", "node", "up"))
        higher = going.unionByName(finished).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("turns").alias("further")
        )
        at = steps.save(
            going.join(higher, ["tree", "up"]).select(
                "tree",
                "node",
                F.col("next").alias("up"),
                (F.col("score") + F.col("more")).alias("score"),
                (F.col("turns") + F.col("further")).alias("turns"),
            ),
            "above",
        )
        finished = finished.unionByName(at.where("up IS NULL"))
    return levels, finished


def format_reply_trees(nodes: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of each tree, each formatted as one conversation.

    ``nodes`` has ``tree``, ``node`` and ``parent`` (integers), ``role``, ``text`` and
    ``score``. Branches rank by the mean score of their turns; ties go to the smaller
    last node. Returned per branch: ``tree``, ``leaf``, ``score``, ``formatted`` and
    ``loss``. ``formatted`` holds a block per turn; ``loss`` has an entry per block that
    says where in it (``start``, counted from 0, and ``length`` in characters) lies the
    text to learn from, which is that of the role LEARNED_ROLE.

    Null roles and texts are empty, and a null score is 0. A turn whose parent is null
    or missing starts its tree. Of rows with the same tree and node, the smallest by
    parent, role and text counts. Rows without tree or node drop out, as do turns on a
    cycle. Other columns are not read.
    """
    steps = Steps(nodes, "reply-trees")
    content = F.struct(
        F.col("parent").cast("long").alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    nodes = steps.save(
        nodes.where("tree IS NOT NULL AND node IS NOT NULL")
        .groupBy(F.col("tree").cast("long").alias("tree"), F.col("node").cast("long").alias("node"))
        .agg(F.min(content).alias("turn"))
        .select("tree", "node", "turn.*"),
        "nodes",
    )
    levels, paths = _branches(nodes, steps)
    leaves = paths.join(nodes.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "node"))
    chosen = leaves.select("tree", "node", (F.col("score") / F.col("turns")).alias("score")).withColumn("rank", rank).where(F.col("rank") <= best)

    # The longest jumps come first, so a path's turns double with every join and short paths stay short until the last ones.
    path = steps.save(chosen.select("tree", F.col("node").alias("leaf"), "score", "node", F.lit(0).cast("long").alias("above")), "path")
    for k, level in reversed(list(enumerate(levels))):
        jumped = path.join(level, ["tree", "node"]).select("tree", "leaf", "score", F.col("up").alias("node"), (F.col("above") + 2**k).alias("above"))
        path = path.unionByName(steps.save(jumped, "path"))
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<\\n"))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    learned = F.col("role") == LEARNED_ROLE
    turns = path.join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree",
        "leaf",
        "score",
        F.struct(
            (-F.col("above")).alias("place"),
            F.concat(head, escape(F.col("text")), F.lit(TURN_END + "\n")).alias("block"),
            F.struct(
                F.when(learned, F.length(head)).otherwise(0).alias("start"),
                F.when(learned, F.length(escape(F.col("text")))).otherwise(0).alias("length"),
            ).alias("loss"),
        ).alias("turn"),
    )
    return (
        turns.groupBy("tree", "leaf", "score")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("tree", "leaf", "score", F.array_join("turns.block", "").alias("formatted"), F.col("turns.loss").alias("loss"))
    )


def read_turns(conversations: DataFrame) -> DataFrame:
    """Add what the output says: ``turns`` (role and text of each) and ``learned`` (all text under the loss mask)."""
    blocks = F.slice(F.split("formatted", f"(?<={TURN_END.replace('|', '[|]')}\n)"), 1, F.size("loss"))
    head, tail = len(TURN_START), len(TURN_END) + 1

    def turn(block: Column) -> Column:
        role = F.substring_index(F.substring(block, F.lit(head + 1), F.length(block)), "\n", 1)
        before = F.length(role) + (head + 1)
        return F.struct(
            unescape(F.replace(role, F.lit("<\\n"), F.lit("\n"))).alias("role"),
            unescape(F.substring(block, before + 1, F.length(block) - before - tail)).alias("text"),
        )

    def under_mask(block: Column, mask: Column) -> Column:
        return unescape(F.substring(block, mask["start"] + 1, mask["length"]))

    return (
        conversations.withColumn("blocks", blocks)
        .withColumn("turns", F.transform("blocks", turn))
        .withColumn("learned", F.array_join(F.zip_with("blocks", "loss", under_mask), ""))
        .drop("blocks")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations (``conv_id``, ``turn``, ``role``, ``text``) and describe each from its formatted text.

    A conversation is a tree with one branch: each turn answers the one before it, by
    ``turn``, then role and text. Returned: ``conv_id``, ``n_turns``, ``turns_sha256``
    (role and text of every turn, a line feed after each), ``loss_chars``,
    ``loss_sha256`` (all text to learn from, in order) and ``formatted_chars``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nodes = conversations.withColumn("node", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_turns(format_reply_trees(nodes)).select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
