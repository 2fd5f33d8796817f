"""Reply trees as training conversations: choose root-to-leaf paths by score and format them.

Every message names the message that it answers.  Self-joins that double their reach in each round
give every message its depth and the summed score of its path; the leaves are ranked by mean path
score, and the chosen leaves' paths are read off the same join tables.  Each path becomes one text
with marked turns, together with the spans that a loss mask covers.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def conversation_nodes(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as trees in which each row answers the one before.

    Rows with the same turn, repeated ones included, follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("node_id"), "role", "text").select(
        "*", F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"), F.lit(0.0).alias("score"))


def best_paths(nodes: DataFrame, paths: int = 1) -> DataFrame:
    """The messages on the ``paths`` best root-to-leaf paths of each conversation.

    ``nodes`` has conv_id, node_id (unique in its conversation), parent_id, score, role and text.
    A message whose parent is null or absent is a root; a null score counts as 0; messages that
    answer each other in a circle are on no path.  Equal paths are ranked by their leaf's id.
    Returns conv_id, path (1 is the best), place (0 is the root), role and text.
    """
    me = F.struct("conv_id", "node_id")
    named = nodes.select(me.alias("me"), F.struct("conv_id", F.col("parent_id").alias("node_id")).alias("up"),
                         F.coalesce("score", F.lit(0.0)).alias("total"), "role", "text", "parent_id")
    known = named.select(F.col("me").alias("up"), F.lit(True).alias("known"))
    named = named.join(known, "up", "left").withColumn("up", F.when(F.col("known"), F.col("up"))).drop("known").checkpoint()
    jumps = named.select("me", "up", F.lit(1).cast("long").alias("steps"), "total")
    reach = []
    for _ in range(nodes.count().bit_length() + 1):
        open_ = jumps.where(F.col("up").isNotNull())
        reach.append(open_.select("me", "up"))
        if open_.isEmpty():
            break
        above = jumps.select(F.col("me").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("total").alias("plus"))
        moved = open_.join(above, "up").select("me", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
                                               (F.col("total") + F.col("plus")).alias("total"))
        jumps = moved.unionByName(jumps.where(F.col("up").isNull())).checkpoint()
    ended = jumps.where(F.col("up").isNull())
    leaves = ended.join(named.select(F.col("up").alias("me")).distinct(), "me", "left_anti")
    ranked = leaves.withColumn("path", F.row_number().over(Window.partitionBy("me.conv_id").orderBy(
        F.desc(F.col("total") / F.col("steps")), "me.node_id")))
    chosen = ranked.where(F.col("path") <= paths).select("me", "path", (F.col("steps") - 1).alias("place"))
    for k in reversed(range(len(reach))):
        at = lambda node, place: F.struct(node.alias("me"), place.alias("place"))
        both = F.array(at(F.col("me"), F.col("place")), F.when(F.col("up").isNotNull(), at(F.col("up"), F.col("place") - 2**k)))
        chosen = chosen.join(reach[k], "me", "left").select("path", F.explode(F.array_compact(both)).alias("at")).select("at.*", "path")
        if k % 4 == 0:
            chosen = chosen.checkpoint()
    return chosen.join(named, "me").select("me.conv_id", "path", "place", "role", "text")


def escaped(text: Column) -> Column:
    """Text in which no turn mark can occur; ``unescaped`` turns it back."""
    out = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(out, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


def formatted(messages: DataFrame) -> DataFrame:
    """One text per path, and the code points in it that are trained on: the assistant's texts.

    Returns conv_id, path, conversation and loss_spans (start from 0, length).  A null role or text
    is empty.
    """
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    turns = messages.select("conv_id", "path", "place", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    before = Window.partitionBy("conv_id", "path").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(TURN_END)
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    turn = F.struct("place", F.concat("head", "body", F.lit(TURN_END)).alias("turn"))
    return placed.groupBy("conv_id", "path").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(turn)), lambda t: t["turn"]), "").alias("conversation"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))


def turns_in(conversation: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    parts = (x.removeprefix(TURN_START).split("\n", 1) for x in conversation.split(TURN_END)[:-1])
    return [(unescaped(role), unescaped(text)) for role, text in parts]


def trained_text(conversation: str, spans: list[tuple[int, int]]) -> str:
    """All text under the loss mask."""
    return "".join(unescaped(conversation[start:start + length]) for start, length in spans)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations, read the result back and return its counts and digests."""
    found = formatted(best_paths(conversation_nodes(conversations)))

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(texts, spans, strict=True):
            turns = turns_in(text)
            loss = trained_text(text, [(x["start"], x["length"]) for x in places])
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                         hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return found.select("conv_id", read_back("conversation", "loss_spans").alias("read")).select("conv_id", "read.*")
