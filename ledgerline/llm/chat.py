"""Conversations for training from trees of replies.

A tree holds every answer that was given to a message. Each way from its root to a leaf is one
conversation; the ways are found by joins that double their reach, so long threads take few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

#: Marks of the template. Texts never hold them, for ``<|`` is written with a backslash inside.
START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def reply_paths(nodes: DataFrame) -> DataFrame:
    """Every message on the way from each leaf to its root: tree, leaf, id and height above the leaf.

    ``nodes`` has tree, id and parent (null for a root), each id once a tree. A parent that doesn't
    exist makes its reply a root. Messages that reply to each other in a ring lie on no way.
    """
    shared_dir(nodes.sparkSession)
    known = nodes.select("tree", F.col("id").alias("parent"))
    jumps = nodes.join(known, ["tree", "parent"], "left_semi").select("tree", "id", F.col("parent").alias("up")).checkpoint()
    leaves = nodes.select("tree", "id").join(jumps.select("tree", F.col("up").alias("id")), ["tree", "id"], "left_anti")
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("height")).checkpoint()
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < largest:
        # Every message of a way is found once, so ways that have reached their root cost nothing more.
        above = paths.join(jumps, ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), (F.col("height") + step).alias("height")).checkpoint()
        further = jumps.select("tree", F.col("id").alias("up"), F.col("up").alias("top"))
        jumps = jumps.join(further, ["tree", "up"]).select("tree", "id", F.col("top").alias("up")).checkpoint()
        if above.isEmpty():
            break
        paths = paths.unionByName(above)
        step *= 2
    return paths.join(jumps.select("tree", F.col("id").alias("leaf")), ["tree", "leaf"], "left_anti")


def format_conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One row per chosen way through a tree: tree, leaf, score, text and loss.

    ``messages`` has tree, id, parent, role, text and score. The ``best`` ways of each tree by the sum
    of their scores are kept, ties by leaf; without ``best`` all are. ``loss`` lists the spans of
    ``text`` (code points, end exclusive) that hold an assistant's words. Null roles and texts count
    as empty and null scores as 0. Of messages with the same id in a tree one stays, the first by
    parent, role and text. Control strings inside a text are escaped; ``read_turns`` gives them back.
    """
    whole = F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    once = messages.groupBy("tree", "id").agg(F.min(whole).alias("m")).select("tree", "id", "m.*")
    paths = reply_paths(once.select("tree", "id", "parent"))
    turns = paths.join(once.select("tree", "id", "role", "text", "score"), ["tree", "id"])
    if best is not None:
        scores = turns.groupBy("tree", "leaf").agg(F.sum("score").alias("total"))
        rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf"))
        turns = turns.join(scores.withColumn("rank", rank).where(F.col("rank") <= best).select("tree", "leaf"), ["tree", "leaf"])
    turn = F.struct((-F.col("height")).alias("place"), "role", "text")
    ways = turns.groupBy("tree", "leaf").agg(F.sum("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
    role = lambda t: F.replace(escape(t["role"]), F.lit("\n"), F.lit("<\\:|"))
    parts = F.transform("turns", lambda t: F.struct(F.concat(F.lit(START), role(t), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn")))

    def mark(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        end = start + F.length(part["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        loss = F.when(part["learn"], F.array_append(done["loss"], span)).otherwise(done["loss"])
        return F.struct((end + len(END)).alias("at"), loss.alias("loss"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("loss"))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    ways = ways.select("tree", "leaf", "score", parts.alias("parts"))
    return ways.select("tree", "leaf", "score", text.alias("text"), F.aggregate("parts", none, mark, lambda done: done["loss"]).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda t: t != "")

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        said = F.substring(turn, F.length(role) + 2, F.length(turn))
        role = F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit("<\\:|"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return F.transform(turns, read)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, all read back from its text and loss spans.

    ``conversations`` has conv_id, turn, role and text; each row answers the one before it.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select(F.col("conv_id").alias("tree"), place.alias("id"), "role", "text", F.lit(0.0).alias("score"))
    formatted = format_conversations(rows.withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)))
    learned = F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["end"] - s["start"])))
    read = formatted.select("tree", "text", read_turns(F.col("text")).alias("turns"), F.array_join(learned, "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
