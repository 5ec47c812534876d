"""Turn reply trees into training conversations.

Messages point to the message they answer.  Each leaf of a tree ends one path
from the root.  Self-joins that double the distance to an ancestor each time
enumerate all paths in a number of steps that grows with the logarithm of the
longest.  The best-scored paths of every tree are written out by a template::

    <|im_start|>role
    text<|im_end|>

Inside roles and texts a backslash is put before every backslash and between
``<`` and ``|``, so control strings there stay text, and ``unescape`` restores
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagwatch.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _keyed(messages: DataFrame) -> DataFrame:
    """``messages`` with ``tree`` inside a structure, so that messages without a tree also match in joins."""
    return messages.withColumn("tree", F.struct(F.col("tree").alias("name")))


def reply_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """``tree``, ``path`` (its leaf), ``path_rank``, ``depth`` (0 for the leaf) and ``id`` for the ``best`` paths of each tree.

    ``messages(tree, id, parent, score)``; ids are unique within a tree.  A
    parent that is null or unknown makes a root.  Paths rank by their mean score
    (null: 0), ties by the smaller leaf.  Messages that answer each other in a
    circle have no root and belong to no path, like those without an id.  A null
    tree is a tree of its own.
    """
    return _paths(_keyed(messages), best).withColumn("tree", F.col("tree.name"))


def _paths(messages: DataFrame, best: int) -> DataFrame:
    nodes = messages.select("tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("id").alias("parent"))
    jumps = [stored(nodes.join(known, ["tree", "parent"]).select("tree", "id", F.col("parent").alias("to")), "jumps")]
    longest = max(nodes.count(), 1).bit_length()
    while not jumps[-1].isEmpty() and len(jumps) <= longest:
        last = jumps[-1]
        further = last.alias("a").join(last.alias("b"), (F.col("a.tree") == F.col("b.tree")) & (F.col("a.to") == F.col("b.id")))
        jumps.append(stored(further.select("a.tree", "a.id", "b.to"), "jumps"))
    answered = jumps[0].select("tree", F.col("to").alias("id"))
    leaves = nodes.join(answered, ["tree", "id"], "left_anti").join(jumps[-1], ["tree", "id"], "left_anti")
    paths = leaves.select("tree", F.col("id").alias("path"), F.lit(0).cast("long").alias("depth"), "id")
    for step in range(len(jumps) - 2, -1, -1):
        onward = paths.join(jumps[step], ["tree", "id"]).select("tree", "path", F.col("depth") + (1 << step), F.col("to").alias("id"))
        paths = stored(paths.union(onward), "paths")
    ranks = (
        paths.join(nodes.select("tree", "id", "score"), ["tree", "id"])
        .groupBy("tree", "path")
        .agg(F.avg("score").alias("path_score"))
        .withColumn("path_rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("path_score"), "path")))
        .where(F.col("path_rank") <= best)
    )
    return paths.join(ranks, ["tree", "path"])


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """``tree``, ``path``, ``formatted`` and ``loss_spans`` for the ``best`` paths of each tree.

    ``messages`` also has ``role`` and ``text`` (null: empty).  ``loss_spans``
    are start and end, in code points of ``formatted``, of each assistant's
    text.  A message shared by several paths is in the loss of the best only.
    A null tree is a tree of its own.
    """
    messages = stored(_keyed(messages), "messages")
    head = F.concat(F.lit(START), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    turns = messages.select(
        "tree", "id", F.col("role") == "assistant", head, F.concat(escape(F.coalesce("text", F.lit(""))), F.lit(END), F.lit("\n"))
    ).toDF("tree", "id", "learnt", "head", "body")
    so_far = Window.partitionBy("tree", "path").orderBy(F.desc("depth"))
    first_use = F.col("path_rank") == F.min("path_rank").over(Window.partitionBy("tree", "id"))
    placed = (
        _paths(messages, best)
        .join(turns, ["tree", "id"])
        .withColumn("first_use", first_use)
        .withColumn("end", F.sum((F.length("head") + F.length("body")).cast("long")).over(so_far))
    )
    text_end = F.col("end") - len(END) - 1
    span = F.struct((F.col("end") - F.length("body")).alias("start"), text_end.alias("end"))
    return (
        placed.groupBy("tree", "path")
        .agg(
            F.sort_array(F.collect_list(F.struct("end", F.concat("head", "body").alias("turn")))).alias("turns"),
            F.sort_array(F.collect_list(F.when(F.col("learnt") & F.col("first_use"), span))).alias("loss_spans"),
        )
        .select(F.col("tree.name").alias("tree"), "path", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""
    header = r"(?s)^<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*)$"
    turns = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.regexp_extract(t, header, 1)).alias("role"), unescape(F.regexp_extract(t, header, 2)).alias("text")
        ),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
