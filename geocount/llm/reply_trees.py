"""Conversations for training from trees of replies.

Every message names the one it replies to.  Repeated self-joins that double
their reach each time list the path from every leaf up to its root; the paths
of a tree are ranked by the scores of their messages, and each chosen path
becomes one formatted conversation with a mask of the text to learn from.

In a formatted conversation a turn is ``<|role|>``, a line break, its text,
``</s>`` and a line break.  Control strings inside a text get a backslash after
their first character, so a text can't open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.llm.stored import stored

LEARN_FROM = "assistant"
_END = "</s>\n"
#: What follows the first character and any backslashes of a control string: <| <s> </s> [INST] [/INST]
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def thread(turns: DataFrame, *, tree: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Messages of plain conversations, each replying to the one before it.

    Turns with equal numbers follow each other by role and text; null roles and
    texts count as empty, and null turns come first.
    """
    rows = turns.select(
        F.col(tree).alias("tree"), F.col(order).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    place = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "text")).cast("long")
    return rows.withColumn("node", place).select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def root_paths(messages: DataFrame) -> DataFrame:
    """Every message on the way from each leaf to its root: ``tree``, ``leaf``, ``node`` and ``above``, its distance from the leaf.

    A message whose parent is missing is a root.  Messages that reply to each
    other in a circle have no root and lie on no path.
    """
    same = lambda a, b: a.eqNullSafe(b)
    links = messages.select("tree", "node", "parent")
    parents = links.select(F.col("tree").alias("t"), F.col("node").alias("p")).distinct()
    known = links.join(parents, same(F.col("tree"), F.col("t")) & (F.col("parent") == F.col("p")), "left")
    known = stored(known.select("tree", "node", F.col("p").alias("parent")), "replies")
    replied = known.where("parent is not null").select(F.col("tree").alias("t"), F.col("parent").alias("p")).distinct()
    leaves = known.join(replied, same(F.col("tree"), F.col("t")) & (F.col("node") == F.col("p")), "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))
    jumps, reach = known.where("parent is not null"), 1
    n_messages = known.count()
    while reach <= n_messages and not jumps.isEmpty():
        up = jumps.select(F.col("tree").alias("t"), F.col("node").alias("from"), F.col("parent").alias("to"))
        higher = paths.join(up, same(F.col("tree"), F.col("t")) & (F.col("node") == F.col("from")))
        paths = stored(paths.union(higher.select("tree", "leaf", F.col("to"), F.col("above") + reach)), "paths")
        twice = jumps.join(up, same(F.col("tree"), F.col("t")) & (F.col("parent") == F.col("from")))
        jumps, reach = stored(twice.select("tree", "node", F.col("to").alias("parent")), "jumps"), 2 * reach
    roots = known.where("parent is null").select(F.col("tree").alias("t"), F.col("node").alias("root"))
    rooted = paths.join(roots, same(F.col("tree"), F.col("t")) & (F.col("node") == F.col("root")))
    rooted = rooted.select(F.col("tree").alias("rt"), F.col("leaf").alias("rl")).distinct()
    return paths.join(rooted, same(F.col("tree"), F.col("rt")) & (F.col("leaf") == F.col("rl")), "left_semi")


def format_trees(messages: DataFrame, *, branches: int | None = 1, learn_from: str = LEARN_FROM) -> DataFrame:
    """The best ``branches`` paths of every tree (all for None) as one formatted conversation each.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and
    ``score``; ids of nodes are unique within a tree.  Branches rank by the mean
    score of their messages (null counts as 0), longer and then lower leaves
    first where it is equal.  Returns ``tree``, ``leaf``, ``branch`` (rank from
    1), ``formatted`` and ``learn``, the spans (``start`` from 0 and ``length``,
    in characters) of the texts of the role ``learn_from``.
    """
    paths = root_paths(messages)
    texts = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text", "score")
    on = F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n"))
    head = F.concat(F.lit("<|"), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("|>\n"))
    turns = paths.join(texts, on).select(
        "tree", "leaf", "above", F.coalesce("score", F.lit(0.0)).alias("score"), head.alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"), (F.col("role") == learn_from).alias("learnt"),
    )
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))
    turn = F.concat("head", "body", F.lit(_END))
    start = F.sum(F.char_length(turn)).over(before) - F.char_length("body") - len(_END)
    span = F.when(F.col("learnt"), F.struct(F.col("start"), F.char_length("body").cast("long").alias("length")))
    placed = turns.withColumns({"start": start, "turn": turn})
    made = placed.groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"),
        F.count("*").alias("n"),
        F.sort_array(F.collect_list(F.struct("start", "turn"))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("learn"),
    )
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("n"), "leaf")
    ranked = made.withColumn("branch", F.row_number().over(best))
    chosen = ranked if branches is None else ranked.where(F.col("branch") <= branches)
    return chosen.select("tree", "leaf", "branch", F.array_join("turns.turn", "").alias("formatted"), "learn")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, _END), lambda t: t != "")

    def turn(t: Column) -> Column:
        role = F.substring_index(t, "|>\n", 1)
        text = F.substr(t, F.char_length(role) + 4)
        return F.struct(F.url_decode(F.substr(role, F.lit(3))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def read_learnt(formatted: Column, learn: Column) -> Column:
    """The text under the mask, without escapes, as an array."""
    return F.transform(learn, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
