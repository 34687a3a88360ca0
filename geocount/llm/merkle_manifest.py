"""A manifest that proves every document's part in a dataset: Merkle trees with a proof for each row.

The rows of a group (such as a source) are the leaves of one tree, in order; the
roots of all groups are the leaves of a last tree, whose root stands for the
dataset.  A node is the SHA-256 of up to ``fanout`` nodes below it.

Leaves are stored in aligned blocks of ``fanout ** 2``.  Blocks then swap roots
in rounds, as in a butterfly network: the first round joins ``fanout``
neighbouring blocks, the next one joins blocks from ``fanout`` such
neighbourhoods, and so on.  Each block hashes the node above for itself and
keeps what it received as the next step of its proof.  So when the last round
has found the root, every block holds its whole proof, and nothing has to be
sent back down the tree.  The steps inside a block are worked out last, as each
leaf is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.llm.stored import stored

#: Nodes below one node.
FANOUT = 16


def digest(*parts: Column) -> Column:
    """SHA-256 of texts one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The leaf of a row with these values: each as its length in UTF-8 bytes, a colon and its text; a null as ``-``."""
    text = lambda v: v.cast("string")
    return digest(*(F.coalesce(F.concat(F.octet_length(text(v)).cast("string"), F.lit(":"), text(v)), F.lit("-")) for v in values))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the dataset's root if either was changed."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's neighbours to those below the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _parents(nodes: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * fanout + 1, F.lit(fanout)), ""), 256))


def _step(nodes: Column, at: Column, fanout: int) -> Column:
    """The siblings of node ``at`` (from 0) among ``nodes``, left and right of it."""
    place = (at % fanout).cast("int")
    at = at.cast("int")
    return F.struct(
        F.array_join(F.slice(nodes, at - place + 1, place), "").alias("left"),
        F.array_join(F.slice(nodes, at + 2, fanout - 1 - place), "").alias("right"),
    )


def _in_blocks(leaves: DataFrame, block_size: int) -> DataFrame:
    """Number the leaves of each group in order and gather them in aligned blocks.

    ``leaves`` has ``group``, ``id``, ``leaf`` and ``kept``.  Rows are sorted over all
    tasks; a table of one row for each task and group gives each its first number,
    so a group may be larger than any task.
    """
    order = ["group", "id", "leaf"]
    sorted_rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows = stored(sorted_rows.withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    rows = sorted_rows.withColumn("part", F.shiftright("at", 33))  # the task that sorted the row
    parts = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("group").alias("of"), F.col("part").alias("of_part"), "first",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("group")).alias("total"),
    )
    placed = rows.join(parts, (F.col("part") == F.col("of_part")) & F.col("group").eqNullSafe(F.col("of")))
    place = F.col("at") - F.col("first") + F.col("before")
    leaf = F.struct(place.alias("place"), "id", "leaf", "kept")
    blocks = placed.groupBy("group", F.floor(place / block_size).alias("block"), "total")
    return blocks.agg(F.array_sort(F.collect_list(leaf)).alias("leaves"))


def _levels(fanout: int) -> Column:
    """Levels that a tree of ``total`` leaves has inside a block.  A tree of up to ``fanout`` leaves has one, of one leaf none."""
    return F.when(F.col("total") == 1, 0).when(F.col("total") <= fanout, 1).otherwise(2)


def _with_own_root(blocks: DataFrame, fanout: int) -> DataFrame:
    """Add each block's root, ``node``, and ``blocks``, how many its tree has."""
    nodes = blocks.withColumn("below", F.transform("leaves", lambda x: x["leaf"]))
    nodes = nodes.withColumn("above", _parents(F.col("below"), fanout))
    tops = F.array(F.col("below")[0], F.col("above")[0], _parents(F.col("above"), fanout)[0])
    return nodes.select(
        "group", "block", "total", F.ceil(F.col("total") / fanout**2).alias("blocks"), F.get(tops, _levels(fanout)).alias("node"), "leaves"
    )


def _with_own_steps(blocks: DataFrame, fanout: int, carried: list[str]) -> DataFrame:
    """A row for each leaf with the part of its proof inside its block, ``proof``, and the block's columns ``carried``.

    Proofs take many times the space of their leaves.  So they are neither stored nor
    shuffled, and never exist for more than one run of ``fanout`` leaves at once.
    """
    above = _parents(F.transform("leaves", lambda x: x["leaf"]), fanout)
    runs = F.transform(
        F.sequence(F.lit(0), F.size("above") - 1),
        lambda i: F.struct(F.slice("leaves", i * fanout + 1, F.lit(fanout)).alias("run"), _step(F.col("above"), i, fanout).alias("second")),
    )
    runs = blocks.withColumn("above", above).select(*carried, _levels(fanout).alias("levels"), F.inline(runs))
    runs = runs.withColumn("below", F.transform("run", lambda x: x["leaf"]))
    steps = lambda i: F.slice(F.array(_step(F.col("below"), i, fanout), F.col("second")), F.lit(1), F.col("levels"))
    leaves = F.transform("run", lambda x, i: F.struct(x["id"].alias("id"), x["leaf"].alias("leaf"), x["kept"].alias("kept"), steps(i).alias("proof")))
    return runs.select(*carried, F.inline(leaves))


def _swap(blocks: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: blocks that hold nodes of ``span`` blocks each learn their siblings' nodes and hash the node above.

    A block meets the blocks with its own place in the neighbouring spans.  The last
    span of a tree may be short; its blocks then also answer for the missing places.
    """
    nodes = F.ceil(F.col("blocks") / span)
    number, place = F.floor(F.col("block") / span), F.col("block") % span
    present = F.least(F.lit(span).cast("long"), F.col("blocks") - number * span)
    places = F.when(nodes > 1, F.sequence(place, F.lit(span - 1).cast("long"), present)).otherwise(F.array(place))
    sent = blocks.select("*", number.alias("number"), F.posexplode(places).alias("copy", "place"))
    met = Window.partitionBy("group", F.floor(F.col("number") / fanout), "place")
    received = F.transform(F.array_sort(F.collect_list(F.struct("number", "node")).over(met)), lambda x: x["node"])
    met_rows = sent.withColumn("received", received).where("copy = 0")
    above = F.sha2(F.array_join("received", ""), 256)
    return met_rows.select(
        "group", "block", "blocks",
        F.when(nodes > 1, above).otherwise(F.col("node")).alias("node"),
        F.when(nodes > 1, F.array_append("proof", _step(F.col("received"), F.col("number") % fanout, fanout))).otherwise(F.col("proof")).alias("proof"),
    )


def _grow(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Trees over ``leaves``: the stored blocks of leaves, and each block's root and proof."""
    blocks = stored(_with_own_root(_in_blocks(leaves, fanout**2), fanout), "blocks")
    no_steps = F.array().cast("array<struct<left: string, right: string>>")
    roots = blocks.select("group", "block", "blocks", "node", no_steps.alias("proof"))
    span, most = 1, blocks.agg(F.max("blocks")).first()[0] or 0
    while span < most:
        roots = _swap(roots, span, fanout)
        span *= fanout
    return blocks, stored(roots, "roots")


def build_manifest(
    docs: DataFrame, leaf: Column, *, id_column: str = "doc_id", group_column: str = "source", keep: list[Column] = (), fanout: int = FANOUT
) -> DataFrame:
    """``id``, ``leaf``, ``subroot`` of its group, ``root`` of the dataset and ``proof`` for every row, and ``kept``, a struct of ``keep``.

    ``leaf`` is a digest of the row, such as :func:`leaf_digest` of its columns.  In a
    group leaves ascend by id; groups ascend by the bytes of their name.  Null ids
    and the null group come first.  Rows that repeat an id are leaves of their own,
    in the order of their digests.  The proof lists, for every level, the digests
    left and right of the node on the way up.  An empty table has no rows here.
    """
    kept = F.struct(F.lit(True).alias("row"), *keep)
    leaves = docs.select(F.col(group_column).alias("group"), F.col(id_column).alias("id"), leaf.alias("leaf"), kept.alias("kept"))
    blocks, roots = _grow(stored(leaves, "leaves"), fanout)

    groups = roots.where("block = 0").select(F.lit(0).alias("group"), F.col("group").alias("id"), F.col("node").alias("leaf"), F.lit(None).alias("kept"))
    group_blocks, top = _grow(groups, fanout)
    top = _with_own_steps(group_blocks, fanout, ["block"]).join(top.select("block", "node", F.col("proof").alias("upper")), "block")
    top = top.select(F.col("id").alias("of"), F.col("node").alias("root"), F.concat("proof", "upper").alias("to_root"))

    proven = roots.join(top, F.col("group").eqNullSafe(F.col("of"))).select(
        F.col("group").alias("of"), F.col("block").alias("of_block"), F.col("node").alias("subroot"), "root", F.concat("proof", "to_root").alias("upper")
    )
    rows = blocks.select("group", "block", "total", "leaves").join(proven, (F.col("block") == F.col("of_block")) & F.col("group").eqNullSafe(F.col("of")))
    return _with_own_steps(rows, fanout, ["subroot", "root", "upper"]).select(
        "id", "leaf", "subroot", "root", F.concat("proof", "upper").alias("proof"), "kept"
    )
