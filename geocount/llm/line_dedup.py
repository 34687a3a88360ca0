"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join of lines.  A line's tokens are its runs of five
words (the whole line, if it is shorter), ordered from rare to common.  Two lines
with a Jaccard similarity of at least ``percent`` must share one of their
first, rarest tokens, so only lines that meet there, and whose lengths and
positions leave enough tokens to share, are compared in full.  A line goes if any
earlier line matches it.

Equal lines are gathered into one before the join.  Where many lines meet at a
token, each is first compared with the earliest and with its predecessor; only
lines that match neither are compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocount.llm.arrow_rows import add_columns, text_slices
from geocount.llm.rarity import rare_tokens, token_levels
from geocount.llm.stored import small_enough, stored
from geocount.llm.words import shingle_sets

#: Lines match when they share at least so many percent of their tokens.
PERCENT = 75
_LINES = "doc long, line_no int, n long, signature long, rare array<long>"


def _split(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts.fill_null(""), "\n")


def _rare_tokens(levels: np.ndarray, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line with words of the documents (doc, text)."""
    for part in (p for batch in batches for p in text_slices(batch, 1)):
        lines = _split(part.column(1))
        in_text = pc.list_value_length(lines).to_numpy()
        line_no = np.arange(in_text.sum()) - np.repeat(np.cumsum(in_text) - in_text, in_text)
        doc = part.column(0).take(pa.array(np.repeat(np.arange(len(lines)), in_text)))
        columns = [doc, pa.array(line_no.astype(np.int32)), *rare_tokens(shingle_sets(lines.flatten()), levels, percent)]
        rows = pa.RecordBatch.from_arrays(columns, names=["doc", "line_no", "n", "signature", "rare"])
        yield rows.filter(pc.greater(rows.column("n"), 0))


def _tokens(lines: pa.Array) -> list:
    """All tokens of every line."""
    sets = shingle_sets(lines)
    return [pa.ListArray.from_arrays(pa.array(sets.first.astype(np.int32)), pa.array(sets.hashes.astype(np.int64)))]


def _matching(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of pairs (doc, line_no, other_doc, other_line_no): the lines whose tokens are similar enough."""
    pairs = stored(pairs.distinct(), "line-pairs")
    places = pairs.select("doc", "line_no").union(pairs.select("other_doc", "other_line_no")).distinct()
    places = stored(places, "line-places")
    lines = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).join(small_enough(places), ["doc", "line_no"])
    added = T.StructType([T.StructField("tokens", T.ArrayType(T.LongType()))])
    tokens = stored(add_columns(lines, ["line"], lambda: _tokens, added, ["doc", "line_no"]), "line-tokens")
    other = tokens.toDF("other_doc", "other_line_no", "other_tokens")
    both = pairs.join(tokens, ["doc", "line_no"]).join(other, ["other_doc", "other_line_no"])
    shared = F.size(F.array_intersect("tokens", "other_tokens"))
    similar = 100 * shared >= percent * (F.size("tokens") + F.size("other_tokens") - shared)
    return stored(both.where(similar).select("doc", "line_no").distinct(), "similar-lines")


def repeated_lines(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT
) -> DataFrame:
    """Places (``doc``, ``line_no`` from 0) of all lines that an earlier line matches.

    Lines are ordered by document id and place.  Lines without words and
    documents without an id never match.  Rows that repeat an id count as one
    document whose lines lie at the same places.
    """
    texts = docs.select(docs[id_column].cast("long").alias("doc"), docs[text_column].alias("text")).where("doc is not null")
    levels = token_levels(texts, "text", lambda column: shingle_sets(_split(column).flatten()).hashes)
    lines = stored(texts.mapInArrow(partial(_rare_tokens, levels, percent), _LINES), "lines")
    equal = ["n", "signature"]
    place = F.struct("doc", "line_no")
    copied = lines.groupBy(*equal).agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    copied = small_enough(stored(copied, "copied-lines"))
    copies = stored(lines.select("doc", "line_no", *equal).join(copied, equal).where(place != F.col("first")).select("doc", "line_no"), "line-copies")

    kept = lines.join(copied, equal, "left").where(F.col("first").isNull() | (place == F.col("first")))
    postings = kept.select("doc", "line_no", "n", F.posexplode("rare").alias("at", "token"))
    meet = Window.partitionBy("token").orderBy("doc", "line_no")
    line = F.struct("doc", "line_no", "n", "at")
    met = postings.select(
        "*", F.row_number().over(meet).alias("place"), F.first(line).over(meet).alias("earliest"), F.lag(line).over(meet).alias("previous")
    )
    met = stored(met.where("place > 1"), "met-lines")

    def possible(other: str) -> Column:
        """Length filter, and position filter: all that two lines share comes at or after the first token they share.

        A similar pair passes at that token; where it fails is a later one, so every meeting is tested by itself.
        """
        n, at = F.col(f"{other}.n"), F.col(f"{other}.at")
        most = F.least(F.col("n") - F.col("at"), n - at)
        long_enough = 100 * F.least("n", n) >= percent * F.greatest("n", n)
        return long_enough & ((100 + percent) * most >= percent * (F.col("n") + n))

    def pairs(df: DataFrame, other: str) -> DataFrame:
        earlier = F.struct(f"{other}.doc", f"{other}.line_no") < F.struct("doc", "line_no")  # not the line itself in a repeated row
        return df.where(earlier & possible(other)).select(
            "doc", "line_no", F.col(f"{other}.doc").alias("other_doc"), F.col(f"{other}.line_no").alias("other_line_no")
        )

    verify = lambda p: _matching(p, texts, percent)
    near = verify(pairs(met, "earliest").union(pairs(met, "previous")))
    open_lines = met.where("place > 3").drop("earliest", "previous").join(small_enough(near), ["doc", "line_no"], "left_anti")
    between = met.select("token", F.col("place").alias("other_place"), line.alias("other"))
    rest = open_lines.join(between, "token").where(F.col("other_place") < F.col("place") - 1)
    return copies.union(near).union(verify(pairs(rest, "other"))).distinct()


def remove_repeated_lines(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT
) -> DataFrame:
    """All documents and columns, with repeated lines taken out of the text, and ``removed_lines``, their number.

    See :func:`repeated_lines` for what counts as repeated.  A text that loses
    all its lines becomes empty; null and empty texts stay.
    """
    places = repeated_lines(docs, id_column=id_column, text_column=text_column, percent=percent)
    removed = stored(places.groupBy("doc").agg(F.collect_set("line_no").alias("removed")), "removed-lines")
    names = [f"c{i}" for i in range(len(docs.columns))]
    numbered = docs.toDF(*names)
    doc, text = names[docs.columns.index(id_column)], names[docs.columns.index(text_column)]
    joined = numbered.join(small_enough(removed), F.col(doc) == F.col("doc"), "left")
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("removed", i))
    cleaned = F.when(F.col("removed").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    n_removed = F.coalesce(F.size("removed"), F.lit(0))
    columns = [cleaned if n == text else F.col(n) for n in names]
    n_removed = F.when(F.col("removed").isNull(), 0).otherwise(n_removed)
    return joined.select(*columns, n_removed).toDF(*docs.columns, "removed_lines")
