"""Near-duplicate documents by an exact join in the metric space of Jaccard distances.

A document is the set of its five-word shingles.  Most documents share nothing,
at the largest distance of all, where no pivot can tell them apart; so pivots
are drawn among documents that share one of their rarest shingles, which two
similar documents always do:

1. Documents with equal sets become one.
2. Documents that meet at a rare shingle form a region around their first, the
   pivot.  Each document is compared exactly with the pivot it shares most with.
   What lies within the wanted distance of one pivot is connected through it.
3. The regions are joined again with what is known now: pairs that are connected
   already are left out, and so are pairs whose distances to a common pivot differ
   by more than the wanted distance, by the triangle inequality.  First the
   remaining pivots are compared, then, in the regions that still hold several
   groups, the documents themselves.  Parity bits of the sets, which bound the
   distance from below, leave few pairs to compare in full.

No link between different groups is lost, and large groups of copies cost a
comparison or two for each document instead of one for each pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocount.llm.arrow_rows import add_columns
from geocount.llm.components import components
from geocount.llm.rarity import rare_tokens, token_levels
from geocount.llm.stored import rows_of, small_enough, stored, stored_alone
from geocount.llm.words import Words, shingle_sets

#: Similar documents share at least so many percent of their shingles.
PERCENT = 75
#: Each shingle that only one of two sets has changes one of so many parity bits, so the bits that differ bound the distance.
PARITY_BITS = 512


def _rare_shingles(levels: np.ndarray, percent: int, texts: pa.Array) -> list:
    """Size, signature, rarest shingles and parity bits of every text."""
    sets = shingle_sets(texts)
    return [*rare_tokens(sets, levels, percent), _parities(sets)]


def _parities(sets: Words) -> pa.Array:
    """For each set and bit, whether an odd number of shingles fall on the bit."""
    rows = len(sets.first) - 1
    places = sets.rows() * PARITY_BITS + (sets.hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(places, minlength=rows * PARITY_BITS) % 2).astype(np.uint8)
    words = np.packbits(odd).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * (PARITY_BITS // 64)), pa.array(words))


def _shared(texts: pa.Array, others: pa.Array) -> list:
    """Sizes of intersection and union of the sets of two texts."""
    a, b = shingle_sets(texts), shingle_sets(others)
    shared = [
        len(np.intersect1d(a.hashes[a.first[i] : a.first[i + 1]], b.hashes[b.first[i] : b.first[i + 1]], assume_unique=True))
        for i in range(len(texts))
    ]
    both = np.array(shared, dtype=np.int64)
    return [pa.array(both), pa.array(np.diff(a.first) + np.diff(b.first) - both)]


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """How many shingles stored pairs (doc, other) have in ``both`` and in ``either``, read from whole texts (doc, text)."""
    return stored_alone(lambda: _compared(pairs, texts), "compared-pairs")


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    needed = stored(pairs.select("doc").union(pairs.select("other")).distinct(), "compared-documents")
    found = rows_of(texts, needed, "compared-texts")
    others = small_enough(stored(pairs.select(F.col("other").alias("doc")).distinct(), "compared-others"))
    others = found.join(others, "doc", "left_semi").toDF("other", "other_text")
    both = found.join(small_enough(pairs), "doc").join(others, "other")
    added = T.StructType([T.StructField("both", T.LongType()), T.StructField("either", T.LongType())])
    compared = add_columns(both, ["text", "other_text"], lambda: _shared, added, ["doc", "other"])
    best = F.max(F.struct(F.col("both") / F.col("either"), "both", "either")).alias("m")
    return compared.groupBy("doc", "other").agg(best).select("doc", "other", "m.both", "m.either")


def _open_pairs(met: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of region members that may be similar and aren't connected yet.

    Members connected with their region's pivot need no comparison among themselves,
    so only the others are joined with the whole region.  All that two sets share
    comes at or after their first common shingle in the order of rarity, so the
    shorter rest from there on bounds it; documents around one common passage are
    told apart by this alone.
    """
    labels = small_enough(groups)
    of = lambda side: labels.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
    members = met.select("token", "place", "doc", "n", "at", F.col("pivot.doc").alias("pivot"))
    members = members.join(of("doc"), "doc", "left").join(of("pivot"), "pivot", "left").select(
        "token", "place", "doc", "n", "at",
        F.coalesce("doc_group", "doc").alias("group"), F.coalesce("pivot_group", "pivot").alias("pivot_group"),
    )
    members = stored(members, "region-members")
    other = members.drop("pivot_group").select("token", *(F.col(c).alias(f"other_{c}") for c in ("place", "doc", "n", "at", "group")))
    shared = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    once = (F.col("other_group") == F.col("pivot_group")) | (F.col("other_place") < F.col("place"))
    possible = (100 + percent) * shared >= percent * (F.col("n") + F.col("other_n"))
    pairs = members.where("group <> pivot_group").join(other, "token")
    return pairs.where(once & possible & (F.col("group") != F.col("other_group"))).select("doc", F.col("other_doc").alias("other")).distinct()


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT
) -> DataFrame:
    """One row for each document: its id, ``n_shingles``, and ``component_id``, the smallest id reachable by links.

    Two documents link when their sets share at least ``percent`` of their
    union.  Words are runs of anything but ASCII blanks, with A-Z lower-cased.
    Null and empty texts have no shingles and stay alone.  Rows that repeat an
    id count as one document; rows without an id link with nothing and have no
    component.
    """
    texts = docs.select(docs[id_column].cast("long").alias("doc"), docs[text_column].alias("text"))
    levels = token_levels(texts, "text", lambda column: shingle_sets(column).hashes)
    added = T.StructType([
        T.StructField("n", T.LongType()), T.StructField("signature", T.LongType()), T.StructField("rare", T.ArrayType(T.LongType())),
        T.StructField("parities", T.ArrayType(T.LongType())),
    ])
    sets = stored(add_columns(texts, ["text"], lambda: partial(_rare_shingles, levels, percent), added, ["doc"]), "shingle-sets")
    known = sets.where("doc is not null and n > 0")
    classes = stored(known.groupBy("n", "signature").agg(F.min("doc").alias("first"), F.count("*").alias("copies")), "equal-sets")
    copied = small_enough(stored(classes.where("copies > 1"), "copied-sets"))
    distinct = known.join(copied, ["n", "signature"], "left").where("first is null or first = doc")

    postings = distinct.select("doc", "n", F.posexplode("rare").alias("at", "token"))
    region = Window.partitionBy("token").orderBy("doc")
    member = F.struct("doc", "n", "at")
    met = postings.select(
        "*", F.row_number().over(region).alias("place"), F.first(member).over(region).alias("pivot"), F.lag(member).over(region).alias("previous")
    )
    alone = (F.col("place") == 1) & F.lead("doc").over(region).isNull()
    met = stored(met.withColumn("alone", alone).where("not alone").drop("alone"), "regions")

    def pairs(members: DataFrame, other: str) -> DataFrame:
        """Pairs whose sizes allow the similarity, with the number of rare shingles they meet at."""
        n = F.col(f"{other}.n")
        possible = (100 * F.least("n", n) >= percent * F.greatest("n", n)) & (F.col("doc") != F.col(f"{other}.doc"))
        return members.where(possible).groupBy("doc", F.col(f"{other}.doc").alias("other")).agg(F.count("*").alias("meetings"))

    def close_enough(rows: DataFrame, name: str) -> DataFrame:
        """The pairs that their parity bits don't rule out."""
        return stored_alone(lambda: within_bits(rows, name), name)

    def within_bits(rows: DataFrame, name: str) -> DataFrame:
        rows = stored(rows, f"met-{name}")
        needed = stored(rows.select("doc").union(rows.select("other")).distinct(), f"{name}-documents")
        bits = rows_of(distinct.select("doc", "n", "parities"), needed, f"{name}-parities")
        both = rows.join(bits, "doc").join(bits.toDF("other", "other_n", "other_parities"), "other")
        changed = F.zip_with("parities", "other_parities", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
        least = F.aggregate(changed, F.lit(0), lambda a, b: a + b)
        both = both.where((100 + percent) * least <= (100 - percent) * (F.col("n") + F.col("other_n")))
        return both.select(*rows.columns).distinct()

    candidates = pairs(met, "pivot").unionByName(pairs(met, "previous")).groupBy("doc", "other").agg(F.max("meetings").alias("meetings"))
    candidates = close_enough(candidates, "pivots")
    nearest = Window.partitionBy("doc").orderBy(F.desc("meetings"), "other")
    first = stored(candidates.withColumn("r", F.row_number().over(nearest)).where("r = 1").select("doc", "other"), "nearest-pivots")
    linked = lambda compared: compared.where(100 * F.col("both") >= percent * F.col("either")).select(F.col("doc").alias("a"), F.col("other").alias("b"))
    distances = compare(first, texts)
    links = linked(distances)
    groups = stored_alone(lambda: components(links), "groups")

    def apart(rows: DataFrame) -> DataFrame:
        """The pairs whose documents aren't connected yet."""
        labels = small_enough(groups)
        of = lambda side: labels.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
        rows = rows.join(of("doc"), "doc", "left").join(of("other"), "other", "left")
        return rows.where(F.coalesce("doc_group", "doc") != F.coalesce("other_group", "other")).drop("doc_group", "other_group")

    def in_reach(rows: DataFrame) -> DataFrame:
        """Drop pairs whose distances to a common pivot differ too much."""
        far = distances.select("doc", F.col("other").alias("pivot"), (100 * F.col("both") / F.col("either")).alias("close"))
        far = small_enough(stored(far, "distances"))
        rows = rows.join(far, "doc", "left").join(far.toDF("other", "other_pivot", "other_close"), "other", "left")
        differ = (F.col("pivot") == F.col("other_pivot")) & (F.abs(F.col("close") - F.col("other_close")) > 100 - percent + 1e-6)
        return rows.where(~F.coalesce(differ, F.lit(False))).select("doc", "other")

    rest = candidates.select("doc", "other").join(first, ["doc", "other"], "left_anti")
    links = links.union(linked(compare(stored(in_reach(apart(rest)), "open-pivots"), texts)))
    groups = stored_alone(lambda: components(links), "groups")

    rest = stored_alone(lambda: in_reach(_open_pairs(met, groups, percent)), "open-members")
    links = links.union(linked(compare(close_enough(rest, "open-pairs"), texts)))
    groups = stored_alone(lambda: components(links), "groups")

    own = sets.select("doc", "n", "signature").join(small_enough(classes.where("copies > 1")), ["n", "signature"], "left")
    own = own.withColumn("node", F.when(F.col("n") > 0, F.coalesce("first", "doc")).otherwise(F.col("doc")))
    found = own.join(groups, "node", "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "node"))
    return found.select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))


def keep_first(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id; all columns stay.

    Of rows that repeat an id one stays.  Rows without an id all stay.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    doc = names[docs.columns.index(id_column)]
    found = near_duplicates(docs, id_column=id_column, text_column=text_column, percent=percent)
    later = found.where(F.col("component_id") != F.col(id_column)).select(F.col(id_column).alias("later")).distinct()
    rows = docs.toDF(*names)
    rows = rows.join(small_enough(stored(later, "later-copies")), F.col(doc) == F.col("later"), "left_anti")
    repeats = stored(found.groupBy(F.col(id_column).alias("again")).count().where("again is not null and count > 1").select("again"), "repeated-ids")
    repeats = small_enough(repeats)
    once = rows.join(repeats, F.col(doc) == F.col("again"), "left_semi").dropDuplicates([doc])
    return rows.join(repeats, F.col(doc) == F.col("again"), "left_anti").union(once).toDF(*docs.columns)
