"""Scan of documents for licence notices and licence texts.

Texts are normalised to lower-case ASCII words, and compared with licence
templates by the Dice coefficient of their word pairs.  A passage is any run of
words, within a line or over several.  A run can only reach the coefficient if
it lacks few pairs of the template and holds few foreign ones.  So one of the
template's rare pairs must occur in the document, and a run is only followed as
far as its foreign pairs allow.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocount.llm.license_texts import TEMPLATES

DICE = 0.9
#: Templates of at least so many pairs are long: a document must hold that share of them which a match needs.
LONG = 100


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _neighbours(items: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """``pair`` of all neighbouring items; none for a single item."""
    return _once(items, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), pair))


def _template_pairs(spark: SparkSession, templates: list[tuple[str, str]], dice: float) -> DataFrame:
    """The distinct word pairs of every template.

    ``size`` counts them, ``needed`` those that a match has at least, and
    ``reach`` the foreign pairs that it has at most.  As many pairs are ``rare``
    as no match can lack together: the longest, since long words are seldom.
    """
    rows = []
    for number, (license, text) in enumerate(templates):
        words = re.findall("[a-z0-9]+", text.lower())
        pairs = sorted(set(zip(words, words[1:])), key=lambda p: (-len(p[0]) - len(p[1]), p))
        size = len(pairs)
        needed = math.ceil(size * dice / (2 - dice) - 1e-9)
        reach = math.floor(size * (2 / dice - 2) + 1e-9)
        rows += [(number, license, size, needed, reach, place <= size - needed, *pair) for place, pair in enumerate(pairs)]
    schema = "template int, license string, size int, needed int, reach int, rare boolean, a string, b string"
    return spark.createDataFrame(rows, schema).withColumn("pair", F.xxhash64("a", "b")).drop("a", "b")


def _possible(known: DataFrame, text: Column) -> Column:
    """Whether a text holds a rare pair of a short template, or enough pairs of the long ones."""
    rows = known.where(f"rare or size >= {LONG}").select("pair", "size", "needed", "rare").collect()
    constant = lambda pairs: F.split(F.lit(",".join(map(str, sorted(pairs)))), ",").cast("array<bigint>")
    short = sorted({r.pair for r in rows if r.size < LONG})
    long, rare = {r.pair for r in rows if r.size >= LONG}, sorted({r.pair for r in rows if r.size >= LONG and r.rare})
    least = min((r.needed for r in rows if r.size >= LONG), default=0)

    def holds(pairs: Column) -> Column:
        found = F.exists(pairs, lambda p: p.isin(short)) if short else F.lit(False)
        if long:
            enough = F.size(F.array_intersect(pairs, constant(long))) >= least
            found = found | ((F.size(pairs) >= least) & F.exists(pairs, lambda p: p.isin(rare)) & enough)
        return found

    return _once(_neighbours(_words(text), lambda a, b: F.xxhash64(a, b)), holds)


def _apart(spans: Column) -> Column:
    """Of spans in order of preference, those that overlap no preferred one."""
    overlaps = lambda x: lambda y: (x["start"] <= y["stop"]) & (y["start"] <= x["stop"])
    add = lambda chosen, x: F.when(F.exists(chosen, overlaps(x)), chosen).otherwise(F.concat(chosen, F.array(x)))
    return _once(spans, lambda s: F.aggregate(s, F.slice(s, 1, 0), add))


def _best_run(hits: Column, first: Column) -> Column:
    """The run from a hit on that has the highest coefficient, and of equal ones the shortest."""
    foreign = lambda x: (x["pos"] - x["place"]) - (first["pos"] - first["place"])
    within = F.filter(hits, lambda x: (x["place"] >= first["place"]) & (foreign(x) <= F.col("reach")))
    run = lambda dice, stop, shared: F.struct(dice.alias("dice"), stop.alias("back"), shared.alias("shared"))

    def follow(state: Column, x: Column) -> Column:
        shared = state["shared"] + F.when(F.coalesce(x["same"], F.lit(-1)) < first["pos"], 1).otherwise(0)
        dice = 2 * shared / (shared + foreign(x) + F.col("size"))
        return F.struct(shared.alias("shared"), F.greatest(state["best"], run(dice, -x["pos"], shared)).alias("best"))

    start = F.struct(F.lit(0).alias("shared"), run(F.lit(0.0), F.lit(0), F.lit(0)).alias("best"))
    best = F.aggregate(within, start, follow, lambda state: state["best"])
    return _once(best, lambda b: _span(b["dice"], b["shared"], first["pos"], -b["back"], first["line"]))


def _span(dice: Column, shared: Column, start: Column, stop: Column, line: Column) -> Column:
    return F.struct((-dice).alias("unlike"), (-shared).alias("missed"), start.alias("start"), stop.alias("stop"), line.alias("line_no"))


def find_licenses(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    dice: float = DICE,
) -> DataFrame:
    """One row for each passage that matches a licence: ``doc_id``, ``line_no``, ``license`` and ``dice``.

    A passage is a run of words; ``line_no`` (from 0) is the line where it
    begins.  A text of several lines that matches as a whole has ``line_no`` -1.
    Of templates that match overlapping passages, the one that shares most word
    pairs wins, then the highest coefficient and the first licence by name.
    Repeated word pairs count once, but in a run those foreign to the template
    count each time.  Null and empty texts match nothing, and rows that repeat a
    document give its passages once.
    """
    known = _template_pairs(docs.sparkSession, templates, dice)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.where(_possible(known, F.col("text"))).withColumn("row", F.monotonically_increasing_id())

    lines = F.split("text", "\n")
    placed = F.flatten(F.transform(lines, lambda line, i: F.transform(_words(line), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    pairs = _neighbours(placed, lambda a, b: F.struct(F.xxhash64(a["word"], b["word"]).alias("pair"), a["line"].alias("line")))
    texts = texts.select("row", "doc_id", (F.size(lines) > 1).alias("several"), pairs.alias("pairs"))
    texts = texts.withColumn("n", F.size(F.array_distinct("pairs.pair")))  # here, or it would be computed for each pair
    texts = texts.select("row", "doc_id", "several", "n", F.posexplode("pairs").alias("pos", "p"))
    hits = texts.select("row", "doc_id", "several", "n", "pos", "p.pair", "p.line").join(F.broadcast(known), "pair").where("n >= needed")
    group = ["row", "doc_id", "several", "n", "template", "license", "size", "needed", "reach"]
    hits = hits.groupBy(group).agg(F.collect_list(F.struct("pos", "pair", "line")).alias("hits"))
    hits = hits.withColumn("held", F.size(F.array_distinct("hits.pair"))).where("held >= needed")

    # No run goes on over a gap of more foreign pairs than a match can have.
    group.append("held")
    hits = hits.select(*group, F.explode("hits").alias("h")).select(*group, "h.*")
    order = Window.partitionBy(group).orderBy("pos")
    hits = hits.withColumn("before", F.lag("pos").over(order))
    hits = hits.withColumn("part", F.sum(F.when(F.col("pos") - F.col("before") - 1 > F.col("reach"), 1).otherwise(0)).over(order))
    hits = hits.withColumn("place", F.row_number().over(order)).withColumn("same", F.lag("pos").over(Window.partitionBy(*group, "pair").orderBy("pos")))
    parts = hits.groupBy(*group, "part").agg(
        F.array_sort(F.collect_list(F.struct("pos", "place", "before", "same", "line"))).alias("hits"), F.countDistinct("pair").alias("own")
    )
    # The best run begins where the pair before it is a foreign one.
    begins = F.filter("hits", lambda x: F.coalesce(x["before"], F.lit(-2)) < x["pos"] - 1)
    runs = F.filter(F.transform(begins, lambda first: _best_run(F.col("hits"), first)), lambda s: -s["unlike"] >= dice)
    runs = F.when(F.col("own") >= F.col("needed"), _apart(F.array_sort(runs)))
    alike = 2 * F.col("held") / (F.col("n") + F.col("size"))
    whole = F.when(F.col("several") & (F.col("part") == 0) & (alike >= dice), F.array(_span(alike, F.col("held"), F.lit(0), F.lit(2**31 - 1), F.lit(-1))))
    none = F.slice(F.array(_span(F.lit(0.0), F.lit(0), F.lit(0), F.lit(0), F.lit(0))), 1, 0)
    spans = parts.select("row", "doc_id", "license", F.explode(F.concat(F.coalesce(runs, none), F.coalesce(whole, none))).alias("s"))

    ranked = F.struct("s.missed", (F.col("s.line_no") >= 0).alias("within"), "s.unlike", "license", "s.start", "s.stop", "s.line_no")
    best = spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(ranked)).alias("spans"))
    found = best.select("doc_id", F.explode(_apart(F.col("spans"))).alias("s")).select("doc_id", "s.*").drop("missed", "within").distinct()
    return found.select("doc_id", "line_no", "license", (-F.col("unlike")).alias("dice"))
