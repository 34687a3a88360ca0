"""Benchmark decontamination: documents that repeat passages of test items word for word.

A prefix-filtered set join on shingles, runs of ``SHINGLE`` words.  A document
that holds a window of an item (``window`` successive words, or the whole item
when it is shorter) holds all shingles of it, so the rarest one in the documents
is a token that it cannot lack.  Windows are stored under their tokens; documents
look up their own shingles, with the words around them.  Length and position
bounds drop windows that would leave the document, and the rest are compared word
by word.

Words are ASCII letters and digits and all non-ASCII characters, with A-Z
lower-cased.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocount.llm.arrow_rows import add_columns, text_slices
from geocount.llm.rarity import BUCKETS, token_levels
from geocount.llm.stored import BROADCAST_ROWS, small_enough, stored
from geocount.llm.words import LETTERS_AND_DIGITS, Words, mix, word_counts, word_hashes, word_runs

WINDOW = 13
SHINGLE = 5
#: Shingles that a task looks at or sends at a time.
ROWS = 1 << 16
#: The filter of tokens that every task gets has at most so many bits (32 MB).
MOST_BITS = 1 << 28
_BITMAP = 1 << 15  # bits of one bitmap of Spark's bitmap functions

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _around(words: np.ndarray, place: np.ndarray, begin: np.ndarray, end: np.ndarray, before: int, size: int) -> pa.Array:
    """For each place the words from ``before`` words ahead of it on, 0 outside ``begin`` to ``end``."""
    at = place[:, None] - before + np.arange(size)
    inside = (at >= begin[:, None]) & (at < end[:, None])
    found = np.where(inside, words[np.clip(at, 0, max(0, len(words) - 1))], np.uint64(0)) if len(place) else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1, dtype=np.int32) * size), pa.array(found.ravel().view(np.int64)))


def _tokens(words: Words, levels: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """The rarest shingle of every window; successive windows with the same one share a row."""
    n = np.diff(words.first)
    windows = np.where(n >= window, n - window + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(n)), windows)
    start = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + words.first[row]
    token = np.zeros(len(words.hashes), np.uint64)
    order = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max)
    for size in range(1, SHINGLE + 1):
        runs, place = word_runs(words, size)
        wanted = np.minimum(n, SHINGLE)[np.searchsorted(words.first, place, side="right") - 1] == size
        runs, place = runs[wanted], place[wanted]
        token[place] = runs
        level = levels[(runs % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64)
        order[place] = (level << np.uint64(57)) | (runs >> np.uint64(7))
    length, size = np.minimum(n, window)[row], np.minimum(n, SHINGLE)[row]
    offsets = np.arange(max(1, window - SHINGLE + 1))
    choices = order[start[:, None] + offsets]
    choices[offsets > (length - size)[:, None]] = np.iinfo(np.uint64).max
    place = start + choices.argmin(axis=1) if len(start) else start
    place, first, count = np.unique(place, return_index=True, return_counts=True)
    return {
        "token": token[place], "place": place, "row": row[first], "size": size[first], "length": length[first],
        "begin": start[first], "last": start[first + count - 1],
    }


def _item_windows(benchmark: DataFrame, item: str, text: str, levels: np.ndarray, window: int) -> DataFrame:
    """One row for each item and token, with the words that the token's windows cover."""
    before, around = window - 1, 2 * window - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 1)):
            words = word_hashes(part.column(1), LETTERS_AND_DIGITS)
            t = _tokens(words, levels, window)
            covered = _around(words.hashes, t["place"], t["begin"], t["last"] + t["length"], before, around)
            first, last = t["begin"] - t["place"] + before, t["last"] - t["place"] + before
            one = mix(t["token"] + first.astype(np.uint64))
            for column in covered.flatten().to_numpy().view(np.uint64).reshape(-1, around).T:
                one = mix(one * np.uint64(3) + column)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(t["row"])), pa.array(one.view(np.int64)), pa.array(t["token"].view(np.int64)),
                    *(pa.array(a.astype(np.int32)) for a in (t["size"], t["length"], first, last)), covered,
                ],
                names=["item", "passage", "token", "size", "length", "first", "last", "covered"],
            )

    items = benchmark.select(F.col(item).cast("long"), F.col(text)).dropna()
    return items.mapInArrow(
        cut, "item long, passage long, token long, size int, length int, first int, last int, covered array<long>"
    )


def _token_filter(passages: DataFrame) -> np.ndarray:
    """Bits of the tokens' lowest digits.  Its size grows with their number, up to ``MOST_BITS``."""
    bits = min(MOST_BITS, max(_BITMAP, 1 << (1024 * passages.count()).bit_length()))
    place = F.col("token").bitwiseAND(F.lit(bits - 1)) + 1
    maps = passages.groupBy(F.bitmap_bucket_number(place).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("m"))
    found = np.zeros(bits // 8, np.uint8)
    for row in maps.collect():
        found[(row.b - 1) * _BITMAP // 8 : row.b * _BITMAP // 8] = np.frombuffer(row.m, np.uint8)
    return found


def _document_shingles(docs: DataFrame, text: str, tokens: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """The shingles of all documents that may be tokens, with the words around them; ``key`` stands for the text."""
    before, around = window - 1, 2 * window - 1
    digits = np.uint64(8 * len(tokens) - 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 1)):
            words = word_hashes(part.column(1), LETTERS_AND_DIGITS)
            for size in sizes:
                runs, place = word_runs(words, size)
                digit = (runs & digits).astype(np.int64)
                maybe = np.flatnonzero((tokens[digit >> 3] >> (digit & 7).astype(np.uint8)) & 1)
                for at in (maybe[i : i + ROWS] for i in range(0, len(maybe), ROWS)):
                    row = np.searchsorted(words.first, place[at], side="right") - 1
                    begin, end = words.first[row], words.first[row + 1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0).take(pa.array(row)), pa.array(runs[at].view(np.int64)),
                            pa.array((place[at] - begin).astype(np.int32)), pa.array((end - begin).astype(np.int32)),
                            _around(words.hashes, place[at], begin, end, before, around),
                        ],
                        names=["key", "token", "place", "n", "own"],
                    )

    texts = docs.select(F.md5(F.col(text)), F.col(text)).dropna()
    return texts.mapInArrow(look_up, "key string, token long, place int, n int, own array<long>")


def _joined_spans(found: DataFrame) -> DataFrame:
    """Each text's hits: its spans, with those that overlap or touch joined into one."""
    in_order = Window.partitionBy("key").orderBy("start", "end")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = found.select("key", "start", "end").distinct().withColumn("opens", F.coalesce(F.col("start") > so_far, F.lit(True)))
    spans = spans.withColumn("hit", F.sum(F.col("opens").cast("int")).over(in_order))
    spans = spans.groupBy("key", "hit").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hits"))


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns ``keep`` (default: all) of every document, with what it shares with the benchmark.

    Adds ``n_words``; ``hits``, the runs of document words (start and end,
    counted in words, end exclusive) that lie in any occurrence of an item's
    window; and ``item_ids``, the ascending distinct ids of the items found.
    Items without an id or a text take no part; items that repeat an id count
    as one.  An empty benchmark gives no hits.  Repeated rows get equal results.
    ``window`` is at least ``SHINGLE``.
    """
    if window < SHINGLE:
        raise ValueError(f"window {window} is shorter than a shingle of {SHINGLE} words")
    keep = docs.columns if keep is None else keep
    levels = token_levels(docs, text_column, lambda column: word_runs(word_hashes(column, LETTERS_AND_DIGITS), SHINGLE)[0])
    windows = stored(_item_windows(benchmark, item_column, item_text_column, levels, window), "item-windows")
    passages = stored(windows.drop("item").dropDuplicates(["passage"]), "passages")
    sizes = sorted(row["size"] for row in passages.select("size").distinct().collect())

    shingles = _document_shingles(docs, text_column, _token_filter(passages), sizes, window)
    begin = F.col("place") - (window - 1)  # of the words around a shingle, in the document
    fits = (begin + F.col("last") >= 0) & (begin + F.col("first") + F.col("length") <= F.col("n"))
    both = shingles.join(small_enough(passages), "token").where(fits)
    equal = F.filter(
        F.sequence("first", "last"),
        lambda i: F.slice("own", i + 1, F.col("length")) == F.slice("covered", i + 1, F.col("length")),
    )
    both = both.withColumn("equal", equal).where(F.size("equal") > 0)  # successive windows
    start, end = begin + F.array_min("equal"), begin + F.array_max("equal") + F.col("length")
    found = stored(both.select("key", "passage", start.alias("start"), end.alias("end")).distinct(), "benchmark-passages")

    items = found.select("key", "passage").distinct().join(windows.select("passage", "item").distinct(), "passage")
    items = items.groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    texts = stored(_joined_spans(found).join(items, "key"), "benchmark-texts")
    values = texts.agg(F.sum(F.size("hits") + F.size("item_ids"))).first()[0] or 0
    columns = [f"k{i}" for i in range(len(keep))]
    own = docs.select(*(docs[c].alias(k) for c, k in zip(keep, columns)), F.md5(docs[text_column]).alias("key"), docs[text_column].alias("t"))
    count = T.StructType([T.StructField("n_words", T.LongType())])
    own = add_columns(own, ["t"], lambda: lambda texts: [pa.array(word_counts(texts, LETTERS_AND_DIGITS))], count, [*columns, "key"])
    return own.join(F.broadcast(texts) if values <= BROADCAST_ROWS else texts, "key", "left").select(
        *(F.col(k).alias(c) for c, k in zip(keep, columns)),
        "n_words",
        F.coalesce("hits", F.array()).cast(SPANS).alias("hits"),
        F.coalesce("item_ids", F.array()).cast("array<bigint>").alias("item_ids"),
    )


def hit_words() -> Column:
    """Number of document words inside the ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(n_hit, n_words) -> Column:
    """At least a twentieth of the words lie in benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
