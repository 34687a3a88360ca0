"""How often hashed tokens occur in a corpus, in a fixed number of counters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.llm.arrow_rows import text_slices
from geocount.llm.words import SET_BITS, Words, distinct_per_row, mix

#: Tokens share so many counters by hash.
BUCKETS = 1 << 22
#: So many buckets with the highest counts get a level; all others count as rare.
COMMON = 1 << 16
_LEVEL_BITS = 6


def token_levels(docs: DataFrame, text_column: str, hashes: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """How common the tokens of each hash bucket are in all documents: 0 for rare ones, else powers of two.

    ``hashes`` finds the token hashes of texts.  A task reports the buckets that
    stand out from its mean.  The levels only order tokens by rarity, and any
    order gives right joins, so shared and unreported buckets cost no results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for part in (p for batch in batches for p in text_slices(batch, 0)):
            np.add.at(total, (hashes(part.column(0)) % np.uint64(BUCKETS)).astype(np.int64), 1)
        seen = np.flatnonzero(total > 3 * total.mean() + 2)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = docs.select(F.col(text_column)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    levels = np.zeros(BUCKETS, dtype=np.uint8)
    for row in counts.orderBy(F.desc("n"), "bucket").limit(COMMON).collect():
        levels[row["bucket"]] = row["n"].bit_length()
    return levels


def rare_tokens(sets: Words, levels: np.ndarray, percent: int) -> list[pa.Array]:
    """Size, signature and rarest tokens of every set, rare ones first.

    There are as many tokens as two sets that share ``percent`` of their union
    can't both lack.  Equal sets have equal signatures.
    """
    n = np.diff(sets.first)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets.hashes))))
    level = levels[(sets.hashes % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64)
    tokens = (level << np.uint64(SET_BITS - _LEVEL_BITS)) | (sets.hashes >> np.uint64(_LEVEL_BITS))
    ordered = distinct_per_row(Words(tokens << np.uint64(64 - SET_BITS), sets.first))
    needed = n - -(-percent * n // 100) + 1
    place = np.arange(len(ordered.hashes)) - np.repeat(ordered.first[:-1], np.diff(ordered.first))
    chosen = place < np.repeat(needed, np.diff(ordered.first))
    kept = np.concatenate(([0], np.cumsum(chosen)))[ordered.first]
    rare = pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), pa.array(ordered.hashes[chosen].astype(np.int64)))
    return [pa.array(n), pa.array((sums[sets.first[1:]] - sums[sets.first[:-1]]).astype(np.int64)), rare]
