"""Exact top-k search by inner product with a vector-approximation file.

Every vector is stored twice: exactly, and as one small cell number for each
component.  A search scans only the cells.  They bound each score from both
sides, so most vectors can't be among the best and are never read exactly.
The others are read in two waves in the order of their bounds: the ``k`` most
promising ones of each query, and then those that could still beat their k-th
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.llm.stored import stored

#: Queries searched for in one scan of the cells.
QUERY_BLOCK = 1024
#: Vectors compared with a query block at a time.
SCAN_ROWS = 2048
#: Cell numbers run from -128 to 127.
_CELLS = 128


def build_index(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> tuple[DataFrame, int]:
    """Store exact fixed-point vectors (components ``floor(scale * x)``) with their cells; return the cells' width too."""
    vector = F.col(vector_column)
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fixed = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    exact = vectors.where(usable & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), fixed.alias("fixed"))
    exact = stored(exact, "vectors")
    largest = exact.select(F.max(F.array_max(F.transform("fixed", F.abs)))).first()[0] or 0
    width = 1
    while largest >= width * _CELLS:
        width *= 2
    cells = F.transform("fixed", lambda x: F.floor(x / width).cast("byte"))
    return stored(exact.select("id", "fixed", cells.alias("cells"), F.xxhash64("fixed").alias("copy")), "vector-index"), width


def _prune(found: np.ndarray, slack: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Drop candidates that can't be among a query's best; also return the least middle score that still can."""
    found = found[np.lexsort((found["id"], found["copy"], -found["middle"], found["query"]))]
    same_vector = (found["query"][1:] == found["query"][:-1]) & (found["middle"][1:] == found["middle"][:-1])
    same_vector &= found["copy"][1:] == found["copy"][:-1]
    repeated = np.append(False, same_vector & (found["id"][1:] == found["id"][:-1]))
    found, same_vector = found[~repeated], np.append(False, same_vector)[~repeated]
    place = np.arange(len(found))
    in_copies = place - np.maximum.accumulate(np.where(same_vector, 0, place))
    found = found[in_copies < k]  # of equal vectors only the k smallest ids can win
    first = np.searchsorted(found["query"], np.arange(len(slack) + 1))
    least = np.full(len(slack), -np.inf)
    enough = np.diff(first) >= k
    least[enough] = found["middle"][first[:-1][enough] + k - 1] - 2 * slack[enough]
    return found[found["middle"] >= least[found["query"]]], least


def _scan(ids: np.ndarray, queries: np.ndarray, width: int, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    half = (width - 1) / 2
    slack = np.abs(queries).sum(axis=1) * half
    least = np.full(len(ids), -np.inf)
    kind = np.dtype([("query", "i8"), ("id", "i8"), ("copy", "i8"), ("middle", "f8")])
    found = np.zeros(0, dtype=kind)
    for batch in batches:
        sizes = pa.compute.list_value_length(batch.column("cells")).to_numpy()
        batch = batch.filter(pa.array(sizes == queries.shape[1]))
        for start in range(0, batch.num_rows, SCAN_ROWS):
            part = batch.slice(start, SCAN_ROWS)
            cells = part.column("cells").flatten().to_numpy().reshape(-1, queries.shape[1])
            middle = queries @ (cells.astype(np.float64) * width + half).T
            vector_ids, copies = part.column("id").to_numpy(), part.column("copy").to_numpy()
            query, row = np.nonzero((middle >= least[:, None]) & (vector_ids != ids[:, None]))
            new = np.empty(len(query), dtype=kind)
            new["query"], new["id"], new["copy"], new["middle"] = query, vector_ids[row], copies[row], middle[query, row]
            found, least = _prune(np.concatenate((found, new)), slack, k)
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[found["query"]]), pa.array(found["id"]), pa.array(found["middle"]), pa.array(slack[found["query"]])],
        names=["query_id", "id", "middle", "slack"],
    )


def _query_blocks(index: DataFrame, is_query: Column) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of queries with equally many components."""
    open_blocks: dict[int, list] = {}
    for row in index.where(is_query).select("id", "fixed").toLocalIterator():
        block = open_blocks.setdefault(len(row["fixed"]), [])
        block.append(row)
        if len(block) == QUERY_BLOCK:
            yield np.array([r["id"] for r in block]), np.array([r["fixed"] for r in block], dtype=np.float64)
            block.clear()
    for block in open_blocks.values():
        if block:
            yield np.array([r["id"] for r in block]), np.array([r["fixed"] for r in block], dtype=np.float64)


def _scores(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Read the vectors of (query_id, id) pairs exactly and compute their scores."""
    queries = index.select(F.col("id").alias("query_id"), F.col("fixed").alias("query"))
    both = pairs.join(index.select("id", "fixed"), "id").join(queries, "query_id")
    product = F.aggregate(F.zip_with("fixed", "query", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
    return both.groupBy("query_id", "id").agg(F.max(product).alias("score"))


def search(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, among all vectors but its own.

    ``is_query`` selects queries by a condition on the column ``id``.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the integer inner
    product of the vectors with components ``floor(scale * x)``; equal scores
    rank by the smaller id.  Vectors without an id, null vectors and vectors
    with null or non-finite components take no part, nor do pairs of different
    length.  Rows that repeat an id count once, with their best score.  Fewer
    than ``k`` other vectors are all returned.
    """
    index, width = build_index(vectors, id_column, vector_column, scale)
    spark = vectors.sparkSession
    schema = "query_id long, id long, middle double, slack double"
    found = spark.createDataFrame([], schema)
    for ids, queries in _query_blocks(index, is_query):
        part = index.select("id", "cells", "copy").mapInArrow(partial(_scan, ids, queries, width, k), schema)
        found = found.unionByName(stored(part, "candidates"))
    found = found.groupBy("query_id", "id").agg(F.max("middle").alias("middle"), F.max("slack").alias("slack"))
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("middle"), "id")
    found = stored(found.withColumn("place", F.row_number().over(by_bound)), "bounds")
    first = stored(_scores(found.where(F.col("place") <= k), index), "first-scores")
    certain = first.groupBy("query_id").agg(F.min("score").alias("kth"))
    open_pairs = found.where(F.col("place") > k).join(certain, "query_id").where(F.col("middle") + F.col("slack") >= F.col("kth"))
    scores = first.unionByName(_scores(open_pairs.select("query_id", "id"), index))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
