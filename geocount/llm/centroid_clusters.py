"""Group vectors around centroids, in exact integer arithmetic.

Every round builds a vantage-point tree over the centroids, sends it to all
tasks and finds each vector's nearest centroid with it.  Tasks add up their own
vectors for each centroid, so only one row for each task, centroid and component
is shuffled, however many vectors a cluster holds.  Results don't depend on how
the vectors are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocount.llm import vantage_tree
from geocount.llm.stored import stored

#: Largest component, in fixed point, whose squared distances fit a long for up to 1,024 components.
MAX_COMPONENT = 1 << 25


def fixed_point(vectors: DataFrame, id_column: str, vector_column: str, scale: int, dimensions: int) -> DataFrame:
    """``id`` and ``vector`` with components ``floor(scale * x)`` of every usable vector."""
    x = F.col(vector_column)
    usable = (F.size(x) == dimensions) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    checked = F.when(F.forall(whole, lambda c: F.abs(c) <= MAX_COMPONENT), whole).otherwise(
        F.raise_error(F.lit(f"a component is larger than {MAX_COMPONENT} in fixed point"))
    )
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_column).cast("long").alias("id"), checked.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, order: Column) -> np.ndarray:
    """The ``k`` vectors that come first in an order; equal ones by id and components."""
    rows = vectors.orderBy(order, "id", "vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64)


def _rows_of(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)


def _sums(nodes, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each centroid and component the sum over this task's vectors, and their number."""
    k, dimensions = centroids.shape
    sums, counts = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64)
    for batch in batches:
        rows = _rows_of(batch, dimensions)
        cluster, _ = vantage_tree.nearest(nodes, centroids, rows)
        order = np.argsort(cluster, kind="stable")
        present, starts = np.unique(cluster[order], return_index=True)
        if len(present):
            sums[present] += np.add.reduceat(rows[order], starts, axis=0)
            counts += np.bincount(cluster, minlength=k)
    cluster, component = np.divmod(np.arange(k * dimensions), dimensions)
    filled = counts[cluster] > 0
    columns = [cluster[filled], component[filled], sums.ravel()[filled], counts[cluster][filled]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "component", "total", "n"])


def _assign(nodes, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = vantage_tree.nearest(nodes, centroids, _rows_of(batch, centroids.shape[1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"]
        )


def move_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: the floored mean of the vectors nearest to each centroid; a centroid without any stays."""
    search = partial(_sums, vantage_tree.build(centroids), centroids)
    parts = vectors.select("vector").mapInArrow(search, "cluster long, component long, total long, n long")
    whole = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(whole("total"), whole("n")).collect():  # k * dimensions rows
        moved[row["cluster"], row["component"]] = int(row["total"]) // int(row["n"])
    return moved


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    *,
    rounds: int = 10,
    scale: int = 1024,
    dimensions: int = 64,
    seed: int = 3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors around ``k`` centroids; returns (``id``, ``cluster``, ``distance``) and the final centroids.

    Components become ``floor(scale * x)``.  The first centroids are the vectors
    with the smallest SHA-256 of ``seed:id``.  In each round every vector joins
    its nearest centroid by squared Euclidean distance (equally near: the smaller
    number), and centroids move to the floored mean of their vectors.  Rounds end
    early once no centroid moves, as later ones would change nothing.

    Null vectors, vectors of another length and those with null or non-finite
    components take no part.  Rows that repeat an id count each.  Fewer than
    ``k`` vectors give as many centroids, none an empty result.  Components
    beyond ``MAX_COMPONENT`` in fixed point are an error.
    """
    kept = stored(fixed_point(vectors, id_column, vector_column, scale, dimensions), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = first_centroids(kept, k, order)
    if not len(centroids):
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        moved = move_centroids(kept, centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    assign = partial(_assign, vantage_tree.build(centroids), centroids)
    return kept.mapInArrow(assign, "id long, cluster int, distance long"), centroids
