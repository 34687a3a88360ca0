"""Count the points in many boxes without pairing them up, however dense they are.

Spark deals points and boxes over tasks by grid cell.  A task indexes its points
once and then answers box after box in a number of steps that grows with the
logarithm of the points, so a crowd twice as dense costs little more than twice
the time, where pairs would cost four times as much.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.config import parts_for
from geocount.functions.geo import in_closed_box, with_neighborhood_box
from geocount.operators.spatial import KM, explode_region_cells, with_point_cell

#: Grid cells are so many times as large as for pairs: boxes then touch one to four cells.
WIDER = 4.0
_BOX = ["min_lat", "min_lon", "max_lat", "max_lon"]


class PointIndex:
    """Counts the points of a cell inside a box (a wavelet matrix over the points in order of cell and latitude)."""

    def __init__(self, cell: np.ndarray, lat: np.ndarray, lon: np.ndarray):
        self.cells, self.lats, self.lons = np.unique(cell), np.unique(lat), np.sort(lon)
        place = self._place(cell, np.searchsorted(self.lats, lat))
        order = np.argsort(place)
        self.places = place[order]
        ranks = np.searchsorted(self.lons, lon[order])
        self.levels = []
        for bit in reversed(range(len(lon).bit_length())):
            upper = (ranks >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~upper))).astype(np.int32)))
            ranks = np.concatenate((ranks[~upper], ranks[upper]))

    def _place(self, cell: np.ndarray, lat_rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cells, cell) * (len(self.lats) + 1) + lat_rank

    def _west_of(self, start: np.ndarray, stop: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """How many points from ``start`` to ``stop`` have a lower longitude rank."""
        total = np.zeros(len(rank), dtype=np.int64)
        for bit, lower in self.levels:
            upper = (rank >> bit & 1).astype(bool)
            a, b = lower[start], lower[stop]
            total += np.where(upper, b - a, 0)
            start, stop = np.where(upper, lower[-1] + start - a, a), np.where(upper, lower[-1] + stop - b, b)
        return total

    def count(self, cell: np.ndarray, min_lat: np.ndarray, min_lon: np.ndarray, max_lat: np.ndarray, max_lon: np.ndarray) -> np.ndarray:
        """Points of ``cell`` in each closed box."""
        known = np.isin(cell, self.cells) & (min_lat <= max_lat) & (min_lon <= max_lon)
        cell = cell[known]
        start = np.searchsorted(self.places, self._place(cell, np.searchsorted(self.lats, min_lat[known])))
        stop = np.searchsorted(self.places, self._place(cell, np.searchsorted(self.lats, max_lat[known], side="right")))
        west, east = np.searchsorted(self.lons, min_lon[known]), np.searchsorted(self.lons, max_lon[known], side="right")
        counts = np.zeros(len(known), dtype=np.int64)
        counts[known] = self._west_of(start, stop, east) - self._west_of(start, stop, west)
        return counts


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the points (rows without a box), which come first, and count them in the boxes that follow."""
    points, index = [], None
    for batch in batches:
        is_point = batch.column("min_lat").is_null()
        points.append(batch.filter(is_point).select(["cell", "lat", "lon"]))
        boxes = batch.filter(pa.compute.invert(is_point))
        if not boxes.num_rows:
            continue
        if index is None:
            index = PointIndex(*(c.to_numpy() for c in pa.Table.from_batches(points).columns))
        points = []
        n = index.count(*(boxes.column(c).to_numpy() for c in ["cell", *_BOX]))
        kept = [c for c in boxes.schema.names if c not in ("cell", *_BOX)]
        yield pa.RecordBatch.from_arrays([*(boxes.column(c) for c in kept), pa.array(n)], names=[*kept, "n"])


def neighbors_of_points(points: DataFrame, km: float, keys: Sequence[str] = ()) -> DataFrame:
    """``n_neighbors`` of every occupied coordinate: the others with the same ``keys`` in the box of side ``km`` around it.

    ``points`` has ``keys..., lat, lon, n_users``, each coordinate once for its keys,
    and is read several times.  All columns stay; longitudes are not wrapped.
    """
    own = [*keys, "lat", "lon", "n_users"]
    cell = F.xxhash64(*keys, "cell_i", "cell_j").alias("cell")
    boxes = with_neighborhood_box(points.select(*own), km)
    boxes = boxes.withColumn("itself", in_closed_box("lat", "lon", *_BOX).cast("int")).withColumn(KM, F.lit(km * WIDER))
    boxes = explode_region_cells(boxes, *_BOX).select(*own, "itself", cell, *_BOX)
    located = with_point_cell(points.withColumn(KM, F.lit(km * WIDER)), "lat", "lon")
    located = located.select(*own, F.lit(0).alias("itself"), cell, *(F.lit(None).cast("double").alias(c) for c in _BOX))
    dealt = located.union(boxes).repartition(parts_for(points), "cell").sortWithinPartitions(F.col("min_lat").isNotNull())
    schema = dealt.select(*own, "itself", F.lit(0).cast("long").alias("n")).schema
    counts = dealt.mapInArrow(_answer, schema)
    return counts.groupBy(*own).agg((F.sum("n") - F.max("itself")).alias("n_neighbors"))
