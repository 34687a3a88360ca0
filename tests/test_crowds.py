"""Counts in crowded cells equal those of pairs, and their work grows far slower than the square of a crowd."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import geocount
from geocount.operators import box_totals

SQL = Path(geocount.__file__).parent / "plans" / "sql"


def _city(spark, n: int):
    """``n`` occupied coordinates within about five kilometres, spread evenly by the golden ratio."""
    i = F.col("id")
    return spark.range(n).select(
        (48 + 0.045 * i / n).alias("lat"), (2 + 0.068 * ((i * 0.6180339887498949) % 1)).alias("lon"), F.lit(1).cast("long").alias("n_users")
    )


def test_points_counted_in_boxes():
    """Against comparing every point with every box; coordinates repeat and lie on edges, some boxes are inverted."""
    rng = np.random.default_rng(5)
    cell, lat, lon = rng.integers(0, 3, 400), rng.integers(-9, 9, 400) / 4, rng.integers(-9, 9, 400) / 4
    index = box_totals.PointIndex(cell, lat, lon)
    boxes = [rng.integers(0, 4, 300), *(rng.integers(-12, 12, 300) / 4 for _ in range(4))]
    expected = [
        int(((cell == c) & (lat >= a) & (lat <= b) & (lon >= west) & (lon <= east)).sum()) for c, a, west, b, east in zip(*boxes)
    ]
    assert index.count(*boxes).tolist() == expected
    assert sum(expected) > 0
