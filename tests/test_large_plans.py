"""The shuffle-join plans that large inputs get give the same answers as the broadcast plans.

Small test tables make Spark broadcast one side of most joins; with automatic
broadcasts switched off (and AQE unable to re-plan them) the same jobs run on
sort-merge joins, as they would on large inputs.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

import geocount
from geocount.operators import neighbors
from geocount.plans import jobs
from geocount.schema import CHECKIN_SCHEMA

SQL = Path(geocount.__file__).parent / "plans" / "sql"
NAMES = [
    "neighbor_counts", "neighbor_user_counts", "box_join", "radius_join", "radius_user_counts",
    "neighbor_counts_wrapped", "neighbor_count_series", "snapshot_report_bundle", "range_query",
    "band_query", "site_radius_visitors", "merge_feed_into_checkins", "balanced_tiles",
]


@pytest.fixture()
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["box_join", "radius_join"])
def test_listed_pairs_are_never_shuffled(spark, no_broadcast, name):
    """The grid join lists the pairs last: they can be many times the input, so nothing may be looked up for them afterwards."""
    rows = [(u, dt.datetime(2022, 4, 1), 10 + u / 1000, 20.0, 1) for u in range(5)]
    checkins = spark.createDataFrame(rows, CHECKIN_SCHEMA)
    plan = getattr(neighbors, name)(checkins, "20220415", 5.0)._jdf.queryExecution().sparkPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "cell_i" in last_join
