"""Results worked out by hand on a few made-up check-ins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from geocount.operators import filters, quality, snapshot, stats, trends
from geocount.plans.versioned import read_before, write_version
from geocount.schema import CHECKIN_SCHEMA


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2022, 4, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def checkins(spark):
    rows = [
        (1, at(1, 9), 10.5, 20.5, 7),
        (1, at(2, 9), 10.6, -20.5, 8),
        (1, at(2, 9), 10.6, -20.5, 8),  # the same row again
        (2, at(1, 23), -0.5, 0.5, 7),
        (2, at(3, 9), None, None, None),
        (3, None, 10.5, 20.5, 7),
    ]
    return spark.createDataFrame(rows, CHECKIN_SCHEMA)


def test_find_user(checkins):
    assert sorted(r.loc_id for r in filters.find_user(checkins, 1).collect()) == [7, 8, 8]


def test_the_cutoff_instant_itself_counts(checkins):
    got = snapshot.checkins_until(checkins, "20220402090000").collect()
    assert sorted((r.user_id, r.ts.day) for r in got) == [(1, 1), (1, 2), (1, 2), (2, 1)]


def test_repeated_rows_go_once(checkins):
    assert quality.dedup_checkins(checkins).count() == 5


def test_cells_truncate_toward_zero(checkins):
    got = {(r.cell_lat, r.cell_lon): r.n for r in stats.grid_counts(checkins).select("cell_lat", "cell_lon", "n").collect()}
    assert got == {(10, 20): 2, (10, -20): 2, (0, 0): 1}


def test_the_hours_of_a_day_share_all_rows(checkins):
    rows = [tuple(r) for r in trends.hour_share(checkins).collect()]
    assert len(rows) == 2  # nine and twenty-three o'clock; the row without an instant has no hour


def test_a_stream_fails_when_its_earlier_table_is_missing(spark, scratch_dir):
    root = f"{scratch_dir}/versions"
    assert read_before(spark, root, 0, "n long").count() == 0
    with pytest.raises(AnalysisException):
        read_before(spark, root, 1, "n long")
    write_version(spark.range(3), root, version=1)
    assert read_before(spark, root, 1, "id long").count() == 3
