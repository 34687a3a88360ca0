"""Plan shape: spatial joins are hash equi-joins, filters reach the scan, no Python runs per row."""

from __future__ import annotations

import pytest

from geocount.operators import stats
from geocount.plans import jobs
from geocount.sources.tables import read_table
from tests.conftest import data_root

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.neighbor_counts_wrapped_job, jobs.neighbor_user_counts_job, jobs.box_join_job,
        jobs.radius_join_job, jobs.radius_user_counts_job, jobs.range_query_job, jobs.interior_query_job,
        jobs.band_query_job, jobs.search_box_counts_job, jobs.site_radius_visitors_job,
        jobs.box_occupancy_as_of_job, jobs.snapshot_as_of_job, jobs.user_summary_job, jobs.neighbor_counts_wrapped_job,
        jobs.hotspots_job, jobs.balanced_tiles_job, jobs.dedup_checkins_job, jobs.merge_feed_into_checkins_job,
    ],
    ids=lambda j: j.__name__,
)
def test_no_nested_loops_or_python(spark, job):
    plan = _plan(job(spark, f"{data_root()}/sf0.001"))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_user_filter_reaches_the_scan(spark):
    plan = _plan(jobs.find_user_job(spark, f"{data_root()}/sf0.001"))
    assert "EqualTo(user_id,4242)" in plan


def test_time_filter_reaches_the_scan(spark):
    plan = _plan(jobs.checkins_until_job(spark, f"{data_root()}/sf0.001"))
    assert "LessThanOrEqual(ts," in plan


def test_scan_reads_only_needed_columns(spark):
    checkins = read_table(spark, f"{data_root()}/sf0.001", "user_checkins")
    assert "ReadSchema: struct<lat:double,lon:double>" in _plan(stats.grid_counts(checkins))
    assert "ReadSchema: struct<ts:timestamp>" in _plan(stats.time_counts(checkins))
