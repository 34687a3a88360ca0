"""Properties that hold on any input: coverage, orderings between counts, and sums over grains."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geocount.operators import neighbors, stats, trends
from geocount.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def checkins(request, spark):
    import os

    root = data_root()
    path = f"{root}/{request.param}" if os.path.isdir(f"{root}/{request.param}") else f"{root}/../{request.param}"
    return read_table(spark, path, "user_checkins")


def test_counts_cover_exactly_the_snapshot(checkins):
    snap = {r.user_id for r in neighbors.position_snapshot(checkins, "20220415").collect()}
    counts = neighbors.neighbor_counts(checkins, "20220415", 5.0).collect()
    assert [r.user_id for r in counts if r.user_id in snap] == [r.user_id for r in counts]
    assert {r.user_id for r in counts} == snap and len(counts) == len(snap)


def test_user_counts_never_below_coordinate_counts(checkins):
    bundle = neighbors.snapshot_bundle(checkins, "20220415", 5.0).collect()
    assert all(r.n_box_users >= r.n_neighbors >= 0 for r in bundle)
    assert all(r.n_radius_users >= 0 for r in bundle)


def test_wrapped_counts_never_below_plain_counts(checkins):
    plain = {r.user_id: r.n_neighbors for r in neighbors.neighbor_counts(checkins, "20220415", 5.0).collect()}
    wrapped = {r.user_id: r.n_neighbors for r in neighbors.neighbor_counts(checkins, "20220415", 5.0, wrap=True).collect()}
    assert plain.keys() == wrapped.keys() and all(wrapped[u] >= plain[u] for u in plain)


def test_every_time_grain_sums_to_the_rows_with_an_instant(checkins):
    n = checkins.where(F.col("ts").isNotNull()).count()
    sums = {r.grain: r[1] for r in stats.time_counts(checkins).groupBy("grain").agg(F.sum("n")).collect()}
    assert sums == {"day": n, "month": n, "year": n, "hour": n}
    series = {r.grain: r[1] for r in trends.period_series(checkins).groupBy("grain").agg(F.sum("n")).collect()}
    assert series == {"day": n, "month": n}


def test_histogram_sums_to_the_snapshot_users(checkins):
    counts = neighbors.neighbor_counts(checkins, "20220415", 5.0)
    hist = neighbors.neighbor_histogram_of(counts, 8).collect()
    assert sum(r.n_users for r in hist) == counts.count()
    assert all((r.bin_start - 1) % 8 == 0 for r in hist)


def test_statistics_summary_agrees_with_single_jobs(checkins):
    summary = stats.summary_counts(checkins)
    assert stats.global_from_summary(summary).first() == stats.stats_global(checkins).first()
    a = sorted(tuple(r) for r in stats.time_from_summary(summary).collect())
    b = sorted(tuple(r) for r in stats.time_counts(checkins).collect())
    assert a == b
    assert sorted(tuple(r) for r in stats.grid_from_summary(summary).collect()) == sorted(
        tuple(r) for r in stats.grid_counts(checkins).collect()
    )
    assert [tuple(r) for r in stats.top_from_summary(summary, 100).collect()] == [
        tuple(r) for r in stats.top_users(checkins, 100).collect()
    ]
