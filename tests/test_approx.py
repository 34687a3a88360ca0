"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geocount.operators import approx, stats, tiling
from geocount.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def checkins(spark):
    return read_table(spark, f"{data_root()}/sf0.1", "user_checkins")


def _within(est: dict, exact: dict):
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - x) / x for k, x in exact.items()]
    small = [abs(est[k] - x) <= 0.1 * x for k, x in exact.items() if x <= 100]
    assert all(small)
    assert max(errs) <= 0.2
    assert sum(e <= 0.1 for e in errs) >= 0.95 * len(errs)


def test_daily_distinct_users(checkins):
    est = {r.day: r.n_users_est for r in approx.approx_daily_users(checkins).collect()}
    exact = {r.day: r.n_users for r in stats.daily_active_users(checkins).collect()}
    _within(est, exact)


def test_cell_distinct_users(checkins):
    est = {(r.cell_lat, r.cell_lon): r.n_users_est for r in approx.approx_cell_users(checkins).collect()}
    exact_df = checkins.where("isnotnull(lat) and isnotnull(lon) and not isnan(lat) and not isnan(lon)")
    exact = {
        (r[0], r[1]): r[2]
        for r in exact_df.groupBy(F.col("lat").try_cast("int"), F.col("lon").try_cast("int"))
        .agg(F.count_distinct("user_id")).collect()
    }
    _within(est, exact)


def _rank_ok(values: list, q: float, v) -> bool:
    n = len(values)
    below = sum(x < v for x in values)
    at_or_below = sum(x <= v for x in values)
    return v in values and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_per_user_quantiles(checkins):
    counts = [r[0] for r in checkins.groupBy("user_id").count().select("count").collect()]
    rows = approx.approx_checkins_per_user_quantiles(checkins).orderBy("q").collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    assert all(_rank_ok(counts, r.q, r.value) for r in rows)
    assert rows[0].value <= rows[1].value <= rows[2].value


def test_feed_lag_quantiles(spark):
    feed = read_table(spark, f"{data_root()}/sf0.1", "checkin_feed")
    lags = feed.select(
        F.to_date("arrived_at").alias("d"),
        ((F.unix_micros("arrived_at") - F.unix_micros("ts")) / 1e6).alias("lag"),
    ).collect()
    by_day = {}
    for r in lags:
        by_day.setdefault(r.d, []).append(r.lag)
    for r in approx.approx_feed_lag_quantiles(feed).collect():
        vals = by_day[r.arrival_day]
        assert r.n_rows == len(vals)
        for q, v in ((0.5, r.lag_p50), (0.9, r.lag_p90), (0.99, r.lag_p99)):
            assert _rank_ok(vals, q, v)


def test_heavy_users(checkins):
    total = checkins.count()
    exact = {r.user_id: r[1] for r in checkins.groupBy("user_id").count().collect()}
    got = {r.user_id: r.n_est for r in approx.approx_heavy_users(checkins).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[u] >= 0.005 * total and abs(n - exact[u]) <= 0.001 * total for u, n in got.items())


def test_approx_median_split(checkins):
    rows = tiling.approx_median_split(checkins, "lat").select("lat", "pivot").collect()
    pivots = {r.pivot for r in rows}
    assert len(pivots) == 1
    p = pivots.pop()
    lats = [r.lat for r in rows]
    n = len(lats)
    assert p in lats
    assert abs(sum(x < p for x in lats) - n / 2) <= 0.01 * n
    assert sum(x <= p for x in lats) >= n / 2 - 0.01 * n
