"""Runnable jobs: each takes a session and the folder holding the input tables.

Each job reads the tables it needs with their fixed schemas, runs its
operators with the job's standard parameters, writes what the job writes
(layouts, reports, quarantines) under the session's output root, and returns
the job's result as a DataFrame for the caller to collect or save.

Standard parameters: cutoff 2022-04-15 00:00:00 UTC (typed ``20220415``),
neighbourhood size 5 km, user 4242 for the single-user lookup, top 100 users,
top 10 users per month, histogram bins of width 8, a sample of 1000 lines,
64 balanced tiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.config import spread, use_utc
from geocount.functions.geo import with_neighborhood_box
from geocount.operators import approx, feed, filters, history, local_time, meetings, nearest, neighbors
from geocount.operators import publication, quality, recommendations, sampling, settlements, snapshot, stats, succession, tiling, trends
from geocount.functions.timefmt import cutoff_literal
from geocount.operators import sites as sites_ops
from geocount.plans import layouts, reports
from geocount.plans.merge import merge_into_table
from geocount.plans.outputs import job_dir
from geocount.plans.versioned import version_path, write_version
from geocount.plans.requests import NEIGHBOR_HEADER, report_name, run_requests
from geocount.sources import lines as text
from geocount.sources.reports import write_report
from geocount.sources.tables import read_checkins, read_table

CUTOFF = "20220415"
KM = 5.0
FIND_USER = 4242
TOP_K = 100
MONTHLY_TOP_K = 10
HISTOGRAM_WIDTH = 8
NEAREST = 5
SAMPLE_SIZE = 1000
SAMPLE_SEED = 20220415
TILE_DEPTH = 6
SERIES_CUTOFFS = [dt.datetime(2022, 4, d, tzinfo=dt.timezone.utc) for d in range(1, 31)]


def _checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "user_checkins")


def _saved(df: DataFrame, path: str) -> DataFrame:
    """Write a result once, as a new version under ``path``, and return that version.

    The job's reports and its caller both read the saved copy, so the input is
    scanned once; a result stays readable after the next rerun (see
    :mod:`geocount.plans.versioned`).
    """
    version = write_version(df, path)
    return df.sparkSession.read.parquet(version_path(path, version))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, spread over the cores when the file arrives in fewer splits (parsing is CPU-bound)."""
    return spread(_table(spark, data_dir, "checkin_lines"))


# Sources, layouts and samples -------------------------------------------------

def read_checkins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the well-formed raw lines."""
    return text.read_checkin_lines(_lines(spark, data_dir))


def quarantine_bad_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejected raw lines with a reason."""
    return _saved(text.quarantine_lines(_lines(spark, data_dir)), job_dir(spark, data_dir, "quarantine"))


def read_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved typed check-in table, read with its fixed schema."""
    return _checkins(spark, data_dir)


def sort_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return layouts.prepare(spark, lines, job_dir(spark, data_dir, "sort_by_user"), ("by_user",))


def sort_by_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return layouts.prepare(spark, lines, job_dir(spark, data_dir, "sort_by_time"), ("by_time",))


def prepare_layouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return layouts.prepare(spark, lines, job_dir(spark, data_dir, "layouts"), ("by_user", "by_time"))


def sample_checkins_job(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """About ``n`` raw lines drawn with replacement; saved as rows and as one gzip text file."""
    lines = _table(spark, data_dir, "checkin_lines").select("line_id", "value")
    out = job_dir(spark, data_dir, "sample")
    drawn = sampling.sample_lines(lines, n, seed)
    saved = _saved(drawn, f"{out}/rows")
    text.write_sample(saved, f"{out}/lines")
    return saved


# Statistics and reports -------------------------------------------------------

def stats_global_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, data_dir, "reports")
    result = _saved(stats.stats_global(_checkins(spark, data_dir)), f"{out}/stats_global")
    reports.write_global_report(result, out)
    return result


def time_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, data_dir, "reports")
    result = _saved(stats.time_counts(_checkins(spark, data_dir)), f"{out}/time_counts")
    reports.write_time_reports(result, out)
    return result


def top_users_job(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    out = job_dir(spark, data_dir, "reports")
    result = _saved(stats.top_users(_checkins(spark, data_dir), k), f"{out}/top_users")
    reports.write_top_users_report(result, out)
    return result


def grid_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, data_dir, "reports")
    result = _saved(stats.grid_counts(_checkins(spark, data_dir)), f"{out}/grid_counts")
    reports.write_location_report(result, out)
    return result


def write_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid-count report as numbered lines; also written as a CSV file."""
    out = job_dir(spark, data_dir, "report")
    cells = _saved(stats.grid_counts(_checkins(spark, data_dir)), f"{out}/grid_counts")
    reports.write_location_report(cells, out)
    return reports.location_report_lines(cells)


def statistics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven statistics reports from one scan, written and returned as rows."""
    return write_statistics(_checkins(spark, data_dir), job_dir(spark, data_dir, "statistics"))


def write_statistics(checkins: DataFrame, out: str) -> DataFrame:
    """Write the seven statistics reports of a check-in table and return their rows.

    The one-pass summary is saved first; the reports are small views of it.
    """
    saved = _saved(stats.summary_counts(checkins), f"{out}/summary")
    reports.write_global_report(stats.global_from_summary(saved), out)
    reports.write_time_reports(stats.time_from_summary(saved), out)
    reports.write_top_users_report(stats.top_from_summary(saved, TOP_K), out)
    reports.write_location_report(stats.grid_from_summary(saved), out)
    return reports.statistics_rows(
        stats.global_from_summary(saved), stats.time_from_summary(saved),
        stats.top_from_summary(saved, TOP_K), stats.grid_from_summary(saved),
    )


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.calendar_features(_checkins(spark, data_dir))


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_active_users(_checkins(spark, data_dir))


def user_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_summary(_checkins(spark, data_dir))


def monthly_top_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_top_users(_checkins(spark, data_dir), MONTHLY_TOP_K)


# From text files to reports --------------------------------------------------------

def text_files_to_reports(spark: SparkSession, text_path: str, out: str, cutoff: str = CUTOFF, km: float = KM) -> DataFrame:
    """Load check-in text files and compute all reports from the saved tables.

    ``text_path`` is a folder of UTF-8 files, plain or gzip, whose lines end at LF,
    CR or CR LF.  Below ``out`` this writes ``quarantine`` (rejected lines with file
    and line number), ``layouts/by_user`` and ``layouts/by_time``, the seven statistics
    reports and the neighbour report; a rerun replaces them.  Returns all report
    rows as ``report, key, value``, the neighbour counts as report ``num_neighbors``.
    """
    use_utc(spark)
    layouts.prepare(spark, text.read_text_lines(spark, text_path), out)
    by_time = read_checkins(spark, f"{out}/layouts/by_time")
    by_user = read_checkins(spark, f"{out}/layouts/by_user")
    counts = write_neighbor_counts(by_user, f"{out}/reports", cutoff, km)
    counts = counts.select(
        F.lit("num_neighbors").alias("report"), F.col("user_id").cast("string").alias("key"), F.col("n_neighbors").cast("string").alias("value")
    )
    return write_statistics(by_time, f"{out}/reports").unionByName(counts)


# Trends ------------------------------------------------------------------------

def period_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.period_series(_checkins(spark, data_dir))


def hour_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hour_share(_checkins(spark, data_dir))


def daily_moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_moving_average(_checkins(spark, data_dir))


def hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hotspots(_checkins(spark, data_dir))


def hotspot_monthly_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hotspot_monthly_series(_checkins(spark, data_dir))


# Selections ----------------------------------------------------------------------

def find_user_job(spark: SparkSession, data_dir: str, user_id: int = FIND_USER) -> DataFrame:
    return filters.find_user(_checkins(spark, data_dir), user_id)


def checkins_until_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return snapshot.checkins_until(_checkins(spark, data_dir), cutoff)


def snapshot_as_of_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return snapshot.snapshot_as_of(_checkins(spark, data_dir), cutoff)


def range_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.range_query(_table(spark, data_dir, "search_boxes"), _checkins(spark, data_dir))


def interior_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.interior_query(_table(spark, data_dir, "search_boxes"), _checkins(spark, data_dir))


def band_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.band_query(_table(spark, data_dir, "search_boxes"), _checkins(spark, data_dir))


def search_box_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.search_box_counts(_table(spark, data_dir, "search_boxes"), _checkins(spark, data_dir))


def box_occupancy_as_of_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    snap = neighbors.position_snapshot(_checkins(spark, data_dir), cutoff, shared=False)
    return filters.box_occupancy(_table(spark, data_dir, "search_boxes"), snap)


# Neighbours ----------------------------------------------------------------------

def neighborhood_boxes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catchment box of every probe site; null corners for a null site or size, or size <= 0."""
    sites = _table(spark, data_dir, "probe_sites")
    boxes = with_neighborhood_box(sites, F.col("km"))
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("km") > 0)
    return boxes.select(
        "site_id", *[F.when(ok, F.col(c)).alias(c) for c in ("min_lat", "min_lon", "max_lat", "max_lon")]
    )


def site_catchment_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe site: check-ins and distinct users ever inside its catchment box."""
    boxes = neighborhood_boxes_job(spark, data_dir).withColumnRenamed("site_id", "box_id")
    usable = filters.usable_boxes(boxes).select("box_id")
    counts = filters.search_box_counts(boxes, _checkins(spark, data_dir))
    flagged = counts.join(usable.withColumn("__ok", F.lit(True)), "box_id", "left")
    return flagged.select(
        F.col("box_id").alias("site_id"),
        F.when(F.col("__ok"), F.col("n_checkins")).alias("n_checkins"),
        F.when(F.col("__ok"), F.col("n_users")).alias("n_users"),
    )


def site_radius_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe site: valid check-ins and distinct users within its radius, over all times."""
    return sites_ops.site_radius_visitors(_table(spark, data_dir, "probe_sites"), _checkins(spark, data_dir))


def users_by_location_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    snap = neighbors.position_snapshot(_checkins(spark, data_dir), cutoff, shared=False)
    return neighbors.users_by_location(snap)


def neighbor_counts_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, km: float = KM) -> DataFrame:
    """The flagship neighbour count; also written as ``num_neighbors_<dt>_<km>.csv``."""
    return write_neighbor_counts(_checkins(spark, data_dir), job_dir(spark, data_dir, "neighbors"), cutoff, km)


def write_neighbor_counts(checkins: DataFrame, out: str, cutoff: str, km: float) -> DataFrame:
    """Write the neighbour report of a check-in table and return its rows."""
    result = _saved(neighbors.neighbor_counts(checkins, cutoff, km), f"{out}/counts")
    write_report(result, f"{out}/{report_name(cutoff, km)}", ["user_id", "n_neighbors"],
                         NEIGHBOR_HEADER, [("user_id", False)])
    return result


def neighbor_counts_wrapped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.neighbor_counts(_checkins(spark, data_dir), CUTOFF, KM, wrap=True)


def neighbor_counts_by_venue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and their mean neighbour count per venue at the cutoff."""
    return neighbors.neighbor_counts_by_venue(_checkins(spark, data_dir), CUTOFF, KM)


def neighbor_user_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.neighbor_user_counts(_checkins(spark, data_dir), CUTOFF, KM)


def box_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.box_join(_checkins(spark, data_dir), CUTOFF, KM)


def radius_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.radius_join(_checkins(spark, data_dir), CUTOFF, KM)


def radius_user_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.radius_user_counts(_checkins(spark, data_dir), CUTOFF, KM)


def nearest_users_job(spark: SparkSession, data_dir: str, k: int = NEAREST) -> DataFrame:
    """The nearest other users of every user at the cutoff, with their distance."""
    return nearest.nearest_users(neighbors.position_snapshot(_checkins(spark, data_dir), CUTOFF), k)


def neighbor_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = neighbors.neighbor_counts(_checkins(spark, data_dir), CUTOFF, KM)
    return neighbors.neighbor_histogram_of(counts, HISTOGRAM_WIDTH)


def neighbor_count_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.neighbor_count_series(_checkins(spark, data_dir), SERIES_CUTOFFS, KM)


def snapshot_report_bundle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour, box-user and radius-user counts and histogram bin from one snapshot; writes two reports."""
    bundle = neighbors.snapshot_bundle(_checkins(spark, data_dir), CUTOFF, KM, HISTOGRAM_WIDTH)
    out = job_dir(spark, data_dir, "bundle")
    saved = _saved(bundle, f"{out}/bundle")
    write_report(saved, f"{out}/{report_name(CUTOFF, KM)}", ["user_id", "n_neighbors"],
                         NEIGHBOR_HEADER, [("user_id", False)])
    hist = saved.groupBy("bin_start").agg(F.count(F.lit(1)).alias("n_users"))
    write_report(hist, f"{out}/neighbor_histogram.csv", ["bin_start", "n_users"],
                 "bin_start;number of users", [("bin_start", False)], single_file=True)
    return saved


def neighbor_requests_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and answer every submitted neighbour request."""
    requests = _table(spark, data_dir, "neighbor_requests")
    return run_requests(spark, requests, _checkins(spark, data_dir), job_dir(spark, data_dir, "requests"))


# Movement ------------------------------------------------------------------------

def dwell_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every user: successive check-ins at one coordinate."""
    return succession.dwell_sessions(_checkins(spark, data_dir))


def travel_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance travelled and impossibly fast moves per user."""
    return succession.travel_profile(_checkins(spark, data_dir))


def cell_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys between whole-degree cells."""
    return succession.cell_flows(_checkins(spark, data_dir))


def co_location_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users seen at one coordinate within an hour."""
    return meetings.co_location_pairs(_checkins(spark, data_dir))


def location_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements: places linked by steps of at most a kilometre."""
    return settlements.location_clusters(_checkins(spark, data_dir))


def contact_tracing_job(spark: SparkSession, data_dir: str, user_id: int = FIND_USER, cutoff: str = CUTOFF) -> DataFrame:
    """Everyone reachable from one user through successive meetings after the cutoff."""
    return meetings.contact_tracing(_checkins(spark, data_dir), user_id, cutoff_literal(cutoff))


def anonymous_monthly_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts in the finest squares with at least ten users."""
    return publication.anonymous_monthly_map(_checkins(spark, data_dir))


def venue_recommendations_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Ten venues for every user, learned from the check-ins up to the cutoff."""
    return recommendations.venue_recommendations(snapshot.checkins_until(_checkins(spark, data_dir), cutoff))


def local_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins and users per home zone, weekday and local hour."""
    return local_time.local_hour_profile(_checkins(spark, data_dir), _table(spark, data_dir, "user_zones"))


# Order statistics and tiles --------------------------------------------------------

def median_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiling.median_split(_checkins(spark, data_dir), "lat")


def approx_median_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiling.approx_median_split(_checkins(spark, data_dir), "lat")


def balanced_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiling.balanced_tiles(_checkins(spark, data_dir), TILE_DEPTH)


def approx_balanced_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiling.approx_balanced_tiles(_checkins(spark, data_dir), TILE_DEPTH)


def tile_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiling.tile_summary(tiling.balanced_tiles(_checkins(spark, data_dir), TILE_DEPTH))


# Quality and feed ------------------------------------------------------------------

def dedup_checkins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table without exact repeated rows."""
    return _saved(quality.dedup_checkins(_checkins(spark, data_dir)), job_dir(spark, data_dir, "dedup_checkins"))


def validate_checkins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_checkins(_checkins(spark, data_dir))


def feed_latest_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_latest_events(_table(spark, data_dir, "checkin_feed"))


def merge_feed_into_checkins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the check-in table with the feed's new events merged in; a rerun gives the same table."""
    return merge_into_table(
        spark, _checkins(spark, data_dir), _table(spark, data_dir, "checkin_feed"),
        job_dir(spark, data_dir, "merged_checkins"),
    )


def clean_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean history from the check-in table, the raw lines and the feed.

    Writes the history, the rejected lines, and the rows that can't be restored with
    their source; a rerun replaces them.
    """
    out = job_dir(spark, data_dir, "history")
    parsed = layouts.stage_parse(spark, _lines(spark, data_dir), f"{out}/staging/parsed_lines")
    layouts.write_quarantine(parsed, f"{out}/rejected_lines")
    events = _saved(feed.feed_latest_events(_table(spark, data_dir, "checkin_feed")), f"{out}/staging/events")
    sources = {"user_checkins": _checkins(spark, data_dir), "checkin_lines": text.accepted_rows(parsed), "checkin_feed": events}
    rows = history.restore_positions(history.merge_sources(sources))
    rows.where(~history.is_usable()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return _saved(history.clean_history(rows), f"{out}/clean")


# Approximate summaries --------------------------------------------------------------

def approx_daily_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_users(_checkins(spark, data_dir))


def approx_cell_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_cell_users(_checkins(spark, data_dir))


def approx_checkins_per_user_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_checkins_per_user_quantiles(_checkins(spark, data_dir))


def approx_feed_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_feed_lag_quantiles(_table(spark, data_dir, "checkin_feed"))


def approx_heavy_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_users(_checkins(spark, data_dir))
