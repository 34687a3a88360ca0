"""The statistics reports: semicolon CSV files with CRLF line ends.

=====================  ====================================  =====================
file                   header                                row order
=====================  ====================================  =====================
stats_global.csv       key;value                             the four figures
sums_yyyymmdd.csv      yyyymmdd;value                        period ascending
sums_yyyymm.csv        yyyymm;value                          period ascending
sums_yyyy.csv          yyyy;value                            period ascending
sums_hh.csv            hh;value                              period ascending
sums_user_top100.csv   user;number of checkins               count descending
sums_location.csv      locationX;locationY;number of checkins  count descending
=====================  ====================================  =====================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.functions.timefmt import stamp14
from geocount.sources.reports import report_lines, write_report

# Labels of the four global figures, in report order.
GLOBAL_LABELS = ["number of lines", "number of users", "minimal datetime", "maximal datetime"]
# Report file and header per time grain.
TIME_REPORTS = {
    "day": ("sums_yyyymmdd", "yyyymmdd;value"),
    "month": ("sums_yyyymm", "yyyymm;value"),
    "year": ("sums_yyyy", "yyyy;value"),
    "hour": ("sums_hh", "hh;value"),
}
TOP_USERS_HEADER = "user;number of checkins"
LOCATION_HEADER = "locationX;locationY;number of checkins"


def global_rows(stats: DataFrame) -> DataFrame:
    """stats_global as ordered (ord, key, value) text rows; instants as 14-digit UTC stamps."""
    values = [
        F.col("n_rows").cast("string"),
        F.col("n_users").cast("string"),
        stamp14("min_ts"),
        stamp14("max_ts"),
    ]
    return stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("ord"), F.lit(k).alias("key"), v.alias("value"))
                    for i, (k, v) in enumerate(zip(GLOBAL_LABELS, values))
                ]
            )
        )
    )


def write_global_report(stats: DataFrame, out_dir: str) -> None:
    rows = global_rows(stats)
    write_report(rows, f"{out_dir}/stats_global.csv", ["key", "value"], "key;value",
                        [("ord", False)], single_file=True)


def write_time_reports(counts: DataFrame, out_dir: str) -> None:
    for grain, (name, header) in TIME_REPORTS.items():
        part = counts.where(F.col("grain") == grain)
        write_report(part, f"{out_dir}/{name}.csv", ["period", "n"], header,
                     [("period", False)], single_file=True)


def write_top_users_report(top: DataFrame, out_dir: str) -> None:
    write_report(top, f"{out_dir}/sums_user_top100.csv", ["user_id", "n_checkins"],
                        TOP_USERS_HEADER, [("rank", False)], single_file=True)


# Cells by count descending, then by cell ascending.
LOCATION_ORDER = [("n", True), ("cell_lat", False), ("cell_lon", False)]


def write_location_report(cells: DataFrame, out_dir: str) -> None:
    write_report(cells, f"{out_dir}/sums_location.csv", ["cell_lat", "cell_lon", "n"],
                 LOCATION_HEADER, LOCATION_ORDER, single_file=True)  # a row for each whole-degree cell


def location_report_lines(cells: DataFrame) -> DataFrame:
    """The location report as numbered lines (``line_no, line``), header first."""
    return report_lines(cells, ["cell_lat", "cell_lon", "n"], LOCATION_HEADER, LOCATION_ORDER)


def statistics_rows(stats: DataFrame, counts: DataFrame, top: DataFrame, cells: DataFrame) -> DataFrame:
    """All seven reports as (report, key, value) text rows."""
    parts = [
        global_rows(stats).select(F.lit("stats_global").alias("report"), "key", "value"),
        *[
            counts.where(F.col("grain") == g).select(
                F.lit(name).alias("report"), F.col("period").alias("key"), F.col("n").cast("string").alias("value")
            )
            for g, (name, _) in TIME_REPORTS.items()
        ],
        top.select(
            F.lit("sums_user_top100").alias("report"),
            F.col("user_id").cast("string").alias("key"),
            F.col("n_checkins").cast("string").alias("value"),
        ),
        cells.select(
            F.lit("sums_location").alias("report"),
            F.concat_ws(";", F.col("cell_lat").cast("string"), F.col("cell_lon").cast("string")).alias("key"),
            F.col("n").cast("string").alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
