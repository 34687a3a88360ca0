"""From text files with all kinds of line ends to saved tables and reports; the lines are made up for the test."""

from __future__ import annotations

import glob
import gzip

from geocount.plans.jobs import text_files_to_reports

LINES = [f"{user}\t2022-04-0{user}T09:30:00Z\t{10 + user / 100}\t20.5\t7" for user in range(1, 7)]


def test_reports_come_from_plain_and_gzip_files(spark, scratch_dir):
    folder, out = f"{scratch_dir}/text-run/text", f"{scratch_dir}/text-run/out"
    spark.createDataFrame([], "value string").write.text(folder)
    with open(f"{folder}/a.txt", "wb") as f:
        f.write("\n".join([*LINES[:2], "no check-in", ""]).encode())
    with open(f"{folder}/b.txt", "wb") as f:
        f.write("\r".join(LINES[2:4]).encode())
    with gzip.open(f"{folder}/c.txt.gz", "wb") as f:
        f.write("\r\n".join([*LINES[4:], LINES[4], "é"]).encode())
    for _ in range(2):
        rows = {(r.report, r.key): r.value for r in text_files_to_reports(spark, folder, out).collect()}
        assert rows["stats_global", "number of lines"] == "7"
        assert rows["sums_yyyymmdd", "20220405"] == "2"
        assert rows["sums_location", "10;20"] == "7"
        assert [rows["num_neighbors", str(u)] for u in range(1, 7)] == ["2", "3", "4", "4", "3", "2"]
        bad = spark.read.parquet(f"{out}/quarantine").select("value", "line_no").collect()
        assert sorted(map(tuple, bad)) == [("no check-in", 3), ("é", 4)]
        by_user = spark.read.parquet(f"{out}/layouts/by_user")
        assert by_user.count() == spark.read.parquet(f"{out}/layouts/by_time").count() == 7
    assert len(glob.glob(f"{out}/reports/sums_*.csv/part-*")) == 6


def test_the_grid_report_is_one_file_without_adaptive_plans(spark, scratch_dir):
    from geocount.plans.reports import write_location_report

    cells = spark.range(100).selectExpr("cast(id as int) as cell_lat", "0 as cell_lon", "id as n").repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_location_report(cells, f"{scratch_dir}/grid")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    (part,) = glob.glob(f"{scratch_dir}/grid/sums_location.csv/part-*")
    lines = open(part, "rb").read().split(b"\r\n")
    assert lines[:2] == [b"locationX;locationY;number of checkins", b"99;0;99"] and len(lines) == 102
