"""Raw check-in lines: accepted forms, rejected forms, and the quarantine split."""

from __future__ import annotations

import datetime as dt

from geocount.sources.lines import parse_lines, quarantine_lines, read_checkin_lines, read_text_lines

UTC = dt.timezone.utc

GOOD = "0 2010-10-12T23:58:03Z 30.261599404 -97.7585805953 15372"
# Lines made up for the test, covering the accepted and the dirty forms.
CASES = [
    (1, GOOD, True),
    (2, "0   2010-10-12T23:58:03Z\t30.261599404  \t -97.7585805953 15372", True),
    (3, "  0\t2010-10-12T23:58:03Z 30.261599404 -97.7585805953 15372 \t\r", True),
    (4, "", False),
    (5, "   \t ", False),
    (6, "user ts lat lon loc", False),
    (7, "0 2010-10-12T23:58:03Z 30.2 -97.7", False),
    (8, "0 2010-10-12T23:58:03Z 30.2 -97.7 15372 9", False),
    (9, "0 2010-13-12T23:58:03Z 30.2 -97.7 15372", False),
    (10, "0 2010-10-12 23:58:03Z 30.2 -97.7 15372", False),
    (11, "0 2010-10-12T23:58:03.5Z 30.2 -97.7 15372", False),
    (12, "0 2010-10-12t23:58:03z 30.2 -97.7 15372", False),
    (13, "0 2010-10-12T23:58:03Z abc -97.7 15372", False),
    (14, "1a 2010-10-12T23:58:03Z 30.2 -97.7 15372", False),
    (15, "１ 2010-10-12T23:58:03Z 30.2 -97.7 15372", False),
    (16, "0 2010-10-12T23:58:03Z 30.2 -97.7 15372", False),
    (17, "0 2010-02-30T10:00:00Z 30.2 -97.7 15372", False),
    (18, "99999999999999999999 2010-10-12T23:58:03Z 30.2 -97.7 15372", False),
    (19, "-5 2010-10-12T23:58:03Z +30.25 -97 -1", True),
    (20, "0 2010-10-12T23:58:03Z 95.5 -197.25 3", True),
    (21, "0 2010-10-12T23:58:03Z 1e5 2 3", False),
    (22, GOOD, True),
]


def _lines(spark):
    return spark.createDataFrame(
        [(i, "f.txt", i, v) for i, v, _ in CASES], "line_id bigint, file_name string, line_no bigint, value string"
    )


def test_accepts_exactly_the_well_formed_lines(spark):
    got = {r.line_id for r in read_checkin_lines(_lines(spark)).collect()}
    assert got == {i for i, _, ok in CASES if ok}


def test_parses_fields_as_utc(spark):
    row = read_checkin_lines(_lines(spark)).where("line_id = 1").first()
    assert row.user_id == 0
    assert row.ts == dt.datetime(2010, 10, 12, 23, 58, 3)
    assert row.lat == 30.261599404 and row.lon == -97.7585805953 and row.loc_id == 15372
    signed = read_checkin_lines(_lines(spark)).where("line_id = 19").first()
    assert (signed.user_id, signed.lat, signed.lon, signed.loc_id) == (-5, 30.25, -97.0, -1)


def test_quarantine_is_the_complement(spark):
    lines = _lines(spark)
    good = {r.line_id for r in read_checkin_lines(lines).collect()}
    bad = quarantine_lines(lines).collect()
    assert good.isdisjoint({r.line_id for r in bad})
    assert good | {r.line_id for r in bad} == {i for i, _, _ in CASES}
    assert all(r.reason for r in bad)
    by_id = {r.line_id: r for r in bad}
    assert by_id[8].value == CASES[7][1] and by_id[8].file_name == "f.txt"
    assert by_id[4].reason == "blank line"


def test_repeated_lines_give_repeated_rows(spark):
    rows = read_checkin_lines(_lines(spark)).where("line_id in (1, 22)").collect()
    assert len(rows) == 2 and rows[0].ts == rows[1].ts


def test_parse_does_not_depend_on_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        instant = parse_lines(_lines(spark)).where("line_id = 1").selectExpr("unix_seconds(ts)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert instant == int(dt.datetime(2010, 10, 12, 23, 58, 3, tzinfo=UTC).timestamp())


def test_text_lines_are_numbered_per_file(spark, scratch_dir):
    import gzip
    import os

    folder = f"{scratch_dir}/text"
    os.makedirs(folder, exist_ok=True)
    # Lines made up for the test: two plain files and one gzip file.
    a = [f"{i} 2010-10-12T23:58:03Z 1.5 2.5 {i}" for i in range(3000)]
    b = ["header", "", "7 2010-10-12T23:58:03Z 1 2 3"]
    open(f"{folder}/a.txt", "w").write("\n".join(a) + "\n")
    open(f"{folder}/b.txt", "w").write("\n".join(b) + "\n")
    with gzip.open(f"{folder}/c.txt.gz", "wt") as fh:
        fh.write("\n".join(a[:10]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.value for r in read_text_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [lines[("a.txt", i + 1)] for i in range(3000)] == a
    assert [lines[("b.txt", i + 1)] for i in range(3)] == b
    assert [lines[("c.txt.gz", i + 1)] for i in range(10)] == a[:10]
    assert len(lines) == 3013
