"""CSV reports: exact bytes, ordering and line numbers."""

from __future__ import annotations

import glob
import os

from geocount.sources.reports import report_lines, write_report


def _read(path: str) -> bytes:
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))


def test_default_report_bytes(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "key string, value int")
    out = f"{scratch_dir}/r1.csv"
    write_report(df, out, ["key", "value"], "key;value", [("key", False)], single_file=True)
    assert _read(out) == b"key;value\r\na;1\r\nb;2\r\n"


def test_custom_separator_and_line_end(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "key string, value int")
    out = f"{scratch_dir}/r2.csv"
    write_report(df, out, ["key", "value"], "key,value", [("key", False)], sep=",", line_sep="\r")
    assert _read(out) == b"key,value\ra,1\rb,2\r"


def test_rerun_replaces_the_report(spark, scratch_dir):
    out = f"{scratch_dir}/r3.csv"
    df = spark.createDataFrame([("a", 1)], "key string, value int")
    write_report(df, out, ["key", "value"], "key;value", [("key", False)])
    write_report(df, out, ["key", "value"], "key;value", [("key", False)])
    assert _read(out) == b"key;value\r\na;1\r\n"


def test_large_report_keeps_order_across_part_files(spark, scratch_dir):
    df = spark.range(0, 5000).selectExpr("id % 97 AS k", "id AS v").repartition(7)
    out = f"{scratch_dir}/r4.csv"
    write_report(df, out, ["k", "v"], "k;v", [("k", True), ("v", False)])
    lines = _read(out).decode().split("\r\n")[:-1]
    assert lines[0] == "k;v" and len(lines) == 5001
    body = [tuple(map(int, x.split(";"))) for x in lines[1:]]
    assert body == sorted(body, key=lambda t: (-t[0], t[1]))


def test_line_numbers_are_consecutive(spark):
    df = spark.range(0, 3000).selectExpr("id % 13 AS n", "id AS c").repartition(5)
    rows = report_lines(df, ["n", "c"], "n;c", [("n", True), ("c", False)]).collect()
    nums = sorted(r.line_no for r in rows)
    assert nums == list(range(1, 3002))
    ordered = [r.line for r in sorted(rows, key=lambda r: r.line_no)]
    assert ordered[0] == "n;c" and ordered[1] == "12;12"
