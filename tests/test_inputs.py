"""Inputs as large tables come: folders of part files, other splits, stray characters."""

from __future__ import annotations

import os

from geocount.operators.sampling import sample_lines
from geocount.sources.lines import parse_lines


def test_a_carriage_return_inside_a_line_is_rejected(spark):
    good = ["12", "2022-04-15T09:30:00Z", "1.5", "2.5", "7"]  # made up for the test
    lines = ["\t".join(good)] + ["\t".join([*good[:i], good[i] + "\r", *good[i + 1 :]]) for i in range(4)]
    rows = parse_lines(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    accepted = {r.value for r in rows if r.reason is None}
    assert accepted == {lines[0]}


def test_a_sample_does_not_depend_on_the_splits(spark):
    lines = spark.range(20_000).withColumnRenamed("id", "line_id")
    draws = [sorted(r.line_id for r in sample_lines(lines.repartition(n), 3_000, 7).collect()) for n in (2, 9)]
    assert draws[0] == draws[1]
    assert 2_700 < len(draws[0]) < 3_300
    assert len(set(draws[0])) < len(draws[0])
