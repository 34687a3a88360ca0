"""Typed tables are read by name with their fixed schema, and a mismatch fails the job."""

from __future__ import annotations

import datetime as dt

import pytest

from geocount.sources.tables import SchemaMismatchError, read_checkins


def _write(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(folder)


def test_reads_by_name_with_the_fixed_schema(spark, scratch_dir):
    path = f"{scratch_dir}/ok"
    # Columns stored in another order, plus one extra: read by name, extra dropped.
    _write(spark, path, [(1.5, 7, dt.datetime(2022, 1, 1), 2.5, 9, "x"), (float("nan"), 7, None, None, None, "y")],
           "lat double, user_id long, ts timestamp, lon double, loc_id long, note string")
    df = read_checkins(spark, path)
    assert df.columns == ["user_id", "ts", "lat", "lon", "loc_id"]
    rows = sorted(df.collect(), key=lambda r: r.ts is None)
    assert rows[0].user_id == 7 and rows[0].lat == 1.5 and rows[1].ts is None


@pytest.mark.parametrize(
    "schema,row",
    [
        ("user_id long, ts timestamp, lat double, lon double", (1, dt.datetime(2022, 1, 1), 1.0, 2.0)),
        ("user_id long, ts timestamp, lat string, lon double, loc_id long", (1, dt.datetime(2022, 1, 1), "1", 2.0, 3)),
        ("user_id int, ts timestamp, lat double, lon double, loc_id long", (1, dt.datetime(2022, 1, 1), 1.0, 2.0, 3)),
    ],
    ids=["missing column", "text latitude", "narrow user id"],
)
def test_mismatch_fails(spark, scratch_dir, schema, row):
    path = f"{scratch_dir}/bad-{abs(hash(schema))}"
    _write(spark, path, [row], schema)
    with pytest.raises(SchemaMismatchError):
        read_checkins(spark, path)
