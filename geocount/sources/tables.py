"""Typed Parquet tables, read with fixed schemas and never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from geocount.schema import (
    BOX_SCHEMA,
    CHECKIN_SCHEMA,
    FEED_SCHEMA,
    LINES_SCHEMA,
    REQUEST_SCHEMA,
    SITE_SCHEMA,
    ZONE_SCHEMA,
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "user_checkins": CHECKIN_SCHEMA,
    "checkin_lines": LINES_SCHEMA,
    "checkin_feed": FEED_SCHEMA,
    "search_boxes": BOX_SCHEMA,
    "probe_sites": SITE_SCHEMA,
    "neighbor_requests": REQUEST_SCHEMA,
    "user_zones": ZONE_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """A stored table lacks a required column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(data_dir: str, pattern: str) -> str:
    """A path for streams that stands for single files as well as for folders of part files.

    Streams take a plain path for a folder; the braces make it a pattern.
    """
    return f"{data_dir.rstrip('/')}/{{{pattern}}}"


def check_schema(stored: T.StructType, expected: T.StructType, path: str) -> None:
    """Raise unless every expected column is stored, by name, with the expected type."""
    fields = {f.name: f.dataType for f in stored.fields}
    for f in expected.fields:
        if f.name not in fields:
            raise SchemaMismatchError(f"{path}: column {f.name} is missing")
        if fields[f.name] != f.dataType:
            raise SchemaMismatchError(
                f"{path}: column {f.name} is {fields[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a fixed schema, by column name, failing on a mismatch.

    The footer schema is checked first (a metadata read), then the data is read
    with the fixed schema so that no types are inferred and Catalyst can push
    filters and prune columns into the scan.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables of a data folder, with its fixed schema."""
    return read_typed(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_checkins(spark: SparkSession, path: str) -> DataFrame:
    """A saved typed check-in table: user_id, ts, lat, lon, loc_id, rows as stored."""
    return read_typed(spark, path, CHECKIN_SCHEMA)
