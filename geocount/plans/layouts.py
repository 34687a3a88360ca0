"""Parse raw check-in lines once and save typed layouts.

The parse (typed columns plus a reject reason) is written once as a staging
table; the accepted rows, the quarantine and each sorted layout are read from
it, so the text is parsed a single time and later steps survive lost
executors without re-parsing.  Layouts are sorted globally with a range
shuffle and written with microsecond timestamps, so Parquet row-group
statistics let later time or user filters skip data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.plans.versioned import version_path, write_version
from geocount.schema import CHECKIN_COLUMNS
from geocount.sources.lines import PARSED_COLUMNS, accepted_rows, parse_lines, rejected_rows

LAYOUT_ORDERS = {"by_user": ["user_id", "ts"], "by_time": ["ts"]}


def stage_parse(spark: SparkSession, lines: DataFrame, staging_path: str) -> DataFrame:
    """Parse and validate every line once; write it as a new version and return it.

    Rows handed out by the run before stay readable after a rerun.
    """
    version = write_version(parse_lines(lines), staging_path)
    return spark.read.parquet(version_path(staging_path, version))


def write_quarantine(staged: DataFrame, path: str) -> None:
    """Write the rejected lines (line_id, file_name, line_no, value, reason)."""
    rejected_rows(staged).write.mode("overwrite").parquet(path)


def write_layout(staged: DataFrame, path: str, order: list[str]) -> None:
    """Write accepted rows without line_id in ascending ``order``, replacing ``path``."""
    spark = staged.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    rows = accepted_rows(staged).select(*CHECKIN_COLUMNS)
    rows.orderBy(*[F.col(c).asc_nulls_first() for c in order]).write.mode("overwrite").parquet(path)


def prepare(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    layouts: tuple[str, ...] = ("by_user", "by_time"),
) -> DataFrame:
    """Stage the parse, quarantine rejects, write the requested layouts; return accepted rows with line_id."""
    staged = stage_parse(spark, lines, f"{out_dir}/staging/parsed_lines")
    write_quarantine(staged, f"{out_dir}/quarantine")
    for name in layouts:
        write_layout(staged, f"{out_dir}/layouts/{name}", LAYOUT_ORDERS[name])
    return accepted_rows(staged).select(*PARSED_COLUMNS)
