"""Raw check-in text to typed rows, with a quarantine for rejected lines.

A good line has five fields separated by runs of spaces or tabs: user id,
instant as ``yyyy-MM-ddTHH:mm:ssZ`` (UTC), latitude, longitude, venue id.
Leading and trailing ASCII spaces, tabs and carriage returns are removed
first.  Everything else (blank lines, headers, no-break spaces, full-width
digits, fractional seconds, lower-case ``t``/``z``, four or six fields,
impossible dates, values beyond 64 bits) is rejected with a reason.  The whole
check is one projection of built-in functions, so parsing is code-generated
and runs in the scan's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocount.schema import CHECKIN_COLUMNS

# Field rules (\z is the very end; $ would also allow a line break before it): signed ASCII integer, the fixed instant form, signed decimal.
INTEGER_RE = r"^-?[0-9]+\z"
INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

PARSED_COLUMNS = ["line_id", *CHECKIN_COLUMNS]


def _int_field(f: Column) -> Column:
    return F.when(f.rlike(INTEGER_RE), f.try_cast("bigint"))


def _decimal_field(f: Column) -> Column:
    return F.when(f.rlike(DECIMAL_RE), f.try_cast("double"))


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add parsed check-in columns and ``reason`` (null for accepted lines).

    Keeps every input column.  ``user_id, ts, lat, lon, loc_id`` are filled
    only for accepted lines.
    """
    trimmed = F.regexp_replace(F.col(value_col), r"^[ \t\r]+|[ \t\r]+$", "")
    df = lines.withColumn("__fields", F.split(trimmed, r"[ \t]+"))
    fields = F.col("__fields")
    n = F.size(fields)
    f = [F.get(fields, i) for i in range(5)]
    df = df.withColumns(
        {
            "__n": n,
            "__blank": F.coalesce(trimmed == F.lit(""), F.lit(True)),
            "__user": _int_field(f[0]),
            "__ts": F.when(
                f[1].rlike(INSTANT_RE),
                F.try_to_timestamp(f[1], F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
            ),
            "__lat": _decimal_field(f[2]),
            "__lon": _decimal_field(f[3]),
            "__loc": _int_field(f[4]),
        }
    )
    reason = (
        F.when(F.col("__blank"), F.lit("blank line"))
        .when(F.col("__n") != 5, F.concat(F.lit("expected 5 fields, found "), F.col("__n").cast("string")))
        .when(F.col("__user").isNull(), F.lit("bad user id"))
        .when(F.col("__ts").isNull(), F.lit("bad instant"))
        .when(F.col("__lat").isNull(), F.lit("bad latitude"))
        .when(F.col("__lon").isNull(), F.lit("bad longitude"))
        .when(F.col("__loc").isNull(), F.lit("bad venue id"))
    )
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    result = F.struct(
        F.col("reason").alias("reason"),
        F.when(ok, F.col("__user")).alias("user_id"),
        F.when(ok, F.col("__ts")).alias("ts"),
        F.when(ok, F.col("__lat")).alias("lat"),
        F.when(ok, F.col("__lon")).alias("lon"),
        F.when(ok, F.col("__loc")).alias("loc_id"),
    )
    # Emitting the result through a one-element inline keeps later filters on
    # ``reason`` above it: otherwise the optimizer pushes them down into the
    # scan and re-evaluates the split and every field test once per reference.
    return df.select(*lines.columns, F.inline(F.array(result)))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of accepted lines: line_id, user_id, ts, lat, lon, loc_id."""
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rejected lines as stored, with where they came from and why."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "value", "reason"
    )


def read_checkin_lines(lines: DataFrame) -> DataFrame:
    """Typed check-in rows from raw lines; one row per accepted line."""
    return accepted_rows(parse_lines(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that :func:`read_checkin_lines` rejects, with a reason."""
    return rejected_rows(parse_lines(lines))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files (plain or gzip) as lines with file name, 1-based line number and a line id.

    Lines are numbered without gathering a file in one task: each input split
    numbers its own lines (splits of one file are read in order), and a small
    table of per-split line counts (one row per split) gives every split its
    offset within its file.  Gzip files are a single split each anyway.
    """
    raw = spark.read.text(path).select(
        "value",
        F.input_file_name().alias("file_name"),
        F.spark_partition_id().alias("__split"),
        F.monotonically_increasing_id().alias("__mono"),
    )
    within = raw.withColumn(
        "__pos", F.row_number().over(Window.partitionBy("file_name", "__split").orderBy("__mono"))
    )
    counts = raw.groupBy("file_name", "__split").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "file_name",
        "__split",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy("file_name").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__off"),
    )
    numbered = within.join(offsets, ["file_name", "__split"]).withColumn(
        "line_no", (F.col("__off") + F.col("__pos")).cast("bigint")
    )
    return numbered.select(
        F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "value"
    )


def write_sample(values: DataFrame, path: str) -> None:
    """Write a sample's ``value`` column as one gzip text file that the line reader can read back.

    Samples are bounded by their requested size, so one task writes them;
    the target folder is replaced.
    """
    values.select("value").coalesce(1).write.mode("overwrite").option("compression", "gzip").text(path)
