"""Semicolon-separated CSV reports with a header and CRLF line ends.

A report is rendered as text lines in Spark: the header is line 1 and the
rows follow in the report's order, given as ``(column, descending)`` pairs.
Rendering and numbering are distributed: the body is range-partitioned by the
sort key, each partition numbers its own rows, and a tiny table of
per-partition counts (one row per partition, so its size is bounded by the
partition count) gives every partition its offset.  The written report is the
folder Spark writes, its part files in line order; nothing is quoted, as the
values are numbers, ids and fixed labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.config import materialize

Order = Sequence[tuple[str, bool]]


def render_line(columns: Sequence[str], sep: str = ";") -> Column:
    """One text line per row: the columns as plain text joined by ``sep``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def _sort_keys(order: Order, prefix: str = "__k") -> list[Column]:
    keys = []
    for i, (_, desc) in enumerate(order):
        c = F.col(f"{prefix}{i}")
        keys.append(c.desc_nulls_last() if desc else c.asc_nulls_first())
    return keys


def _key_values(order: Order, prefix: str = "__k") -> list[Column]:
    return [F.col(name).alias(f"{prefix}{i}") for i, (name, _) in enumerate(order)]


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "line_no", start: int = 1, kind: str = "int"
) -> DataFrame:
    """Add consecutive row numbers in the given total order, without a single-task window.

    Range-partition by the order, number rows within each partition, then add
    the running count of the partitions before it.  The partitioned rows are
    saved first: a second range shuffle may draw other bounds.
    """
    keyed = materialize(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))
    within = keyed.withColumn("__pos", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    counts = within.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__part", "__offset")
    return (
        within.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__pos") + F.lit(start - 1)).cast(kind))
        .drop("__part", "__pos", "__offset")
    )


def report_lines(df: DataFrame, columns: Sequence[str], header: str, order: Order, sep: str = ";") -> DataFrame:
    """The report as ``line_no int, line string``: header first, then rows in ``order``."""
    body = df.select(*_key_values(order), render_line(columns, sep).alias("line"))
    numbered = number_rows(body, _sort_keys(order), name="line_no", start=2).select("line_no", "line")
    head = df.sparkSession.createDataFrame([(1, header)], "line_no int, line string")
    return head.unionByName(numbered)


def write_report(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    header: str,
    order: Order,
    sep: str = ";",
    line_sep: str = "\r\n",
    single_file: bool = False,
) -> None:
    """Write a report: the header line, then one line per row in ``order``; replaces ``path``.

    ``single_file`` is for reports whose size is bounded (a few figures, one
    row per period or per top user): one task writes them as one file.
    Otherwise the body is range-partitioned by the order and written by many
    tasks, the part files in line order with the header in the first.
    """
    body, head, keys = _body_and_head(df, columns, header, order, sep)
    lines = body.unionByName(head)
    if single_file:
        # Bounded: one task sorts and writes; the upstream stages stay parallel.
        lines = lines.repartition(1).sortWithinPartitions(*keys)
    else:
        lines = lines.orderBy(*keys)
    lines.select("line").write.mode("overwrite").option("lineSep", line_sep).text(path)


def _body_and_head(df: DataFrame, columns: Sequence[str], header: str, order: Order, sep: str):
    body = df.select(F.lit(1).alias("__h"), *_key_values(order), render_line(columns, sep).alias("line"))
    head = df.sparkSession.range(1).select(
        F.lit(0).alias("__h"),
        *[F.lit(None).cast(body.schema[f"__k{i}"].dataType).alias(f"__k{i}") for i in range(len(order))],
        F.lit(header).alias("line"),
    )
    return body, head, [F.col("__h"), *_sort_keys(order)]


def write_reports(
    df: DataFrame,
    folder: str,
    report_col: str,
    columns: Sequence[str],
    header: str,
    order: Order,
    sep: str = ";",
    line_sep: str = "\r\n",
    names: DataFrame | None = None,
) -> None:
    """Write one report per value of ``report_col`` in a single job.

    Reports land in ``<folder>/<report_col>=<value>/``.  Lines are
    range-partitioned by (report, header first, order), so each report's
    part files are contiguous and in line order, its header in the first.
    ``names`` (one column ``report_col``) lists reports to write even when
    they have no rows, as a header alone.
    """
    body = df.select(
        F.col(report_col).alias("__r"), F.lit(1).alias("__h"), *_key_values(order),
        render_line(columns, sep).alias("line"),
    )
    listed = names if names is not None else df.select(report_col)
    heads = listed.select(F.col(report_col).alias("__r")).distinct().select(
        "__r", F.lit(0).alias("__h"), *[F.lit(None).cast(body.schema[f"__k{i}"].dataType).alias(f"__k{i}")
                                        for i in range(len(order))],
        F.lit(header).alias("line"),
    )
    keys = [F.col("__r"), F.col("__h"), *_sort_keys(order)]
    lines = body.unionByName(heads).repartitionByRange(*keys).sortWithinPartitions(*keys)
    lines.select(F.col("__r").alias(report_col), "line").write.mode("overwrite").partitionBy(
        report_col
    ).option("lineSep", line_sep).text(folder)
