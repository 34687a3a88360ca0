"""Answer submitted neighbour requests, resuming after a stop.

Requests arrive as typed text: a cutoff ``yyyyMMdd[HHmmss]`` and a size in
km.  Each is validated; rejected ones are recorded with a reason.  Valid
requests are reduced to distinct (cutoff, km) questions, and pending
questions are answered in batches: one batch is one Spark job that reads the
check-ins once, builds the snapshots of all its cutoffs together and runs one
keyed grid join for all its sizes.  Each finished batch records its question
keys for the stored check-ins it read, so a restarted run skips them until the data changes.  Every request then gets its report
``num_neighbors_<dt>_<km>.csv`` (header ``CustomerId;number of neighbors``).
"""

from __future__ import annotations

import datetime as dt
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from geocount.config import materialize
from geocount.functions.geo import is_finite
from geocount.functions.timefmt import cutoff_from_text, stamp14
from geocount.operators.neighbors import neighbor_counts_of
from geocount.operators.snapshot import snapshots_at
from geocount.sources.reports import write_reports

# Plain decimal number: optional sign, digits with an optional fraction, optional exponent.
KM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NEIGHBOR_HEADER = "CustomerId;number of neighbors"
# Distinct questions answered per Spark job.
BATCH_SIZE = 32


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``cutoff``, ``km_value``, ``qkey`` and ``reason`` (null when valid)."""
    km_text = _trim(F.col("km"))
    km_value = F.when(km_text.rlike(KM_RE), km_text.try_cast("double"))
    df = requests.withColumns({"cutoff": cutoff_from_text(F.col("dt")), "km_value": km_value})
    reason = (
        F.when(F.col("cutoff").isNull(), F.lit("cutoff is not a real yyyyMMdd[HHmmss] instant"))
        .when(F.col("km_value").isNull(), F.lit("km is not a plain decimal number"))
        .when(~is_finite("km_value") | (F.col("km_value") <= 0), F.lit("km must be finite and above 0"))
    )
    df = df.withColumn("reason", reason)
    return df.withColumn(
        "qkey",
        F.when(
            F.col("reason").isNull(),
            F.concat_ws("_", stamp14("cutoff"), F.col("km_value").cast("string")),
        ),
    )


def report_name(dt_text: str, km: float | str) -> str:
    return f"num_neighbors_{dt_text}_{km}.csv"


def data_version(checkins: DataFrame) -> str:
    """An identity of the stored files behind a table; it changes when they do."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = checkins.select(file.alias("file")).distinct()
    return str(files.agg(F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first()[0] or 0)


def answer_questions(checkins: DataFrame, questions: DataFrame, results_path: str, done_path: str) -> None:
    """Answer pending (qkey, micros, km) questions in batches, recording each finished batch.

    Cutoffs travel as microseconds since 1970, which no machine's time zone can shift.
    """
    spark = checkins.sparkSession
    try:
        questions = questions.join(spark.read.parquet(done_path).select("qkey"), "qkey", "left_anti")
    except AnalysisException:
        pass  # nothing is answered yet
    pending = iter(materialize(questions).toLocalIterator())
    while batch := [tuple(q) for q in islice(pending, BATCH_SIZE)]:
        qdf = spark.createDataFrame(batch, "qkey string, micros bigint, km double")
        qdf = qdf.select("qkey", F.timestamp_micros("micros").alias("cutoff"), "km")
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        snaps = snapshots_at(checkins, [epoch + dt.timedelta(microseconds=m) for m in sorted({q[1] for q in batch})])
        keyed = materialize(snaps.join(F.broadcast(qdf), "cutoff"))
        counts = neighbor_counts_of(keyed, F.col("km"), keys=["qkey"])
        counts.select("qkey", "user_id", "n_neighbors").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("qkey").parquet(results_path)
        qdf.select("qkey").write.mode("append").parquet(done_path)


def run_requests(spark: SparkSession, requests: DataFrame, checkins: DataFrame, out_dir: str) -> DataFrame:
    """Validate, answer and report every request; return (request_id, user_id, n_neighbors)."""
    checked = validate_requests(requests)
    checked.where(F.col("reason").isNotNull()).select("request_id", "dt", "km", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/rejected")
    valid = checked.where(F.col("reason").isNull()).select(
        "request_id", "qkey", "cutoff", F.col("km_value").alias("km"), _trim(F.col("dt")).alias("dt_text")
    )
    questions = valid.groupBy("qkey").agg(F.min(F.unix_micros("cutoff")).alias("micros"), F.min("km").alias("km"))
    version = data_version(checkins)
    results_path, done_path = f"{out_dir}/results/data={version}", f"{out_dir}/done/data={version}"
    answer_questions(checkins, questions, results_path, done_path)
    try:
        results = spark.read.parquet(results_path)
    except AnalysisException:
        results = spark.createDataFrame([], "user_id bigint, n_neighbors bigint, qkey string")
    names = valid.select("qkey", F.format_string(report_name("%s", "%s"), "dt_text", F.col("km").cast("string")).alias("report")).distinct()
    per_report = results.join(names, "qkey")
    write_reports(per_report, f"{out_dir}/reports", "report", ["user_id", "n_neighbors"],
                  NEIGHBOR_HEADER, [("user_id", False)], names=names.select("report"))
    return results.join(valid.select("request_id", "qkey"), "qkey").select("request_id", "user_id", "n_neighbors")
