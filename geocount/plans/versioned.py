"""Tables replaced by writing a new version, never in place of the live one.

Versions take turns in ``KEPT`` folders below the table's root, so storage stays
bounded however often a table is written, and what a reader got from the last
runs stays readable.  Only after a write succeeds is its number appended to the
commit log ``<root>/_commits``.  Readers take the highest committed version, so a
job that dies mid-write leaves the previous table readable, and a rerun simply
writes the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


#: Versions of a table that exist at once.
KEPT = 3


def version_path(root: str, version: int) -> str:
    """The folder that a version is in until ``KEPT`` later ones are written."""
    return f"{root}/copy={version % KEPT}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    try:
        row = spark.read.parquet(f"{root}/_commits").agg(F.max("version")).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else int(row[0])


def write_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as the next (or the given) version and commit it; return the version."""
    spark = df.sparkSession
    if version is None:
        version = (latest_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(version_path(root, version))
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{root}/_commits")
    return version


def read_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The table that a stream's micro-batch starts from: empty for the first one, else the version before it.

    A later batch whose previous version is missing fails; going on from an
    empty table would lose everything counted so far.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(root, batch_id))


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    version = latest_version(spark, root)
    return None if version is None else spark.read.parquet(version_path(root, version))
