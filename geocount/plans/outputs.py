"""Where a job keeps what it writes, per input folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from geocount.config import output_path, source_tag


# Version of the layout of saved state (stream checkpoints, request progress).  A
# release that changes what that state holds bumps it, so runs never resume
# from state written by an incompatible release.
LAYOUT_VERSION = "layout-2"


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of a job for one input folder (inputs never share outputs)."""
    return output_path(spark, source_tag(data_dir.rstrip("/")), LAYOUT_VERSION, *parts)
