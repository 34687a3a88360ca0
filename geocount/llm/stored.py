"""Intermediate tables written to the cluster's shared checkpoint folder."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.config import checkpoint_dir

#: Tables of up to so many rows of a few numbers are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000
#: Folders of the tables that :func:`stored` wrote in this thread and that still exist.
_written = threading.local()
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark, name: str) -> str:
    """A path in the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as compressed Parquet and return the written table.

    Later steps read the table instead of computing it again, also after the
    loss of an executor.  Nothing reads the shuffles behind it any more, so the
    executors' disks are freed of them at once.
    """
    session = df.sparkSession
    path = new_folder(session, name)
    before = session.conf.get(_RELEASE_SHUFFLES)
    session.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        session.conf.set(_RELEASE_SHUFFLES, before)
    _folders().append(path)
    return session.read.schema(df.schema).parquet(path)


def _folders() -> list[str]:
    if not hasattr(_written, "folders"):
        _written.folders = []
    return _written.folders


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``make`` returns and delete the tables that were stored on the way to it.

    Those tables, each in a new folder of its own, must serve nothing but this result.
    """
    folders = _folders()
    first = len(folders)
    result = stored(make(), name)
    session = result.sparkSession
    for folder in folders[first:-1]:
        path = session._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(session._jsc.hadoopConfiguration()).delete(path, True)
    del folders[first:-1]
    return result


def small_enough(df: DataFrame) -> DataFrame:
    """Ask for a broadcast of a stored table of a few numbers a row if its counted rows are few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def rows_of(df: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` whose id is in ``ids``, a stored column of distinct ids; columns stay in order.

    ``df`` may hold whole texts, so it is never shuffled: it is read once for every
    ``BROADCAST_ROWS`` ids, which are broadcast, and only the rows found are stored.
    """
    (key,) = ids.columns
    slices = max(1, -(-ids.count() // BROADCAST_ROWS))
    found = []
    for i in range(slices):
        some = ids.where(F.pmod(F.xxhash64(key), F.lit(slices)) == i) if slices > 1 else ids
        found.append(stored(df.join(F.broadcast(some), key, "left_semi"), name))
    return reduce(DataFrame.union, found)
