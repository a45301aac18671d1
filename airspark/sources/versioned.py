"""Tables kept as numbered versions or per-batch partitions, for idempotent rewrites.

``write_version`` stores a complete table as ``version=<n>`` and then a marker that it is
whole; writing the same ``n`` again replaces it. What a run left that stopped before the
marker counts for nothing and may be overwritten. ``read_latest`` returns the highest
version with a marker.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What Spark reports for a folder that is not there or holds no files yet.
_ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_MARKERS = "_committed"
_VERSION_DIR = re.compile(r"/version=(\d+)/")


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(path, f"version={version}"))
    marker = df.sparkSession.range(1).coalesce(1)
    marker.write.mode("overwrite").parquet(posixpath.join(path, _MARKERS, f"version={version}"))


def read_all(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None if there is none yet. A table that cannot be read is an error."""
    try:
        df = spark.read.parquet(path)
        df.schema
    except AnalysisException as err:
        if err.getCondition() in _ABSENT:
            return None
        raise
    return df


def latest_version(spark: SparkSession, path: str) -> int:
    """Highest committed version, from the markers' file listing alone; -1 without one."""
    markers = read_all(spark, posixpath.join(path, _MARKERS))
    if markers is None:
        return -1
    return max((int(m.group(1)) for f in markers.inputFiles() for m in [_VERSION_DIR.search(f)] if m), default=-1)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The highest committed version; None when nothing is stored."""
    version = latest_version(spark, path)
    return None if version < 0 else read_all(spark, posixpath.join(path, f"version={version}"))


def write_batch_partition(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Replaces exactly one batch partition of a table, leaving the other batches in place."""
    df.withColumn(column, F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(column).parquet(path)
