"""Session settings the engine relies on, and the shared work folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for analytic jobs: adaptive execution (runtime coalescing, skew-join splitting,
# broadcast only when a measured side is small), UTC session time, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "airspark", conf: dict | None = None) -> SparkSession:
    """A session with the engine's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that write tables, landing files or streaming checkpoints put them below it, so
    a lost executor's work survives on shared storage. A local session without that setting
    uses its warehouse folder, where managed tables live; on a cluster the setting is needed.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    local = spark.sparkContext.master.split("[")[0] == "local"
    for key in ("spark.checkpoint.dir", *["spark.sql.warehouse.dir"] * local):
        configured = spark.conf.get(key, None)
        if configured:
            return configured
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and work tables")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark).rstrip("/"), "airspark", f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed now and read from a new work folder from then on."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
