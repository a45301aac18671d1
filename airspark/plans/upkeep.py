"""A stored roll-up of the history, kept up by each load, and the reports that it saves from scanning the history."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.operators import current, rollup, stats
from airspark.plans.maintenance import rewrite_table
from airspark.session import work_folder
from airspark.sources.tables import history
from airspark.sources.versioned import read_all


def update_rollup(spark: SparkSession, path: str, rows: DataFrame, batch_id: int, replace_dates: bool = False) -> None:
    """Adds one batch of history rows to the roll-up at ``path``; only the batch itself is read.

    Sums lie in a partition for each date and batch, so a batch that comes again replaces its own. With ``replace_dates``
    the batch holds all rows of its dates from now on: earlier batches' sums for these dates are marked as
    replaced and stay so, also if such a batch comes once more. Batch ids are unique; one writer at a time.
    """
    sums = rollup.daily_sums(rows).withColumns({"replaced": F.lit(False), "batch_id": F.lit(batch_id).cast("bigint")})
    stored = read_all(spark, path)
    if stored is not None:
        parts = stored.select("date", "batch_id", "replaced").distinct()
        # One row for each date of the batch: few enough to send to every task.
        over = parts.where((F.col("batch_id") == batch_id) & F.col("replaced")).select("date")
        sums = sums.join(F.broadcast(over), "date", "left_anti")
        if replace_dates:
            dates = sums.select("date").distinct()
            old = parts.where(F.col("batch_id") != batch_id).join(dates, "date", "left_semi").select("date", "batch_id").distinct()
            sums = sums.unionByName(old.withColumn("replaced", F.lit(True)), allowMissingColumns=True)
    # What is read above are partitions that this write may replace, so the new ones are complete before it starts.
    ready = rewrite_table(spark, sums, work_folder(spark, "rollup-batch"))
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(path)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The sums in force, one or more rows per location and date."""
    return spark.read.parquet(path).where("NOT replaced").drop("replaced", "batch_id")


def current_readings(by_date: DataFrame, sums: DataFrame) -> DataFrame:
    """Current conditions from a history laid out by ``date``, read only on the dates of some location's newest load.

    The roll-up tells these dates. They are at most the days that the history spans, so they fit in the filter, and
    partitions of all other dates are never opened.
    """
    newest = rollup.newest_loads(sums)
    dates = [r[0] for r in newest.select("date").distinct().collect()]
    rows = by_date.where(F.col("date").isin(dates)).select("location_name", "aqi", "pm25", "pm10", "h", "t", "loaded_at")
    return current.shown(rows.join(newest.drop("date"), ["location_name", "loaded_at"], "left_semi"))


def _rolled_up(spark: SparkSession, data_dir: str) -> DataFrame:
    path = posixpath.join(work_folder(spark, "rollup"), "sums")
    update_rollup(spark, path, history(spark, data_dir), 0)
    return read_rollup(spark, path)


def current_readings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lays the history out by date, rolls it up and reads current conditions from the newest dates alone."""
    path = posixpath.join(work_folder(spark, "by-date"), "aqi_history")
    by_date = rewrite_table(spark, stats.with_utc_date(history(spark, data_dir)).hint("rebalance", "date"), path, ("date",))
    return current_readings(by_date, _rolled_up(spark, data_dir))


def rollup_sensor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time means of every sensor per location, served from the roll-up."""
    return rollup.sensor_averages(_rolled_up(spark, data_dir))


def rollup_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of index and particulates per location, served from the roll-up."""
    return rollup.monthly_means(_rolled_up(spark, data_dir))
