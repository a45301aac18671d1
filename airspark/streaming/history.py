"""Streams over the history table: current conditions and hourly means per location."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.functions.times import MICROS_PER_HOUR, utc_hour
from airspark.operators.current import current_readings, latest_rows
from airspark.schema import HISTORY_SCHEMA
from airspark.sources.versioned import read_all, read_latest, write_batch_partition, write_version


def stream_table(spark: SparkSession, folder: str, name: str, schema=HISTORY_SCHEMA, max_files: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder``, one Parquet file or a folder of them, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # A pattern that only this name matches: a stream takes a single file only through a pattern.
    return reader.parquet(posixpath.join(folder, f"{name[:-1]}[{name[-1]}]"))


NEWEST_COLUMNS = ("location_name", "aqi", "pm25", "pm10", "h", "t", "loaded_at")


def merge_newest(stored: DataFrame | None, batch: DataFrame, batch_id: int) -> DataFrame:
    """The newest rows per location over stored newest rows and a batch; ties kept.

    A location's stored rows are replaced by later batch rows, joined by equally new ones
    and kept otherwise, whatever order the batches come in. Stored rows remember their
    batch, and a replayed batch first takes back its own earlier contribution, so
    replaying it changes nothing while genuinely repeated rows stay.
    """
    fresh = latest_rows(batch.select(*NEWEST_COLUMNS)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if stored is None:
        return fresh
    kept = stored.where(F.col("batch_id") != F.lit(batch_id)).select(*NEWEST_COLUMNS, "batch_id")
    return latest_rows(kept.unionByName(fresh))


def streaming_current_readings(spark: SparkSession, source: DataFrame, state_path: str, checkpoint: str) -> None:
    """Keeps the newest history rows per location up to date as rows stream in.

    Batch ``n`` merges its rows into version ``n - 1`` of the stored newest rows (read
    directly by its path; the newest earlier version when it is missing) and writes
    version ``n``; a replayed batch rewrites the same version from the same input.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = read_all(spark, posixpath.join(state_path, f"version={batch_id - 1}")) if batch_id > 0 else None
        if previous is None:
            existing = read_all(spark, state_path)
            if existing is not None:
                earlier = existing.where(F.col("version") < batch_id)
                top = earlier.select(F.max("version")).first()[0]
                if top is not None:
                    previous = earlier.where(F.col("version") == top).drop("version")
        write_version(merge_newest(previous, batch, batch_id), state_path, batch_id)

    query = (
        source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_current(spark: SparkSession, state_path: str) -> DataFrame:
    """Current conditions from the stored newest rows."""
    newest = read_latest(spark, state_path)
    return current_readings(newest.drop("batch_id"))


def streaming_hourly_location_aqi(
    spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str, late_hours: int = 24
) -> None:
    """Hourly tumbling-window rows and mean index per location, with a late-data limit.

    A row counts unless its ``loaded_at`` is more than ``late_hours`` behind the greatest
    ``loaded_at`` of rows that arrived in earlier micro-batches. Each micro-batch records
    the greatest time seen so far in ``marks/`` (read back by the next batch from its own
    partition) and appends its accepted rows as partial sums per
    (location, UTC hour) into its own batch partition of ``windows/``; a replayed batch
    rewrites exactly those partitions. Spark's windowed watermark is not used because it
    drops late rows by window end, which would still count rows up to an hour past the
    limit. Late rows never reach a window, so a window whose end is behind the limit is
    final: the batch that moves the limit past its end writes it, once, to ``final/``.
    """
    marks, windows, final = (posixpath.join(out_path, name) for name in ("marks", "windows", "final"))
    limit_micros = late_hours * MICROS_PER_HOUR

    def store(batch: DataFrame, batch_id: int) -> None:
        newest = None
        last = read_all(spark, posixpath.join(marks, f"batch_id={batch_id - 1}")) if batch_id > 0 else None
        if last is not None:
            newest = last.select(F.unix_micros(F.max("newest"))).first()[0]
        else:
            earlier = read_all(spark, marks)
            if earlier is not None:
                newest = earlier.where(F.col("batch_id") < batch_id).select(F.unix_micros(F.max("newest"))).first()[0]
        accepted = batch
        if newest is not None:
            accepted = batch.where(F.unix_micros("loaded_at") >= newest - limit_micros)
        partials = accepted.groupBy("location_name", utc_hour(F.col("loaded_at")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("aqi").alias("aqi_sum"), F.count("aqi").alias("aqi_count")
        )
        write_batch_partition(partials, windows, batch_id)
        running = F.max("loaded_at") if newest is None else F.greatest(F.max("loaded_at"), F.timestamp_micros(F.lit(newest)))
        write_batch_partition(batch.select(running.alias("newest")), marks, batch_id)
        now = spark.read.parquet(posixpath.join(marks, f"batch_id={batch_id}")).select(F.unix_micros(F.max("newest"))).first()[0]
        sums = read_all(spark, windows)
        if now is not None and sums is not None:
            ended = F.col("window_start") <= F.timestamp_micros(F.lit(now - limit_micros - MICROS_PER_HOUR))
            if newest is not None:
                ended &= F.col("window_start") > F.timestamp_micros(F.lit(newest - limit_micros - MICROS_PER_HOUR))
            write_batch_partition(_hourly(sums.where(ended)), final, batch_id)

    query = source.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _hourly(sums: DataFrame) -> DataFrame:
    """Rows and mean index per (location, hour) from partial sums."""
    return sums.groupBy("location_name", "window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), (F.sum("aqi_sum") / F.sum("aqi_count")).alias("aqi_mean")
    )


def read_hourly(spark: SparkSession, out_path: str, closed_only: bool = False) -> DataFrame:
    """Rows and mean index per (location, hour) over all batches so far.

    With ``closed_only`` only the final windows are returned, as the stream wrote them.
    """
    df = read_all(spark, posixpath.join(out_path, "final" if closed_only else "windows"))
    if df is None:
        return spark.createDataFrame([], "location_name string, window_start timestamp, rows bigint, aqi_mean double")
    return df.drop("batch_id") if closed_only else _hourly(df)
