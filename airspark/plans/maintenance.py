"""Stored-table maintenance: rewrites, date layout, per-file upserts and incremental views."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airspark.functions.times import utc_date
from airspark.operators import names, snapshots, stats
from airspark.operators.record import RECORD_COLUMNS, record_rows
from airspark.schema import HISTORY_COLUMNS
from airspark.plans.catalog import HISTORY_VIEW, register_history_table
from airspark.session import work_folder
from airspark.sources.tables import history, landed_files, table_path
from airspark.sources.versioned import latest_version, read_all, read_latest, write_version
from airspark.streaming.history import merge_newest, read_current


def rewrite_table(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple = ()) -> DataFrame:
    """Writes ``df`` as the table at ``path`` (a new folder) and returns it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def keep_distinct(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Replaces the rows of a catalog table of history by its distinct ones; returns the table.

    They are written to ``path``, a new folder, and the table is then pointed there in one step, so
    readers find either all old rows or all new ones. The old files stay where they are.
    """
    rewrite_table(spark, stats.distinct_history(spark.table(table)), path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*HISTORY_COLUMNS)


def unify_names(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Gives each location of a catalog table of history one spelling; returns the table.

    Like ``keep_distinct`` it writes to ``path``, a new folder, and then points the table there. The
    column ``stored_name``, which keeps the old names, is added first if the table lacks it.
    """
    renamed = names.unify_location_names(spark.table(table))
    rewrite_table(spark, renamed, path)
    if names.STORED_NAME not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({names.STORED_NAME} STRING)")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*HISTORY_COLUMNS, names.STORED_NAME)


def unify_location_names(spark: SparkSession, data_dir: str, database: str = "air_quality_names") -> DataFrame:
    """Registers the history as a table and replaces that by rows with one spelling for each location."""
    work = work_folder(spark, "names")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{posixpath.join(work, database)}.db'")
    register_history_table(spark, database, table_path(data_dir, "aqi_history"))
    return unify_names(spark, f"`{database}`.`{HISTORY_VIEW}`", posixpath.join(work, "aqi_history"))


def dedupe_history(spark: SparkSession, data_dir: str, database: str = "air_quality_distinct") -> DataFrame:
    """Registers the history as a table and replaces that by its distinct rows."""
    work = work_folder(spark, "dedupe")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{posixpath.join(work, database)}.db'")
    register_history_table(spark, database, table_path(data_dir, "aqi_history"))
    return keep_distinct(spark, f"`{database}`.`{HISTORY_VIEW}`", posixpath.join(work, "aqi_history"))


def history_partition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the history partitioned by UTC date, so date filters prune whole folders."""
    out = posixpath.join(work_folder(spark, "by-date"), "aqi_history")
    laid_out = stats.with_utc_date(history(spark, data_dir))
    # Rows of a date meet in a few tasks, which write its files; a large date is still split.
    written = rewrite_table(spark, laid_out.hint("rebalance", "date"), out, ("date",)).select(*HISTORY_COLUMNS, "date")
    before, after = laid_out.count(), written.count()
    if before != after:
        raise RuntimeError(f"the rewritten history has {after} rows instead of {before}")
    return written


def upsert_by_file(hist: DataFrame, files: DataFrame) -> DataFrame:
    """History with the loads of re-landed files replaced by those files' new flattening.

    A load is identified by its time: rows whose ``loaded_at`` equals a file's fetch time
    are that file's earlier rows, also if it yields none now. All other rows are untouched.
    """
    kept, fresh = _kept_and_fresh(hist, files)
    return kept.unionByName(fresh)


def _kept_and_fresh(hist: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of other loads, where they are, and the files' own rows.

    The replaced load times, one for each file at most, go to every task, so the history itself is not shuffled.
    """
    parsed = snapshots.parse_snapshots(files)
    fresh = snapshots.flatten_snapshots(parsed).select(*HISTORY_COLUMNS)
    replaced = parsed.where("valid_json").select(snapshots.fetch_time().alias("loaded_at")).distinct()
    kept = hist.select(*HISTORY_COLUMNS).join(F.broadcast(replaced), "loaded_at", "left_anti").select(*HISTORY_COLUMNS)
    return kept, fresh


def upsert_dates(spark: SparkSession, table: str, files: DataFrame, path: str) -> list:
    """Applies ``upsert_by_file`` to a catalog table of history partitioned by ``date``; returns the dates it rewrote.

    A load's date follows from its time, so the files alone tell which dates they touch, at most as many as there are
    days. Only these are read and written, to ``path``, a new folder; each is then pointed there in one step. All
    other dates keep their files, and a run that stops earlier can be repeated. Stored rows of a date already lie together,
    so only the files' rows are gathered by date.
    """
    parsed = snapshots.parse_snapshots(files).where("valid_json")
    dates = [r[0] for r in parsed.select(utc_date(snapshots.fetch_time()).alias("date")).where("date IS NOT NULL").distinct().collect()]
    stored = spark.table(table)
    known = {r[0] for r in stored.select("date").distinct().collect()}
    kept, fresh = map(stats.with_utc_date, _kept_and_fresh(stored.where(F.col("date").isin(dates)), files))
    rows = kept.unionByName(fresh.hint("rebalance", "date")).where(F.col("date").isin(dates))
    left = {r[0] for r in rewrite_table(spark, rows, path, ("date",)).select("date").distinct().collect()}
    for date in dates:
        partition = f"PARTITION (date = '{date}')"
        if date not in left:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
        elif date in known:
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{posixpath.join(path, f'date={date}')}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{posixpath.join(path, f'date={date}')}'")
    spark.catalog.refreshTable(table)
    return sorted(dates)


def history_upsert_by_file(spark: SparkSession, data_dir: str, database: str = "air_quality_files") -> DataFrame:
    """Lays the history out by date as a table and applies the landed files to it as per-file replacements."""
    work = work_folder(spark, "upsert")
    path = posixpath.join(work, "aqi_history")
    rewrite_table(spark, stats.with_utc_date(history(spark, data_dir)).hint("rebalance", "date"), path, ("date",))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{posixpath.join(work, database)}.db'")
    table = f"`{database}`.`{HISTORY_VIEW}`"
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # only its entry in the catalog: the files are not the table's own
    spark.catalog.createTable(f"{database}.{HISTORY_VIEW}", path, "parquet")
    spark.catalog.recoverPartitions(table)
    upsert_dates(spark, table, landed_files(spark, data_dir), posixpath.join(work, "replaced"))
    return spark.table(table).select(*HISTORY_COLUMNS)


def upsert_current(spark: SparkSession, state_path: str, batch: DataFrame, batch_id: int) -> None:
    """Merges one batch of history loads into the stored current-conditions table.

    Every merge writes the next version; a batch given again under its id replaces its
    own earlier contribution, so replaying it changes nothing.
    """
    merged = merge_newest(read_latest(spark, state_path), batch, batch_id)
    write_version(merged, state_path, latest_version(spark, state_path) + 1)


def stored_current(spark: SparkSession, state_path: str) -> DataFrame:
    return read_current(spark, state_path)


def refresh_record(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> None:
    """Adds a batch of history rows and rewrites the stored record for the dates it touches.

    The accumulated history is partitioned by (date, batch), so re-adding a batch replaces
    its own partitions; the record is partitioned by date and only touched dates are
    overwritten, from all rows seen so far for those dates. Rows of a date meet in a few tasks before
    they are written, as otherwise each task would leave a file for every date; a large date is still split. Storing
    the batch also tells the dates it touches, so it is read once. They go to the driver to prune partitions and are
    bounded by the days one batch spans.
    """
    seen = posixpath.join(store, "history")
    record = posixpath.join(store, "record")
    dated = batch.select(*HISTORY_COLUMNS).withColumn("date", utc_date(F.col("loaded_at")))
    written = Observation()
    # Observed after the rebalance: below it, Spark drops the observation of an empty batch.
    dated = dated.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", "date").observe(written, F.collect_set("date").alias("dates"))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(seen)
    touched = written.get["dates"]
    if not touched:
        return
    rows = read_all(spark, seen).where(F.col("date").isin(touched))
    record_rows(rows).distinct().hint("rebalance", "Date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "Date"
    ).parquet(record)


def stored_record(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(store, "record")).select(*RECORD_COLUMNS)
