"""Database, table and view set-up: the names the report page and chat SQL query."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.operators.current import CURRENT_READINGS_SQL, current_readings
from airspark.operators.record import RECORD_VIEW_SQL, daily_record
from airspark.session import work_folder
from airspark.sources.tables import history, table_path

HISTORY_VIEW = "raw_aqi_data"
CURRENT_VIEW = "current_aqi_data"
RECORD_VIEW = "aqi_record"


def publish_views(spark: SparkSession, hist: DataFrame, materialize_in: str | None = None) -> dict[str, DataFrame]:
    """Creates or replaces the history, current and record views of the session.

    With ``materialize_in`` the two derived views are written there once as Parquet and
    the views read those tables, so many queries over them do not recompute them.
    """
    current = current_readings(hist)
    record = daily_record(hist)
    if materialize_in is not None:
        cur_path, rec_path = posixpath.join(materialize_in, CURRENT_VIEW), posixpath.join(materialize_in, RECORD_VIEW)
        current.write.mode("overwrite").parquet(cur_path)
        record.write.mode("overwrite").parquet(rec_path)
        current, record = spark.read.parquet(cur_path), spark.read.parquet(rec_path).orderBy(F.desc("Date"))
    views = {HISTORY_VIEW: hist, CURRENT_VIEW: current, RECORD_VIEW: record}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def publish_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the views over a data folder's history and reports each view's row count."""
    views = publish_views(spark, history(spark, data_dir))
    counts = [spark.table(name).select(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("rows")) for name in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Creates the database at ``location`` if absent and makes it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    spark.catalog.setCurrentDatabase(name)


def register_history_table(spark: SparkSession, database: str, path: str, name: str = HISTORY_VIEW) -> None:
    """Registers a Parquet history folder or file as an external table of ``database``, in place of an earlier one."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")  # an external table's files stay
    spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{path}'")
    refresh_history_table(spark, database, name)


def refresh_history_table(spark: SparkSession, database: str, name: str = HISTORY_VIEW) -> None:
    """Makes files and partitions visible that loads have added since the table was registered."""
    table = f"`{database}`.`{name}`"
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def create_views(spark: SparkSession, database: str) -> None:
    """Creates or replaces the current and record views over the database's history table.

    They are kept in the catalog, so other sessions find them, and always show the table's present rows.
    """
    for name, sql in ((CURRENT_VIEW, CURRENT_READINGS_SQL), (RECORD_VIEW, RECORD_VIEW_SQL)):
        source = f"WITH aqi_history AS (SELECT * FROM `{database}`.`{HISTORY_VIEW}`)"
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {source} SELECT * FROM ({sql})")


def setup_database(spark: SparkSession, data_dir: str, database: str = "air_quality") -> DataFrame:
    """Creates the analytics database in the work folder with the history and its views; returns the history's row count."""
    location = posixpath.join(work_folder(spark, "database"), f"{database}.db")
    ensure_database(spark, database, location)
    register_history_table(spark, database, table_path(data_dir, "aqi_history"))
    create_views(spark, database)
    return spark.table(f"`{database}`.`{HISTORY_VIEW}`").select(
        F.lit(database).alias("database"), F.lit(HISTORY_VIEW).alias("table_name"), F.count(F.lit(1)).alias("rows")
    )


def drop_history_table(spark: SparkSession, data_dir: str, database: str = "air_quality_rebuild") -> DataFrame:
    """Registers the history as an external table, drops that for a rebuild (its files stay), and lists what the database still holds."""
    location = posixpath.join(work_folder(spark, "rebuild"), f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    register_history_table(spark, database, table_path(data_dir, "aqi_history"))
    before = spark.table(f"`{database}`.`{HISTORY_VIEW}`").count()
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{HISTORY_VIEW}`")
    rows = [(HISTORY_VIEW, before, not spark.catalog.tableExists(HISTORY_VIEW, database))]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, dropped boolean")


def table_details(spark: SparkSession, database: str, name: str = HISTORY_VIEW) -> DataFrame:
    """One row on how a table is stored: where, in which format, since when, and whether dropping it deletes its data."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}` AS JSON").toDF("details")
    fields = "schema_name string, table_name string, type string, provider string, location string, created_time string"
    return described.select(F.from_json("details", fields).alias("d")).select(
        F.col("d.schema_name").alias("database_name"),
        "d.table_name",
        F.when(F.col("d.type") == "MANAGED", "managed").otherwise("external").alias("table_type"),
        F.lower("d.provider").alias("format"),
        "d.location",
        F.to_timestamp("d.created_time").alias("created_at"),
    )


def history_table_details(spark: SparkSession, data_dir: str, database: str = "air_quality_details") -> DataFrame:
    """Registers the history as an external table and tells how it is stored."""
    location = posixpath.join(work_folder(spark, "details"), f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    register_history_table(spark, database, table_path(data_dir, "aqi_history"))
    return table_details(spark, database)
