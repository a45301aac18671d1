"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; projections and filters applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aqi_history")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_ledger")


def web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_turns")
