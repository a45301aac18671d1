"""Streaming jobs over a data folder: each table file is read as a stream source."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from airspark.session import work_folder
from airspark.streaming import chat as chat_stream
from airspark.streaming import history as history_stream


def streaming_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_folder(spark, "stream-current")
    source = history_stream.stream_table(spark, data_dir, "aqi_history.parquet")
    state = posixpath.join(work, "newest")
    history_stream.streaming_current_readings(spark, source, state, posixpath.join(work, "checkpoint"))
    return history_stream.read_current(spark, state)


def streaming_hourly_location_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_folder(spark, "stream-hourly")
    source = history_stream.stream_table(spark, data_dir, "aqi_history.parquet")
    out = posixpath.join(work, "windows")
    history_stream.streaming_hourly_location_aqi(spark, source, out, posixpath.join(work, "checkpoint"))
    return history_stream.read_hourly(spark, out)


def streaming_chat_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_folder(spark, "stream-chat")
    source = history_stream.stream_table(spark, data_dir, "chat_turns.parquet", chat_stream.CHAT_SCHEMA)
    out = posixpath.join(work, "replies")
    chat_stream.streaming_chat_sql(spark, source, out, posixpath.join(work, "checkpoint"))
    return chat_stream.read_chat_sql(spark, out)
