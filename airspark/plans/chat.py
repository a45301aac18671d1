"""Jobs over chat transcripts: SQL extraction, screening, execution and statistics."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from airspark.operators import chat
from airspark.plans.catalog import publish_views
from airspark.session import work_folder
from airspark.sources.tables import chat_turns, history

# Example ad-hoc query: the report page's location list with current measures.
EXAMPLE_QUERY = "SELECT Location, AQI_US, PM2_5, PM10, Humidity, Temperature, AQI_Level FROM current_aqi_data;"


def extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.extract_sql(chat_turns(spark, data_dir))


def extract_sql_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.extract_sql_blocks(chat_turns(spark, data_dir))


def sql_statement_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.sql_statement_screen(spark, chat_turns(spark, data_dir))


def conversation_sql_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    turns = chat_turns(spark, data_dir)
    return chat.conversation_sql_stats(turns, chat.sql_statement_screen(spark, turns))


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.unanswered_questions(chat_turns(spark, data_dir))


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.reply_latency(chat_turns(spark, data_dir))


def query_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.query_table_usage(chat.sql_statement_screen(spark, chat_turns(spark, data_dir), with_tables=True))


def run_query(spark: SparkSession, data_dir: str, sql: str = EXAMPLE_QUERY, limit: int | None = None) -> DataFrame:
    """Publishes the views over the data folder's history and runs one read-only query."""
    publish_views(spark, history(spark, data_dir))
    return chat.run_query(spark, sql, limit)


def chat_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every accepted SQL block of the transcripts against views over the history."""
    work = work_folder(spark, "chat-answers")
    publish_views(spark, history(spark, data_dir), materialize_in=posixpath.join(work, "views"))
    screened = chat.sql_statement_screen(spark, chat_turns(spark, data_dir))
    return chat.chat_answers(spark, screened, posixpath.join(work, "answers"))
