"""From fetched pages to an answered query over the grown history."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.functions.sqltext import statement_text
from airspark.operators import chat
from airspark.plans.catalog import CURRENT_VIEW, HISTORY_VIEW, RECORD_VIEW, create_views
from airspark.plans.ingest import Store, page_to_history
from airspark.schema import HISTORY_COLUMNS
from airspark.session import work_folder
from airspark.sources.tables import ingest_ledger, landed_files, table_path, web_pages
from airspark.sources.versioned import read_all

DEFAULT_QUERY = f"SELECT * FROM {CURRENT_VIEW}"


def check_query(spark: SparkSession, query: str) -> None:
    """Raises ``ValueError`` unless the text is one read-only query over the history and its views."""
    text = spark.range(1).select(statement_text(F.lit(query))).first()[0]
    if not chat.parses_as_query(spark, text):
        raise ValueError("not a single read-only query")
    others = set(chat.tables_read(spark, text)) - {HISTORY_VIEW, CURRENT_VIEW, RECORD_VIEW}
    if others:
        raise ValueError(f"no such table here: {', '.join(sorted(others))}")


def grow_history_view(spark: SparkSession, database: str, history_path: str, store: Store) -> None:
    """Creates or replaces the view of the stored history and all rows that the store's loads have added.

    The stored files are neither copied nor changed.
    """
    columns = ", ".join(HISTORY_COLUMNS)
    parts = [history_path] + [store.history] * (read_all(spark, store.history) is not None)
    rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}`" for path in parts)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{HISTORY_VIEW}` AS {rows}")


def answer_from_pages(
    spark: SparkSession,
    store: Store,
    database: str,
    history_path: str,
    pages: DataFrame,
    files: DataFrame,
    ledger_seed: DataFrame,
    query: str = DEFAULT_QUERY,
) -> DataFrame:
    """Loads new pages and files into the store, publishes the views in ``database`` and answers ``query`` from them.

    A text that is not one read-only query over these views is refused before anything is loaded. Pages and
    files that the store has loaded before add nothing, so a rerun gives the same answer. The views are kept in the
    catalog; the answer is read in a session of its own, where no temporary view can hide them.
    """
    check_query(spark, query)
    page_to_history(spark, store, pages, files, ledger_seed)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{posixpath.join(store.root, database)}.db'")
    grow_history_view(spark, database, history_path, store)
    create_views(spark, database)
    reader = spark.newSession()
    reader.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    reader.catalog.setCurrentDatabase(database)
    return chat.run_query(reader, query)


def page_to_answer(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, database: str = "air_quality_answers") -> DataFrame:
    """Answers ``query`` from a data folder's history, grown by its pages and waiting files."""
    store = Store(work_folder(spark, "answers"))
    pages, files, ledger = web_pages(spark, data_dir), landed_files(spark, data_dir), ingest_ledger(spark, data_dir)
    return answer_from_pages(spark, store, database, table_path(data_dir, "aqi_history"), pages, files, ledger, query)
