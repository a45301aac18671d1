"""Database, tables and views in the catalog, from fetched pages to an answered query."""

import os

import pytest

from airspark.operators import chat, current, record, stats
from airspark.plans import answers, catalog, history as history_jobs, maintenance
from airspark.plans.ingest import Store, page_to_history
from airspark.session import work_folder
from airspark.sources.tables import history, ingest_ledger, landed_files, web_pages
from tests.compare import spark_rows


def test_pages_to_answer(spark, sf_small):
    store, database = Store(work_folder(spark, "test-catalog")), "test_pages"
    added = page_to_history(spark, store, web_pages(spark, sf_small), landed_files(spark, sf_small), ingest_ledger(spark, sf_small))
    spark.sql(f"CREATE DATABASE {database} LOCATION '{store.root}/{database}.db'")
    catalog.register_history_table(spark, database, store.history)
    catalog.create_views(spark, database)
    other = spark.newSession()
    other.catalog.setCurrentDatabase(database)
    answer = chat.run_query(other, f"SELECT * FROM {catalog.CURRENT_VIEW}")
    assert answer.count() > 0
    assert spark_rows(answer) == spark_rows(current.current_readings(added))
    assert spark_rows(other.table(catalog.RECORD_VIEW)) == spark_rows(record.daily_record(added))


def test_rerun_from_pages_gives_the_same_answer(spark, sf_small):
    store = Store(work_folder(spark, "test-answers"))
    inputs = f"{sf_small}/aqi_history.parquet", web_pages(spark, sf_small), landed_files(spark, sf_small), ingest_ledger(spark, sf_small)
    first = spark_rows(answers.answer_from_pages(spark, store, "test_answers", *inputs))
    grown = history(spark, sf_small).unionByName(spark.read.parquet(store.history).select(history(spark, sf_small).columns))
    assert grown.count() > history(spark, sf_small).count()
    assert first == spark_rows(current.current_readings(grown))
    again = answers.answer_from_pages(spark, store, "test_answers", *inputs, query=f"SELECT count(*) FROM {catalog.HISTORY_VIEW};")
    assert again.first()[0] == grown.count()
    assert spark_rows(spark.newSession().table(f"test_answers.{catalog.CURRENT_VIEW}")) == first


@pytest.mark.parametrize("text", ["DROP TABLE raw_aqi_data", "SELECT 1) a, (SELECT 2", "SELECT * FROM elsewhere.users", "TABLE aqi_record", ""])
def test_other_texts_are_refused_before_loading(spark, sf_tiny, text):
    with pytest.raises(ValueError):
        answers.page_to_answer(spark, sf_tiny, text)


def test_history_table_details_are_true(spark, sf_tiny):
    (found,) = catalog.history_table_details(spark, sf_tiny).collect()
    assert None not in tuple(found) and found["table_type"] == "external"
    assert spark.read.format(found["format"]).load(found["location"]).count() == history(spark, sf_tiny).count()


def test_setup_database_reports_the_folder_it_was_given(spark, sf_small, sf_tiny):
    for folder in (sf_tiny, sf_small):
        rows = catalog.setup_database(spark, folder).first()["rows"]
        assert rows == history(spark, folder).count()
        assert spark.table(f"air_quality.{catalog.RECORD_VIEW}").count() == record.daily_record(history(spark, folder)).count()
    spark.catalog.setCurrentDatabase("default")


def test_publish_views_counts_rows(spark, sf_tiny):
    found = {r["view_name"]: r["rows"] for r in catalog.publish_views_job(spark, sf_tiny).collect()}
    assert found[catalog.HISTORY_VIEW] == history(spark, sf_tiny).count()
    assert found[catalog.CURRENT_VIEW] == current.current_readings(history(spark, sf_tiny)).count()
    for name in found:
        spark.catalog.dropTempView(name)


def test_drop_history_table_leaves_the_files(spark, sf_tiny):
    dropped = catalog.drop_history_table(spark, sf_tiny).first()
    assert dropped["dropped"] and dropped["rows_before"] == history(spark, sf_tiny).count()
    assert os.path.exists(os.path.join(sf_tiny, "aqi_history.parquet"))


def test_describe_history_names_every_column(spark, sf_tiny):
    described = history_jobs.describe_history(spark, sf_tiny).collect()
    assert [r[1] for r in described] == history(spark, sf_tiny).columns


def test_keep_distinct_replaces_the_table(spark, sf_tiny):
    rows, work, table = history(spark, sf_tiny), work_folder(spark, "test-distinct"), "default.repeated_history"
    rows.unionByName(rows).write.parquet(f"{work}/old")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{work}/old'")
    maintenance.keep_distinct(spark, table, f"{work}/new")
    assert spark_rows(spark.table(table)) == spark_rows(stats.distinct_history(rows))
    assert spark.read.parquet(f"{work}/old").count() == 2 * rows.count()
    spark.sql(f"DROP TABLE {table}")
