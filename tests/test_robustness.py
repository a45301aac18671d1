"""Odd files, stopped runs and large inputs. All rows here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from airspark.operators import chat, snapshots
from airspark.operators.ledger import LEDGER_COLUMNS
from airspark.operators.pages import new_ledger_entries
from airspark.plans.ingest import Store, ingest_pending_files
from airspark.plans.streams import streaming_current_readings, streaming_hourly_location_aqi
from airspark.session import work_folder
from airspark.sources.ledger_store import LedgerStore
from airspark.sources.versioned import latest_version, write_version

GOOD = {"locationName": "Mill", "locationId": "1", "airComponents": [{"sensorName": "aqi", "sensorData": 12}]}


def landed(spark, bodies):
    rows = [(name, body) for name, body in bodies.items()]
    return spark.createDataFrame(rows, "file_name string, body string")


def test_odd_json_bodies(spark):
    odd_field = {"locationName": "Quay", "locationId": "2", "airComponents": "none"}
    good = json.dumps({"stateData": [GOOD, odd_field], "Locations": []})
    bodies = {"good": good, "trailing": good + " and more", "nan": "NaN", "list": f"[{good}]", "cut": good[:-5], "two": good + "," + good, "closed": good + "], [1"}
    parsed = snapshots.parse_snapshots(landed(spark, bodies))
    assert {r.file_name for r in parsed.where("valid_json").collect()} == {"good"}
    assert [r.location_name for r in snapshots.flatten_snapshots(parsed).collect()] == ["Mill"]
    assert snapshots.snapshot_quality(parsed).where("valid_json").first().state_entries == 2


def test_a_million_pages_get_consecutive_keys(spark):
    records = spark.range(1_000_000, numPartitions=8).select(
        F.col("id").alias("page_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod(F.xxhash64("id"), F.lit(90_000))).alias("fetched_at"),
        F.concat(F.lit("page-"), "id").alias("file_name"),
    )
    ledger = spark.createDataFrame([], "entry_key string, action_type string, time_stamp string, file_name string, is_read boolean")
    keys = new_ledger_entries(records, ledger, 1, "UTC").select(F.col("entry_key").cast("bigint").alias("k"))
    assert keys.agg(F.count("k"), F.countDistinct("k"), F.min("k"), F.max("k")).first() == (1_000_000, 1_000_000, 1, 1_000_000)


def test_a_file_without_a_time_loads_once(spark):
    store = Store(work_folder(spark, "test-ingest"))
    files = landed(spark, {"undated.json": json.dumps({"stateData": [GOOD]})})
    ledger = spark.createDataFrame([("1", "w", None, "undated.json", False)], "entry_key string, action_type string, time_stamp string, file_name string, is_read boolean")
    assert ingest_pending_files(spark, store, files, ledger).count() == 1
    # As if the run had stopped before it saved the ledger.
    LedgerStore(spark, store.ledger).save(ledger)
    assert ingest_pending_files(spark, store, files).count() == 0
    assert spark.read.parquet(store.history).count() == 1


def test_a_version_counts_only_when_whole(spark):
    path = work_folder(spark, "test-ledger")
    ledger = spark.createDataFrame([("1", "w", "t", "f", False)], "entry_key string, action_type string, time_stamp string, file_name string, is_read boolean")
    write_version(ledger, path, 0)
    ledger.limit(0).write.parquet(f"{path}/version=1")  # left by a run that stopped
    assert latest_version(spark, path) == 0
    store = LedgerStore(spark, path)
    assert store.latest().count() == 1
    assert store.save(store.latest().select(*LEDGER_COLUMNS)) == 1
    assert LedgerStore(spark, path).latest().count() == 1


@pytest.mark.parametrize(
    "statement", ["SELECT 1) a, (SELECT 2", "-- a comment\naqi_history", "TABLE x", "/* c */ TABLE x", "DROP TABLE x", "SELECT 1; SELECT 2"]
)
def test_what_is_not_one_query_is_refused(spark, statement):
    assert not chat.parses_as_query(spark, statement)
    with pytest.raises(ValueError):
        chat.run_query(spark, statement)


def test_statements_that_differ_in_numbers_share_a_shape(spark):
    from airspark.functions.sqltext import statement_shape

    rows = spark.createDataFrame([("SELECT pm25 FROM t  LIMIT 10",), ("SELECT pm25\nFROM t LIMIT 5",)], "s string")
    assert [r[0] for r in rows.select(statement_shape(F.col("s"))).distinct().collect()] == ["SELECT pm25 FROM t LIMIT 0"]


@pytest.mark.parametrize("job", [streaming_current_readings, streaming_hourly_location_aqi])
def test_streams_read_a_table_stored_as_a_folder(spark, sf_tiny, tmp_path, job):
    spark.read.parquet(f"{sf_tiny}/aqi_history.parquet").repartition(3).write.parquet(f"{tmp_path}/aqi_history.parquet")
    found, expected = job(spark, str(tmp_path)), job(spark, sf_tiny)
    assert found.count() == expected.count() > 0
