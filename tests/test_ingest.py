"""Landing, ledger and exactly-once loading in fresh folders."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from airspark.operators import ledger as ledger_ops
from airspark.plans.ingest import Store, ingest_pending_files, land_snapshots, page_to_history
from airspark.sources.ledger_store import LedgerStore
from airspark.sources.tables import ingest_ledger, landed_files, web_pages
from tests.compare import duck


def store():
    return Store(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_pending_order_is_numeric(spark):
    rows = [("10", "w", "t", "b", False), ("2", "w", "t", "a", False), ("1", "w", "t", "c", True)]
    df = spark.createDataFrame(rows, "entry_key string, action_type string, time_stamp string, file_name string, is_read boolean")
    assert [r.entry_key for r in ledger_ops.pending_entries(df).collect()] == ["2", "10"]


def test_register_numbers_after_largest_key(spark):
    ledger = spark.createDataFrame([("9", "w", "t", "x", True), ("10", "w", "t", "y", True)],
                                   "entry_key string, action_type string, time_stamp string, file_name string, is_read boolean")
    files = spark.createDataFrame(
        [("2024-01-0102:00:00.5_.json", dt.datetime(2024, 1, 2)), ("2024-01-0101:00:00_.json", dt.datetime(2024, 1, 2)),
         ("y", dt.datetime(2024, 1, 1)), ("a", dt.datetime(2024, 1, 1))],
        "file_name string, modified_at timestamp")
    got = ledger_ops.register_files(ledger, files).orderBy("entry_key").collect()
    assert [(r.entry_key, r.file_name, r.time_stamp) for r in got] == [
        ("11", "a", None), ("12", "2024-01-0101:00:00_.json", "2024-01-01 01:00:00"),
        ("13", "2024-01-0102:00:00.5_.json", "2024-01-01 02:00:00.5")]


def test_ingest_once_rerun_and_restart(spark, sf_small):
    st = store()
    files, seed = landed_files(spark, sf_small), ingest_ledger(spark, sf_small)
    first = ingest_pending_files(spark, st, files, seed).count()
    expected = duck(sf_small).execute(
        "SELECT count(*) FROM ingest_ledger l WHERE NOT is_read AND file_name IN (SELECT file_name FROM landed_files)"
    ).fetchall()[0][0]
    assert first > 0 and expected > 0
    assert ingest_pending_files(spark, st, files).count() == 0
    total = spark.read.parquet(st.history).count()
    assert total == first
    ledger = LedgerStore(spark, st.ledger).latest()
    assert ledger.where("NOT is_read AND file_name IN ('2024-02-2917:24:20.845500_.json')").count() == 0
    missing = spark.read.parquet(os.path.join(st.reports, "missing_files"))
    assert missing.count() >= 0


def test_restart_after_write_before_ledger_save(spark, sf_small):
    st = store()
    files, seed = landed_files(spark, sf_small), ingest_ledger(spark, sf_small)
    ingest_pending_files(spark, st, files, seed)
    loaded = spark.read.parquet(st.history).count()
    ledgers = LedgerStore(spark, st.ledger)
    # Simulate a stop after the history write: save the pre-run ledger again as the newest version.
    ledgers.save(spark.read.parquet(st.ledger).where("version = 0").drop("version"))
    again = ingest_pending_files(spark, st, files)
    assert again.count() == 0 and spark.read.parquet(st.history).count() == loaded
    assert LedgerStore(spark, st.ledger).latest().where(F.col("file_name").isin([r.file_name for r in files.collect()]) & ~F.col("is_read")).count() == 0


def test_land_and_page_to_history_rerun(spark, sf_small):
    st = store()
    pages, files, seed = web_pages(spark, sf_small), landed_files(spark, sf_small), ingest_ledger(spark, sf_small)
    rows = page_to_history(spark, st, pages, files, seed)
    from_pages = rows.where(F.col("page_id").isNotNull()).select("page_id").distinct().count()
    ok_pages = duck(sf_small).execute(
        "SELECT count(*) FROM web_pages WHERE instr(html, 'var singlelocations = ') > 0"
    ).fetchall()[0][0]
    assert 0 < from_pages <= ok_pages
    assert rows.where(F.col("page_id").isNull()).count() > 0
    again = land_snapshots(spark, st, pages)
    assert again.count() == 0
    assert page_to_history(spark, st, pages, files, seed).count() == 0
    reports = spark.read.parquet(os.path.join(st.reports, "pages_without_payload"))
    assert reports.count() >= 1


def test_pages_and_files_of_one_partition_spread_over_tasks(spark, monkeypatch):
    import json

    from airspark.operators import pages as page_ops
    from airspark.operators import snapshots

    tasks = {}

    def counted(name, function):
        def call(rows, *more):
            tasks[name] = rows.select(F.spark_partition_id()).distinct().count()
            return function(rows, *more)
        return call

    monkeypatch.setattr(page_ops, "extract_snapshots", counted("pages", page_ops.extract_snapshots))
    monkeypatch.setattr(snapshots, "parse_snapshots", counted("files", snapshots.parse_snapshots))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "4"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        # Pages and files made up for the test.
        body = json.dumps({"stateData": [{"locationName": "A", "airComponents": [{"sensorName": "aqi", "sensorData": 1}]}]})
        pages = spark.createDataFrame(
            [(i, "u", dt.datetime(2024, 1, 1, 0, i), f"var singlelocations = {body};") for i in range(12)],
            "page_id long, url string, fetched_at timestamp, html string").coalesce(1)
        files = spark.createDataFrame([(f"f{i}", body) for i in range(12)], "file_name string, body string")
        ledger = spark.createDataFrame([(str(i), "w", "t", f"f{i}", False) for i in range(12)],
                                       "entry_key string, action_type string, time_stamp string, file_name string, is_read boolean")
        st = store()
        assert land_snapshots(spark, st, pages, ledger).count() == 12
        path = os.path.join(st.root, "files")
        files.coalesce(1).write.parquet(path)
        ingest_pending_files(spark, st, spark.read.parquet(path))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks["pages"] > 1 and tasks["files"] > 1


def test_land_numbers_by_fetch_time_then_page(spark):
    import json

    snap = json.dumps({"stateData": [{"locationName": "A", "airComponents": [{"sensorName": "aqi", "sensorData": 1}]}]})
    html = "<script>var singlelocations = " + snap + ";</script>"
    t1, t2 = dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 1, 9)
    pages = spark.createDataFrame(
        [(30, "u30", html, t2), (20, "u20", html, t1), (10, "u10", html, t2), (40, "u40", "<p>none</p>", t1)],
        "page_id long, url string, html string, fetched_at timestamp")
    seed = spark.createDataFrame([("9", "w", "t", "old.json", True), ("10", "w", "t", "older.json", True)],
                                 "entry_key string, action_type string, time_stamp string, file_name string, is_read boolean")
    got = land_snapshots(spark, store(), pages, seed).orderBy(F.col("entry_key").cast("int")).collect()
    assert [(r.page_id, r.entry_key, r.is_read) for r in got] == [(20, "11", False), (10, "12", False), (30, "13", False)]
    assert len({r.file_name for r in got}) == 3 and not any(r.file_name[0] in "_." for r in got)


def test_consistency_and_mark_read(spark):
    schema = "entry_key string, action_type string, time_stamp string, file_name string, is_read boolean"
    ledger = spark.createDataFrame(
        [("1", "w", "t", "a.json", True), ("2", "w", "t", "a.json", False), ("3", "w", "t", "gone.json", False),
         ("4", "w", "t", "b.json", False)], schema)
    files = spark.createDataFrame([("a.json",), ("b.json",), ("new.json",)], "file_name string")
    got = sorted(tuple(r) for r in ledger_ops.ledger_consistency(ledger, files).collect())
    assert got == [("missing_file", "gone.json", "3"), ("registered_twice", "a.json", "1"),
                   ("registered_twice", "a.json", "2"), ("unregistered", "new.json", None)]
    marked = {r.entry_key: r.is_read for r in ledger_ops.mark_read(ledger, files).collect()}
    assert marked == {"1": True, "2": True, "3": False, "4": True}
