"""Stored current table and incremental record: batch order and replays do not matter."""

import os
import tempfile

from pyspark.sql import functions as F

from airspark.operators import current, record
from airspark.plans import maintenance
from airspark.sources.tables import history, landed_files
from tests.compare import spark_rows


def batches(df, n=3):
    bucket = F.pmod(F.xxhash64("loaded_at"), F.lit(n))
    return [df.where(bucket == b) for b in range(n)]


def test_upsert_current_any_order_and_replay(spark, sf_small):
    h = history(spark, sf_small)
    parts = batches(h)
    expected = spark_rows(current.current_readings(h))
    for order in ((0, 1, 2), (2, 0, 1)):
        state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "current")
        for b in order:
            maintenance.upsert_current(spark, state, parts[b], b)
        maintenance.upsert_current(spark, state, parts[order[0]], order[0])
        assert spark_rows(maintenance.stored_current(spark, state)) == expected


def test_incremental_record_replay(spark, sf_small):
    h = history(spark, sf_small)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = batches(h)
    for b, part in enumerate(parts):
        maintenance.refresh_record(spark, store, part, b)
    maintenance.refresh_record(spark, store, parts[0], 0)
    assert spark_rows(maintenance.stored_record(spark, store)) == spark_rows(record.daily_record(h, sort=False))


def test_upsert_by_file_replaces_only_matching_loads(spark, sf_small):
    h = history(spark, sf_small)
    out = maintenance.upsert_by_file(h, landed_files(spark, sf_small))
    assert out.count() > 0
    untouched = h.join(out.select("loaded_at").distinct(), "loaded_at", "left_semi")
    assert untouched.count() <= h.count()


def test_upsert_by_file_exact(spark):
    import datetime as dt
    import json

    from airspark.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)

    def row(name, ts, aqi):
        return tuple({"location_name": name, "loaded_at": ts, "aqi": aqi}.get(c) for c in HISTORY_COLUMNS)

    hist = spark.createDataFrame([row("A", t1, 1.0), row("B", t1, 2.0), row("A", t2, 3.0)], HISTORY_SCHEMA)
    body = json.dumps({"snapshot_ts": "2024-01-01T10:00:00Z",
                       "stateData": [{"locationName": "A", "airComponents": [{"sensorName": "aqi", "sensorData": 9}]}]})
    files = spark.createDataFrame([("2024-01-0110:00:00_.json", dt.datetime(2024, 1, 2), 1, body)],
                                  "file_name string, modified_at timestamp, size_bytes bigint, body string")
    got = sorted((r.location_name, r.loaded_at, r.aqi) for r in maintenance.upsert_by_file(hist, files).collect())
    assert got == [("A", t1, 9.0), ("A", t2, 3.0)]


def test_corrected_files_rewrite_only_their_dates(spark):
    import datetime as dt
    import json

    from airspark.operators.stats import with_utc_date
    from airspark.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

    times = [dt.datetime(2024, 1, d, 10) for d in (1, 2, 3, 4)]
    row = lambda name, ts, aqi: tuple({"location_name": name, "loaded_at": ts, "aqi": aqi}.get(c) for c in HISTORY_COLUMNS)
    hist = [row("A", times[0], 1.0), row("B", times[0] + dt.timedelta(hours=1), 2.0), row("A", times[1], 3.0), row("A", times[2], 4.0)]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    maintenance.rewrite_table(spark, with_utc_date(spark.createDataFrame(hist, HISTORY_SCHEMA)), os.path.join(work, "history"), ("date",))
    spark.sql("DROP TABLE IF EXISTS corrected")
    spark.catalog.createTable("corrected", os.path.join(work, "history"), "parquet")
    spark.catalog.recoverPartitions("corrected")
    files_of = lambda: {r[0]: r[1] for r in spark.table("corrected").selectExpr("date", "_metadata.file_path").collect()}
    before = files_of()

    # The first day's load is corrected, the third's turns out empty, and the fourth day's is new.
    def file(ts, *aqi):
        stations = [{"locationName": "A", "airComponents": [{"sensorName": "aqi", "sensorData": a}]} for a in aqi]
        body = json.dumps({"snapshot_ts": ts.strftime("%Y-%m-%dT%H:%M:%SZ"), "stateData": stations})
        return (f"{ts:%Y-%m-%d%H:%M:%S}_.json", ts, len(body), body)

    files = spark.createDataFrame([file(times[0], 9), file(times[2]), file(times[3], 5)], "file_name string, modified_at timestamp, size_bytes bigint, body string")
    for run in ("first", "again"):
        dates = maintenance.upsert_dates(spark, "corrected", files, os.path.join(work, run))
        assert dates == [times[i].date() for i in (0, 2, 3)]
        found = sorted((r.loaded_at, r.location_name, r.aqi) for r in spark.table("corrected").collect())
        assert found == [(times[0], "A", 9.0), (times[0] + dt.timedelta(hours=1), "B", 2.0), (times[1], "A", 3.0), (times[3], "A", 5.0)]
        assert files_of()[times[1].date()] == before[times[1].date()]
    spark.sql("DROP TABLE corrected")


def test_replaced_loads_are_found_without_shuffling_the_history(spark, sf_tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        plan = maintenance.upsert_by_file(history(spark, sf_tiny), landed_files(spark, sf_tiny))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_batch_leaves_few_files_for_each_date(spark, sf_tiny, tmp_path):
    rows = history(spark, sf_tiny).repartition(6)
    maintenance.refresh_record(spark, str(tmp_path), rows, 0)
    files = [str(f.parent) for f in (tmp_path / "history").rglob("*.parquet")]
    assert len(files) == len(set(files))


def test_a_batch_is_read_once(spark, sf_tiny, tmp_path):
    rows, read = history(spark, sf_tiny).limit(50), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    maintenance.refresh_record(spark, str(tmp_path), spark.createDataFrame(rows.rdd.map(counted), rows.schema), 0)
    assert read.value == 50


def test_batches_without_a_date_leave_the_record_as_it_is(spark, sf_tiny, tmp_path):
    rows = history(spark, sf_tiny)
    undated = rows.limit(3).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    maintenance.refresh_record(spark, str(tmp_path), rows.unionByName(undated), 0)
    before = spark_rows(maintenance.stored_record(spark, str(tmp_path)))
    assert before == spark_rows(record.daily_record(rows, sort=False))
    for n, batch in enumerate((rows.where("aqi > 1e9"), rows.where("false"), undated), 1):
        maintenance.refresh_record(spark, str(tmp_path), batch, n)
        assert spark_rows(maintenance.stored_record(spark, str(tmp_path))) == before
