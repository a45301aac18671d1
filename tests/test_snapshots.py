"""Flattening and validating hand-built snapshot files (all values made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from airspark.operators import snapshots

SNAPSHOT = {
    "snapshot_ts": "2024-01-01T10:00:00.000001Z",
    "stateData": [
        {"locationName": "A", "locationId": "1", "airComponents": [{"sensorName": "aqi", "sensorData": 40}, {"sensorName": "t", "sensorData": 21.5}]},
        {"locationName": "B", "locationId": "2", "airComponents": [{"sensorName": "aqi", "sensorData": 30}, {"sensorName": "aqi", "sensorData": 20.5}]},
        {"locationName": "C", "locationId": "3", "airComponents": []},
        {"locationName": None, "locationId": "4", "airComponents": [{"sensorName": "aqi", "sensorData": 5}]},
    ],
    "Locations": [
        {"locationName": "A", "locationId": "5", "airComponents": [{"sensorName": "aqi", "sensorData": 160}]},
        {"locationName": "D", "locationId": "6", "airComponents": [{"sensorName": "aqi", "sensorData": 100}]},
        {"locationName": "D", "locationId": "7", "airComponents": [{"sensorName": "aqi", "sensorData": "110"}]},
        {"locationName": "D", "locationId": "8", "airComponents": None},
        {"locationName": "O'Hara", "locationId": "9", "airComponents": [{"sensorName": "pm1", "sensorData": 7}, {"sensorName": "co", "sensorData": "NA"}]},
    ],
}


def files(spark, extra=()):
    rows = [("2024-01-0110:00:00_.json", dt.datetime(2024, 1, 1, 10, 5), json.dumps(SNAPSHOT))] + list(extra)
    df = spark.createDataFrame(rows, "file_name string, modified_at timestamp, body string")
    return df.withColumn("size_bytes", F.octet_length("body").cast("bigint"))


def test_flatten_rules(spark):
    out = snapshots.flatten_snapshots(snapshots.parse_snapshots(files(spark)))
    got = {(r.location_id, r.location_name, r.aqi, r.t, r.co) for r in out.collect()}
    assert got == {
        ("1", "A", 40.0, 21.5, None),  # plain entry
        ("2", "B", 50.5, None, None),  # a repeated sensor is summed
        ("5", "A", 160.0, None, None),  # the two arrays are never merged
        ("6", "D", 210.0, None, None),  # namesakes share one sum, a quoted number counts
        ("7", "D", 210.0, None, None),
        ("8", "D", 210.0, None, None),  # even the namesake without readings
        ("9", "O'Hara", None, None, None),  # unlisted sensor keeps the row, "NA" is ignored
    }
    assert {r.loaded_at for r in out.collect()} == {dt.datetime(2024, 1, 1, 10, 0, 0, 1)}


def test_flatten_uses_file_name_time_and_skips_invalid(spark):
    body = json.dumps({"stateData": [{"locationName": "Z", "airComponents": [{"sensorName": "h", "sensorData": 3}]}]})
    extra = [
        ("2024-02-0305:06:07.5_.json", dt.datetime(2024, 2, 3, 6), body),
        ("2024-02-0305:06:08_.json", dt.datetime(2024, 2, 3, 6), '{"stateData": [{"locationName": "cut'),
    ]
    out = snapshots.flatten_snapshots(snapshots.parse_snapshots(files(spark, extra)))
    z = out.where("location_name = 'Z'").collect()
    assert len(z) == 1 and z[0].loaded_at == dt.datetime(2024, 2, 3, 5, 6, 7, 500000) and z[0].h == 3.0
    assert out.where("source_file = '2024-02-0305:06:08_.json'").count() == 0


def test_quality_and_quarantine(spark):
    extra = [("bad.json", dt.datetime(2024, 1, 2), "{not json")]
    parsed = snapshots.parse_snapshots(files(spark, extra))
    q = {r.file_name: r for r in snapshots.snapshot_quality(parsed).collect()}
    good = q["2024-01-0110:00:00_.json"]
    assert (good.valid_json, good.has_snapshot_ts, good.state_entries, good.location_entries) == (True, True, 4, 5)
    assert (good.null_names, good.no_readings, good.bad_values, good.extra_sensors) == (1, 2, 1, 1)
    assert q["bad.json"].valid_json is False and q["bad.json"].state_entries is None
    bad = snapshots.quarantine_bad_readings(parsed).collect()
    assert [(r.branch, r.entry_index, r.reading_index, r.sensorName, r.raw_value) for r in bad] == [("Locations", 4, 1, "co", "NA")]
    unl = snapshots.unlisted_sensor_counts(parsed).collect()
    assert [(r.sensorName, r.readings, r.files) for r in unl] == [("pm1", 1, 1)]


def test_file_name_round_trip(spark):
    names = ["2024-01-0110:15:30.123456_.json", "2024-01-0111:00:00_.json", "2024-01-0111:00:00.5_.json", "notes.txt"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = {r.file_name: r for r in snapshots.parse_file_name_time(df, "UTC").collect()}
    assert got[names[0]].name_again == names[0] and got[names[1]].name_again == names[1]
    assert got[names[2]].name_again == "2024-01-0111:00:00.500000_.json"
    assert got["notes.txt"].fetch_ts is None and got["notes.txt"].name_again is None
    assert got[names[0]].fetch_ts == dt.datetime(2024, 1, 1, 10, 15, 30, 123456)


def test_duplicates_and_late_files(spark):
    same = json.dumps({"snapshot_ts": "2024-01-01T10:00:00Z", "stateData": []})
    t = dt.datetime(2024, 1, 1, 10, 30)
    rows = [
        ("c.json", t, same),
        ("b.json", t, same),
        ("a.json", t + dt.timedelta(hours=1), same),
        ("2024-01-0100:00:00.25_.json", dt.datetime(2024, 1, 1, 3), '{"stateData": []}'),
        ("2024-01-0100:00:00_.json", dt.datetime(2024, 1, 1, 0, 30), '{"cut'),
    ]
    df = spark.createDataFrame(rows, "file_name string, modified_at timestamp, body string")
    dup = sorted(tuple(r) for r in snapshots.duplicate_landed_content(df).collect())
    assert dup == [("a.json", "b.json", 3), ("b.json", "b.json", 3), ("c.json", "b.json", 3)]
    late = {r.file_name: r.delay_seconds for r in snapshots.late_landed_files(snapshots.parse_snapshots(df), 1).collect()}
    assert late == {"a.json": 5400.0, "2024-01-0100:00:00.25_.json": 10799.75}
