"""Snapshot extraction from made-up page text, and record ordering."""

import datetime as dt
import json

from airspark.operators import pages, record
from airspark.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

MARK = "var singlelocations = "
T = dt.datetime(2024, 3, 1, 12, 0, 0, 123456)


def snapshot(name):
    return {"stateData": [{"locationName": name, "airComponents": [{"sensorName": "aqi", "sensorData": 42}]}], "Locations": []}


def test_extraction_cases(spark):
    good = json.dumps(snapshot("Gate; North"))
    pretty = json.dumps(snapshot("Line\nBreak"), indent=2)
    html = {
        1: "<html><body>no script here</body></html>",
        2: "<script>" + MARK + good[:-20] + ";</script>",
        3: "<script>" + MARK + good + ";\nvar tz = 'IST';</script>",
        4: "<script>" + MARK + good + "\n</script>",
        5: "<script>" + MARK + pretty + ";</script>",
    }
    df = spark.createDataFrame([(k, f"https://example.test/{k}", v, T) for k, v in html.items()],
                               "page_id long, url string, html string, fetched_at timestamp")
    got = {r.page_id: r for r in pages.extract_snapshots(df).collect()}
    assert (got[1].ok, got[1].error) == (False, "no payload marker")
    assert (got[2].ok, got[2].error) == (False, "payload is not valid JSON")
    assert got[3].ok and got[3].snapshot.stateData[0].locationName == "Gate; North"
    assert got[4].ok
    assert got[5].ok and got[5].snapshot.stateData[0].locationName == "Line\nBreak"


def test_landing_records_keep_microseconds(spark):
    df = spark.createDataFrame([(7, "u", "<script>" + MARK + json.dumps(snapshot("A")) + "</script>", T)],
                               "page_id long, url string, html string, fetched_at timestamp")
    rec = pages.landing_records(pages.extract_snapshots(df), "UTC").first()
    body = json.loads(rec.body)
    assert body["snapshot_id"] == "7" and body["snapshot_ts"] == "2024-03-01T12:00:00.123456Z"
    assert rec.file_name == "page-7-2024-03-0112:00:00.123456_.json"


def test_record_newest_dates_first(spark):
    rows = [tuple({"location_name": f"L{i}", "loaded_at": dt.datetime(2024, 1, 1 + (i * 7) % 28), "aqi": float(i)}.get(c)
                  for c in HISTORY_COLUMNS) for i in range(40)]
    out = record.daily_record(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    dates = [r.Date for r in out]
    assert dates == sorted(dates, reverse=True) and len(out) == 40
