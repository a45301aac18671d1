"""Raw-file readers on small folders written by the tests (contents made up for the tests)."""

import json
import os
import tempfile

from airspark.operators.snapshots import flatten_snapshots
from airspark.sources.files import read_ledger_json, read_pages, read_snapshot_files


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_pages_and_snapshot_files(spark):
    root = folder()
    pages = os.path.join(root, "pages")
    os.makedirs(pages)
    with open(os.path.join(pages, "a.html"), "w") as f:
        f.write('<script>var singlelocations = {"stateData": []};</script>\n<p>x</p>')
    got = read_pages(spark, pages).collect()
    assert len(got) == 1 and got[0].html.endswith("<p>x</p>")

    snaps = os.path.join(root, "snaps")
    os.makedirs(snaps)
    body = {"stateData": [{"locationName": "A", "airComponents": [{"sensorName": "aqi", "sensorData": 3}]}]}
    with open(os.path.join(snaps, "2024-01-0110:15:30.123456_.json"), "w") as f:
        f.write(json.dumps(body) + "\n" + json.dumps(body) + "\n")
    files = read_snapshot_files(spark, snaps, local_colon_names=True)
    assert files.count() == 2
    rows = flatten_snapshots(files).collect()
    assert len(rows) == 2 and {r.aqi for r in rows} == {3.0}


def test_ledger_json_object(spark):
    root = folder()
    path = os.path.join(root, "ledger.json")
    ledger = {
        "1": {"action_type": "w", "time_stamp": "2024-01-01 10:15:30.123456", "file_name": "2024-01-0110:15:30.123456_.json", "is_read": True},
        "2": {"action_type": "w", "time_stamp": "2024-01-01 11:00:00", "file_name": "2024-01-0111:00:00_.json", "is_read": False},
    }
    with open(path, "w") as f:
        json.dump(ledger, f)
    got = sorted((r.entry_key, r.is_read) for r in read_ledger_json(spark, path).collect())
    assert got == [("1", True), ("2", False)]
