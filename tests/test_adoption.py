"""A landing folder with a JSON ledger is loaded once and handed back. Snapshots are made up for the test."""

import json
import os
import tempfile

from airspark.plans.adoption import adopt_landing_folder
from airspark.plans.ingest import Store


def snapshot(*names):
    return json.dumps({"stateData": [{"locationName": n, "airComponents": [{"sensorName": "aqi", "sensorData": 9}]} for n in names], "Locations": []})


def test_folder_is_loaded_once_and_its_ledger_kept(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder, store = os.path.join(work, "landing"), Store(os.path.join(work, "store"))
    os.makedirs(folder)
    names = [f"2024-01-0110:15:3{i}.5_.json" for i in range(6)]
    bodies = [snapshot("A", "B"), snapshot("C"), '{"stateData": [', snapshot("D")]
    for name, body in zip(names, bodies, strict=False):
        with open(os.path.join(folder, name), "w") as file:
            file.write(body)
    entry = lambda name, read: {"action_type": "w", "time_stamp": 'at "ten"', "file_name": name, "is_read": read}
    ledger = {"1": entry(names[0], False), "2": entry(names[1], True), "3": entry(names[2], False), "10": entry(names[0], False), "9": entry(names[5], False)}
    path = os.path.join(folder, "_metadata.json")
    with open(path, "w") as file:
        json.dump(ledger, file)

    found = {r.file_name: tuple(r)[1:] for r in adopt_landing_folder(spark, store, folder).collect()}
    assert found == {
        names[0]: (True, 2, 2, 2),
        names[1]: (True, 1, 0, 0),
        names[2]: (True, 1, 1, 0),
        names[3]: (True, 0, 0, 0),
        names[5]: (False, 1, 1, 0),
    }
    with open(path) as file:
        kept = json.load(file)
    assert list(kept) == ["1", "2", "3", "9", "10"]
    assert kept == {key: {**value, "is_read": value["file_name"] != names[5]} for key, value in ledger.items()}
    assert sorted(os.listdir(folder)) == sorted([*names[:4], "_metadata.json"])
    assert spark.read.parquet(os.path.join(store.quarantine, "files")).count() == 1

    again = adopt_landing_folder(spark, store, folder)
    assert sum(r.rows_loaded for r in again.collect()) == 0
    assert spark.read.parquet(store.history).count() == 2
