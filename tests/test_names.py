"""Spellings of locations and what questions say of them, on hand-built rows."""

import datetime as dt

from airspark.operators import names, questions, timeseries
from airspark.schema import HISTORY_COLUMNS, HISTORY_SCHEMA


def loads(spark, *rows):
    """History rows of (location, hour, index)."""
    made = [{"location_name": name, "loaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour), "aqi": aqi} for name, hour, aqi in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in HISTORY_COLUMNS) for r in made], HISTORY_SCHEMA)


def test_one_spelling_for_each_location(spark):
    rows = [("Baka Gate", 1, 1.0), ("BAKA GATE", 2, 1.0), ("Oslo ", 1, 1.0), ("oslo", 1, 1.0), ("oslo", 1, 1.0), ("Os lo", 1, 1.0), ("", 1, None)]
    once = names.unify_location_names(loads(spark, *rows))
    found = sorted((r["stored_name"], r["location_name"]) for r in once.collect())
    spelled = {"BAKA GATE": "Baka Gate", "Oslo ": "oslo"}
    assert found == sorted((name, spelled.get(name, name)) for name, _, _ in rows)
    twice = names.unify_location_names(once)
    assert sorted((r["stored_name"], r["location_name"]) for r in twice.collect()) == found


def test_readings_at_question(spark):
    history = loads(spark, ("Oslo", 1, 10.0), ("Oslo", 1, 60.0), ("Oslo", 5, 300.0), ("Oslo East Station", 400, 5.0), ("X", 1, None), ("", 1, 1.0))
    asked = lambda hour: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
    # Chat turns made up for this test.
    turns = [
        (1, 0, "user", "How is OSLO EAST STATION?", asked(4)),
        (1, 1, "assistant", "Oslo is fine", asked(4)),
        (2, 0, "user", "oslo", asked(5)),
        (3, 0, "user", "", asked(5)),
        (4, 0, "user", "x", asked(900)),
    ]
    turns = spark.createDataFrame([*turns, turns[0]], "conv_id bigint, turn bigint, role string, content string, sent_at timestamp")
    found = questions.readings_at_question(turns, history).collect()
    assert sorted((r["conv_id"], r["Location"], r["reading_ts"], r["AQI_US"], r["AQI_Level"]) for r in found) == [
        (1, "Oslo", asked(1), 60.0, "Moderate"),
        (1, "Oslo East Station", None, None, None),
        (2, "Oslo", asked(5), 300.0, "Hazardous"),
        (4, "X", asked(1), 0.0, "Good"),
    ]
    assert questions.readings_at_question(turns, history.limit(0)).count() == 0


def test_episodes_pass_over_loads_without_an_index(spark):
    rows = [("A", 1, 250.0), ("A", 2, None), ("A", 1000, 300.0), ("A", 1001, 300.0), ("A", 1002, 200.0), ("A", 1003, 201.0), ("A", 1004, None), ("B", 1, 5.0)]
    found = timeseries.pollution_episodes(loads(spark, *rows, *rows)).collect()
    hour = lambda at: (at - dt.datetime(2024, 1, 1)).total_seconds() / 3600
    assert sorted((hour(r["start_ts"]), hour(r["end_ts"]), r["loads"], r["peak_aqi"], hour(r["peak_ts"]), r["ongoing"]) for r in found) == [
        (1, 1001, 3, 300.0, 1000, False),
        (1003, 1003, 1, 201.0, 1003, True),
    ]
