"""Current conditions, record, report and profile rules on small hand-built histories."""

import datetime as dt

from pyspark.sql import functions as F

from airspark.operators import current, profile, record, stats, timeseries
from airspark.schema import HISTORY_SCHEMA, HISTORY_COLUMNS

T10, T11, T12 = (dt.datetime(2024, 1, 1, h) for h in (10, 11, 12))


def hist(spark, rows):
    """rows: dicts with any history columns; the rest NULL."""
    full = [tuple(r.get(c) for c in HISTORY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def test_current_keeps_ties_and_drops_null_keys(spark):
    df = hist(spark, [
        {"location_name": "A", "loaded_at": T10, "aqi": 1.0},
        {"location_name": "A", "loaded_at": T11, "aqi": 2.0},
        {"location_name": "A", "loaded_at": T11, "aqi": 2.0},
        {"location_name": None, "loaded_at": T12, "aqi": 3.0},
        {"location_name": "B", "loaded_at": None, "aqi": 4.0},
    ])
    got = current.current_readings(df).collect()
    assert [(r.Location, r.AQI_US, r.PM2_5, r.AQI_Level) for r in got] == [("A", 2.0, 0.0, "Good")] * 2


def test_record_merges_zero_filled_rows(spark):
    df = hist(spark, [
        {"location_name": "A", "loaded_at": T10, "aqi": None, "wd": 1.0},
        {"location_name": "A", "loaded_at": T11, "aqi": 0.0, "wd": 2.0},
    ])
    assert record.daily_record(df).count() == 1


def test_report_passes_names_as_values(spark):
    df = hist(spark, [
        {"location_name": "O'Hara", "loaded_at": T10, "aqi": 120.0, "pm25": 1.0},
        {"location_name": "O'Hara", "loaded_at": T10, "aqi": 120.0, "pm25": 9.0},
        {"location_name": "B", "loaded_at": T10, "aqi": 160.0},
    ])
    cur = current.current_readings(df)
    got = current.location_report(cur, ["O'Hara", "Nowhere"]).collect()
    assert [(r.Location, r.PM2_5, r.colour, r.AQI_Level) for r in got] == [("O'Hara", 9.0, "orange", "Unhealthy")]
    assert current.location_report(cur, ["b"]).count() == 0


def test_sensor_means_skip_nulls(spark):
    df = hist(spark, [{"location_name": "A", "loaded_at": T10, "aqi": v} for v in (10.0, None, 20.0)])
    assert profile.sensor_averages(df).first().avg_aqi == 15.0


def test_null_profile_on_empty_table(spark):
    empty = hist(spark, [])
    got = profile.null_profile(empty).collect()
    assert [r.column_name for r in got] == list(HISTORY_COLUMNS) and {r.null_count for r in got} == {0}


def test_top_polluted_breaks_ties_by_name(spark):
    df = hist(spark, [{"location_name": n, "loaded_at": T10, "aqi": 50.0} for n in ("C", "A", "B")])
    got = current.top_polluted(current.current_readings(df), 2).collect()
    assert [(r.rank, r.Location) for r in got] == [(1, "A"), (2, "B")]


def test_time_series_use_distinct_loads(spark):
    df = hist(spark, [
        {"location_name": "A", "loaded_at": T10, "aqi": 5.0},
        {"location_name": "A", "loaded_at": T10, "aqi": 7.0},
        {"location_name": "A", "loaded_at": T12 + dt.timedelta(hours=7), "aqi": None},
    ])
    ch = timeseries.aqi_change_vs_previous(df).orderBy("loaded_at").collect()
    assert [(r.aqi_max, r.prev_aqi_max, r.delta) for r in ch] == [(7.0, None, None), (None, 7.0, None)]
    gaps = timeseries.outage_periods(df, 6).collect()
    assert len(gaps) == 1 and gaps[0].gap_hours == 9.0
    roll = timeseries.rolling_24h_aqi(df).orderBy("loaded_at").collect()
    assert [(r.rows_in_window, r.aqi_mean_24h) for r in roll] == [(2, 6.0), (3, 6.0)]


def test_duplicates_count_null_equal(spark):
    row = {"location_name": "A", "loaded_at": T10, "aqi": None}
    df = hist(spark, [row, row, {"location_name": "A", "loaded_at": T11}])
    dup = stats.duplicate_history_rows(df).collect()
    assert len(dup) == 1 and dup[0].copies == 2
    assert stats.distinct_history(df).count() == 2


def test_utc_buckets_ignore_session_zone(spark):
    df = hist(spark, [{"location_name": "A", "loaded_at": dt.datetime(2024, 1, 1, 23, 30), "aqi": 1.0}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = stats.daily_location_stats(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got.date == dt.date(2024, 1, 1)
    assert df.select(F.col("loaded_at")).count() == 1


def test_namesakes_and_stale(spark):
    df = hist(spark, [
        {"location_name": "A", "loaded_at": T10, "search_type": "state", "location_id": "9"},
        {"location_name": "A", "loaded_at": T10, "search_type": "state", "location_id": "10"},
        {"location_name": "A", "loaded_at": T10, "search_type": "state", "location_id": None},
        {"location_name": "A", "loaded_at": T10, "search_type": None, "location_id": "1"},
        {"location_name": "A", "loaded_at": T10, "search_type": None, "location_id": "2"},
        {"location_name": "A", "loaded_at": T11, "search_type": "state", "location_id": "9"},
        {"location_name": "B", "loaded_at": T10 - dt.timedelta(days=2), "search_type": "state", "location_id": "9"},
    ])
    got = sorted((r.search_type or "", r.ids, r.id_list) for r in stats.namesake_groups(df).collect())
    assert got == [("", 2, ["1", "2"]), ("state", 2, ["10", "9"])]
    stale = [(r.location_name, r.hours_silent) for r in current.stale_locations(df, 24).collect()]
    assert stale == [("B", 49.0)]


def test_hourly_series_looks_past_loads_that_lack_a_measure(spark):
    """The loads lie on both sides of midnight, where the lookup's weekly buckets meet; a missing name is a series too."""
    midnight = dt.datetime(2024, 1, 4)
    for name in ("A", None):
        rows = [
            {"location_name": name, "loaded_at": midnight - dt.timedelta(minutes=90), "aqi": 10.0, "h": 1.0},
            {"location_name": name, "loaded_at": midnight - dt.timedelta(minutes=30), "h": 2.0},
            {"location_name": name, "loaded_at": midnight + dt.timedelta(minutes=30), "aqi": 30.0, "h": 4.0},
            {"location_name": name, "loaded_at": midnight + dt.timedelta(minutes=30), "aqi": 50.0},
            {"location_name": name, "loaded_at": midnight + dt.timedelta(hours=9), "t": 7.0},
            {"location_name": name, "loaded_at": None, "aqi": 99.0, "t": 99.0},
        ]
        found = sorted(map(tuple, timeseries.hourly_series(hist(spark, rows)).collect()), key=lambda r: r[1])
        assert found == [
            (name, midnight - dt.timedelta(hours=1), 17.5, None, None, 1.5, None),
            (name, midnight, 32.5, None, None, 3.0, None),
            (name, midnight + dt.timedelta(hours=9), None, None, None, None, 7.0),
        ]


def test_hourly_series_takes_the_means_of_loads_once(spark):
    rows = [{"location_name": "A", "loaded_at": t, "aqi": 1.0} for t in (T10, T11, T12)]
    series = timeseries.hourly_series(hist(spark, rows))
    assert series.count() == 3 and len(series.collect()) == 3
    ran = series._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("functions=[avg(") == 1 and "ReusedExchange" in ran
