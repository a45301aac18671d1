"""Streaming jobs across several micro-batches and restarts, in fresh folders."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from airspark.operators import current
from airspark.operators.snapshots import flatten_snapshots, parse_snapshots
from airspark.schema import HISTORY_COLUMNS
from airspark.sources.tables import chat_turns, history
from airspark.streaming import chat as chat_stream
from airspark.streaming import history as hs
from tests.compare import spark_rows


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_streaming_current_out_of_order(spark, sf_small):
    """The newest loads arrive first; older loads arriving later never displace them."""
    root = folder()
    src, state, ckpt = os.path.join(root, "source"), os.path.join(root, "state"), os.path.join(root, "ckpt")
    h = history(spark, sf_small)
    newer = F.col("loaded_at") >= F.lit(dt.datetime(2024, 5, 1))
    for part in (h.where(newer), h.where(~newer)):
        part.coalesce(1).write.mode("append").parquet(src)
        hs.streaming_current_readings(spark, hs.stream_table(spark, src, "*.parquet"), state, ckpt)
    hs.streaming_current_readings(spark, hs.stream_table(spark, src, "*.parquet"), state, ckpt)
    got = hs.read_current(spark, state)
    assert spark_rows(got) == spark_rows(current.current_readings(history(spark, sf_small)))


def test_hourly_stream_drops_late_rows(spark):
    root = folder()
    src = os.path.join(root, "src")
    schema = hs.HISTORY_SCHEMA

    def rows(ts_list):
        return [tuple({"location_name": "A", "loaded_at": ts, "aqi": 10.0}.get(c) for c in HISTORY_COLUMNS) for ts in ts_list]

    new = dt.datetime(2024, 3, 10, 12, 30)
    spark.createDataFrame(rows([new]), schema).write.mode("append").parquet(src)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    hs.streaming_hourly_location_aqi(spark, hs.stream_table(spark, src, "*.parquet"), out, ckpt)
    late = [new - dt.timedelta(hours=30), new - dt.timedelta(hours=24, minutes=10), new - dt.timedelta(hours=23, minutes=50),
            new - dt.timedelta(hours=2)]
    spark.createDataFrame(rows(late), schema).write.mode("append").parquet(src)
    hs.streaming_hourly_location_aqi(spark, hs.stream_table(spark, src, "*.parquet"), out, ckpt)
    got = sorted((r.window_start, r.rows) for r in hs.read_hourly(spark, out).collect())
    assert got == [(dt.datetime(2024, 3, 9, 12), 1), (dt.datetime(2024, 3, 10, 10), 1), (dt.datetime(2024, 3, 10, 12), 1)]
    hs.streaming_hourly_location_aqi(spark, hs.stream_table(spark, src, "*.parquet"), out, ckpt)
    assert sorted((r.window_start, r.rows) for r in hs.read_hourly(spark, out).collect()) == got
    assert hs.read_hourly(spark, out, closed_only=True).count() == 0


def test_chat_stream_restart_adds_nothing(spark, sf_small):
    root = folder()
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    for _ in range(2):
        source = hs.stream_table(spark, sf_small, "chat_turns.parquet", chat_stream.CHAT_SCHEMA)
        chat_stream.streaming_chat_sql(spark, source, out, ckpt)
    got = chat_stream.read_chat_sql(spark, out)
    expected = chat_turns(spark, sf_small).where("role = 'assistant'").select("conv_id", "turn").distinct().count()
    assert got.count() == expected


def _drop_last_commit(checkpoint):
    """Simulates a crash after the sink wrote its batch but before the commit was recorded."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_streaming_current_replays_lost_commit(spark, sf_small):
    root = folder()
    src, state, ckpt = os.path.join(root, "source"), os.path.join(root, "state"), os.path.join(root, "ckpt")
    h = history(spark, sf_small)
    newer = F.col("loaded_at") >= F.lit(dt.datetime(2024, 5, 1))
    h.where(~newer).coalesce(1).write.mode("append").parquet(src)
    hs.streaming_current_readings(spark, hs.stream_table(spark, src, "*.parquet"), state, ckpt)
    h.where(newer).coalesce(1).write.mode("append").parquet(src)
    hs.streaming_current_readings(spark, hs.stream_table(spark, src, "*.parquet"), state, ckpt)
    _drop_last_commit(ckpt)
    hs.streaming_current_readings(spark, hs.stream_table(spark, src, "*.parquet"), state, ckpt)
    assert spark_rows(hs.read_current(spark, state)) == spark_rows(current.current_readings(h))


def test_hourly_closed_windows(spark):
    root = folder()
    src, out, ckpt = os.path.join(root, "src"), os.path.join(root, "out"), os.path.join(root, "ckpt")

    def rows(ts_list):
        return [tuple({"location_name": "B", "loaded_at": ts, "aqi": 4.0}.get(c) for c in HISTORY_COLUMNS) for ts in ts_list]

    new = dt.datetime(2024, 4, 2, 12, 30)
    old = new - dt.timedelta(hours=26)
    spark.createDataFrame(rows([old, new]), hs.HISTORY_SCHEMA).write.mode("append").parquet(src)
    hs.streaming_hourly_location_aqi(spark, hs.stream_table(spark, src, "*.parquet"), out, ckpt)
    closed = [(r.window_start, r.rows, r.aqi_mean) for r in hs.read_hourly(spark, out, closed_only=True).collect()]
    assert closed == [(dt.datetime(2024, 4, 1, 10), 1, 4.0)]


def test_each_final_window_is_written_once(spark):
    root = folder()
    src, out, ckpt = os.path.join(root, "src"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    start = dt.datetime(2024, 5, 1, 0, 30)
    for hours in ([0, 1], [20, 26], [3, 27], [60]):  # hour 3 of the third batch comes in just in time
        times = [start + dt.timedelta(hours=h) for h in hours]
        rows = [tuple({"location_name": "C", "loaded_at": t, "aqi": 2.0}.get(c) for c in HISTORY_COLUMNS) for t in times]
        spark.createDataFrame(rows, hs.HISTORY_SCHEMA).write.mode("append").parquet(src)
        hs.streaming_hourly_location_aqi(spark, hs.stream_table(spark, src, "*.parquet"), out, ckpt)
    _drop_last_commit(ckpt)
    hs.streaming_hourly_location_aqi(spark, hs.stream_table(spark, src, "*.parquet"), out, ckpt)
    final = sorted((r.window_start.day * 24 + r.window_start.hour - 24, r.rows) for r in hs.read_hourly(spark, out, closed_only=True).collect())
    assert final == [(h, 1) for h in (0, 1, 3, 20, 26, 27)]
