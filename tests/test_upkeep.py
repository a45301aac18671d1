"""The stored roll-up: batches in any order, replays, replaced dates, and the dates it spares."""

import datetime as dt
import os
import random
import tempfile

import pytest

from airspark.operators import current, profile, rollup
from airspark.operators.stats import with_utc_date
from airspark.plans import upkeep
from airspark.plans.maintenance import rewrite_table
from airspark.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from airspark.sources.tables import history
from tests.compare import spark_rows


def rows_of(spark, rows):
    """History rows from (location, time, index), all else null."""
    return spark.createDataFrame([tuple({"location_name": n, "loaded_at": t, "aqi": a}.get(c) for c in HISTORY_COLUMNS) for n, t, a in rows], HISTORY_SCHEMA)


@pytest.fixture
def path():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sums")


def test_replays_and_replaced_dates(spark, path):
    day = [dt.datetime(2024, 3, d, 12) for d in (1, 2, 3)]
    first = [("A", day[0], 10.0), ("A", day[0], 10.0), ("A", day[1], 5.0), ("B", day[1], None)]
    second = [("A", day[1], -1.0), ("B", day[2], 7.0)]
    upkeep.update_rollup(spark, path, rows_of(spark, second), 2)
    for _ in range(2):
        upkeep.update_rollup(spark, path, rows_of(spark, first), 1)
    sums = lambda: spark_rows(rollup.by_sensor(upkeep.read_rollup(spark, path)))
    assert sums() == spark_rows(rollup.by_sensor(rollup.daily_sums(rows_of(spark, first + second))))
    # The second day is loaded anew; its old batches count no longer, also when one comes again.
    upkeep.update_rollup(spark, path, rows_of(spark, anew := [("B", day[1], 3.0)]), 3, replace_dates=True)
    upkeep.update_rollup(spark, path, rows_of(spark, first), 1)
    left = [r for r in first + second if r[1] != day[1]] + anew
    assert sums() == spark_rows(rollup.by_sensor(rollup.daily_sums(rows_of(spark, left))))
    upkeep.update_rollup(spark, path, rows_of(spark, []), 4)
    assert len(sums()) == 3


def test_current_readings_open_only_the_newest_dates(spark, path):
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1, 6)
    rows = [(f"L{rng.randrange(5)}", start + dt.timedelta(days=rng.randrange(300, 303)), float(i)) for i in range(80)]
    rows += [("silent", start, 9.0), ("silent", start, 8.0), ("L1", start + dt.timedelta(days=20), 4.0), ("L2", start + dt.timedelta(days=21), 4.0)]
    table = rows_of(spark, rows)
    by_date = rewrite_table(spark, with_utc_date(table), os.path.join(os.path.dirname(path), "history"), ("date",))
    upkeep.update_rollup(spark, path, table, 0)
    found = upkeep.current_readings(by_date, upkeep.read_rollup(spark, path))
    assert spark_rows(found) == spark_rows(current.current_readings(table))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-01-21" not in plan


def test_means_from_the_rollup_equal_those_of_a_full_scan(spark, sf_small):
    order = lambda df: sorted(map(tuple, df.collect()), key=lambda r: r[0])
    found, whole = order(upkeep.rollup_sensor_averages(spark, sf_small)), order(profile.sensor_averages(history(spark, sf_small)))
    assert [r[0] for r in found] == [r[0] for r in whole]
    for a, b in zip(found, whole, strict=True):
        filled = lambda row: [float("nan") if v is None else v for v in row[1:]]
        assert filled(a) == pytest.approx(filled(b), rel=1e-9, abs=1e-9, nan_ok=True)
