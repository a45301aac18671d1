"""Daily sums per location, which can be added up to means and newest loads of any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.functions.times import utc_date
from airspark.schema import SENSOR_COLUMNS


def daily_sums(history: DataFrame, sensors: Sequence[str] = SENSOR_COLUMNS) -> DataFrame:
    """One row per location and UTC date: rows, newest load, and for each sensor its readings, total and extremes.

    A sensor's column is a struct; NULL values count for nothing. One partial aggregate over one scan.
    """
    dated = history.select("location_name", utc_date(F.col("loaded_at")).alias("date"), "loaded_at", *sensors)
    sums = [F.struct(F.count(s).alias("readings"), F.sum(s).alias("total"), F.min(s).alias("least"), F.max(s).alias("greatest")).alias(s) for s in sensors]
    return dated.groupBy("location_name", "date").agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("newest"), *sums)


def add_up(sums: DataFrame, *keys: str | Column, sensors: Sequence[str] = SENSOR_COLUMNS) -> DataFrame:
    """Sums of ``daily_sums`` over all rows with the same ``keys``."""

    def whole(s: str) -> Column:
        parts = {"readings": F.sum, "total": F.sum, "least": F.min, "greatest": F.max}
        return F.struct(*(combine(f"{s}.{name}").alias(name) for name, combine in parts.items())).alias(s)

    return sums.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.max("newest").alias("newest"), *map(whole, sensors))


def by_sensor(sums: DataFrame, sensors: Sequence[str] = SENSOR_COLUMNS) -> DataFrame:
    """Daily sums with a row for each sensor that has readings."""
    rows = F.inline(F.array(*(F.struct(F.lit(s).alias("sensor"), *_parts(s)) for s in sensors)))
    return add_up(sums, "location_name", "date", sensors=sensors).select("location_name", "date", rows).where("readings > 0")


def _parts(sensor: str) -> list[Column]:
    return [F.col(f"{sensor}.{name}").alias(name) for name in ("readings", "total", "least", "greatest")]


def _mean(sensor: str) -> Column:
    return F.try_divide(f"{sensor}.total", f"{sensor}.readings")


def sensor_averages(sums: DataFrame, sensors: Sequence[str] = SENSOR_COLUMNS) -> DataFrame:
    """All-time mean of every sensor per location, named as those computed from the history itself."""
    whole = add_up(sums, "location_name", sensors=sensors)
    return whole.select("location_name", *(_mean(s).alias("av_aqiin" if s == "aqi_in" else f"avg_{s}") for s in sensors))


def monthly_means(sums: DataFrame) -> DataFrame:
    """Rows and means of index and particulates per location and UTC month."""
    measures = ("aqi", "pm25", "pm10")
    months = add_up(sums, "location_name", F.trunc("date", "month").alias("month"), sensors=measures)
    return months.select("location_name", "month", "rows", *(_mean(s).alias(f"{s}_mean") for s in measures))


def newest_loads(sums: DataFrame) -> DataFrame:
    """When each location was last loaded, and the UTC date of that."""
    newest = sums.where("location_name IS NOT NULL").groupBy("location_name").agg(F.max("newest").alias("loaded_at"))
    return newest.withColumn("date", utc_date(F.col("loaded_at")))


SENSOR_ROLLUP_SQL = f"""
WITH v AS (UNPIVOT (SELECT location_name, CAST(epoch_ms(epoch_ms(loaded_at)) AS DATE) AS date, {", ".join(SENSOR_COLUMNS)} FROM aqi_history)
           ON {", ".join(SENSOR_COLUMNS)} INTO NAME sensor VALUE v)
SELECT location_name, date, sensor, count(v) AS readings, sum(v) AS total, min(v) AS least, max(v) AS greatest
FROM v WHERE v IS NOT NULL GROUP BY ALL
"""
