"""The historical record: distinct zero-filled, banded readings per UTC day and location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.functions.bands import DEFAULT_ABOVE, DEFAULT_BANDS, aqi_level
from airspark.functions.times import utc_date

RECORD_COLUMNS = (
    "Date", "Location", "Humidity", "Temperature", "AQI_US", "Air_Quality",
    "PM2_5_Level", "PM10_Level", "CO_Level", "NO2_Level", "O3_Level", "SO2_Level",
)


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0.0))


def record_rows(history: DataFrame, bands=DEFAULT_BANDS, above=DEFAULT_ABOVE) -> DataFrame:
    """The record's projection before de-duplication: UTC date, name, zero-filled measures, band."""
    return history.select(
        utc_date(F.col("loaded_at")).alias("Date"),
        F.col("location_name").alias("Location"),
        _zero("h").alias("Humidity"),
        _zero("t").alias("Temperature"),
        _zero("aqi").alias("AQI_US"),
        aqi_level(_zero("aqi"), bands, above).alias("Air_Quality"),
        _zero("pm25").alias("PM2_5_Level"),
        _zero("pm10").alias("PM10_Level"),
        _zero("co").alias("CO_Level"),
        _zero("no2").alias("NO2_Level"),
        _zero("o3").alias("O3_Level"),
        _zero("so2").alias("SO2_Level"),
    )


def daily_record(history: DataFrame, sort: bool = True) -> DataFrame:
    """Distinct record rows, newest dates first.

    Distinctness covers all twelve output columns after zero-filling, so a location has as
    many rows a day as it has different readings. ``distinct`` aggregates partially before
    its shuffle, so repeated loads collapse map-side.
    """
    rows = record_rows(history).distinct()
    return rows.orderBy(F.desc("Date")) if sort else rows


_RECORD_SQL = """
SELECT DISTINCT {day} AS Date, location_name AS Location,
       coalesce(h, 0) AS Humidity, coalesce(t, 0) AS Temperature, coalesce(aqi, 0) AS AQI_US,
       CASE WHEN coalesce(aqi, 0) BETWEEN 0 AND 50 THEN 'Good'
            WHEN coalesce(aqi, 0) BETWEEN 51 AND 100 THEN 'Moderate'
            WHEN coalesce(aqi, 0) BETWEEN 101 AND 150 THEN 'Unhealthy'
            WHEN coalesce(aqi, 0) BETWEEN 151 AND 200 THEN 'Unhealthy for Strong People' || chr(9)
            WHEN coalesce(aqi, 0) > 200 THEN 'Hazardous' END AS Air_Quality,
       coalesce(pm25, 0) AS PM2_5_Level, coalesce(pm10, 0) AS PM10_Level, coalesce(co, 0) AS CO_Level,
       coalesce(no2, 0) AS NO2_Level, coalesce(o3, 0) AS O3_Level, coalesce(so2, 0) AS SO2_Level
FROM aqi_history
ORDER BY Date DESC
"""
DAILY_RECORD_SQL = _RECORD_SQL.format(day="CAST(timezone('UTC', loaded_at) AS DATE)")
#: The same for a view in Spark's catalog.
RECORD_VIEW_SQL = _RECORD_SQL.format(day="date_from_unix_date(CAST(floor(unix_seconds(loaded_at) / 86400) AS INT))")
