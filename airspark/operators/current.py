"""Current conditions: the newest history rows of every location, and what is built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.functions.bands import DEFAULT_ABOVE, DEFAULT_BANDS, aqi_colour, aqi_level
from airspark.functions.times import hours_between

CURRENT_COLUMNS = ("Location", "AQI_US", "PM2_5", "PM10", "Humidity", "Temperature", "AQI_Level")
MEASURES = ("AQI_US", "PM2_5", "PM10", "Humidity", "Temperature")


def latest_rows(df: DataFrame, key: str = "location_name", ts: str = "loaded_at") -> DataFrame:
    """Every row whose ``ts`` equals the greatest ``ts`` of its ``key``; ties and repeats kept.

    Rows with a NULL key or time are dropped first, as an equi-join to the maximum would.
    The maximum per key is a partial aggregate, and the semi-join is keyed on (key, ts), so
    a location holding a large share of the rows still spreads over many tasks by its load
    times. The maximum side has one row per key; adaptive execution broadcasts it only
    when its measured size is below the broadcast threshold.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    newest = valid.groupBy(key).agg(F.max(ts).alias(ts))
    return valid.join(newest, [key, ts], "left_semi")


def current_readings(history: DataFrame, bands=DEFAULT_BANDS, above=DEFAULT_ABOVE) -> DataFrame:
    """Current conditions: newest row(s) per location, NULL measures as 0, with the index band.

    A NULL in the newest row is not filled from older rows, and a station that stopped
    reporting stays current.
    """
    return shown(latest_rows(history.select("location_name", "aqi", "pm25", "pm10", "h", "t", "loaded_at")), bands, above)


def shown(newest: DataFrame, bands=DEFAULT_BANDS, above=DEFAULT_ABOVE) -> DataFrame:
    """History rows as current conditions: renamed, NULL measures as 0, with the index band."""
    filled = newest.select(
        F.col("location_name").alias("Location"),
        F.coalesce("aqi", F.lit(0.0)).alias("AQI_US"),
        F.coalesce("pm25", F.lit(0.0)).alias("PM2_5"),
        F.coalesce("pm10", F.lit(0.0)).alias("PM10"),
        F.coalesce("h", F.lit(0.0)).alias("Humidity"),
        F.coalesce("t", F.lit(0.0)).alias("Temperature"),
    )
    return filled.withColumn("AQI_Level", aqi_level(F.col("AQI_US"), bands, above))


def current_band_counts(current: DataFrame) -> DataFrame:
    """Rows and distinct locations per current band label; NULL is a group of its own."""
    return current.groupBy("AQI_Level").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("Location").alias("locations")
    )


def location_report(current: DataFrame, locations: Sequence[str] | None = None, first_match: bool = False) -> DataFrame:
    """Report-page data: one row per location with its five measures, band label and colour.

    Of a location's current rows the first in descending order of the five measures is
    shown. ``max`` over a struct picks it as a partial aggregate, so a location with many
    tied rows does not need a sorted window. Names are matched exactly, passed as values.
    """
    if locations is not None:
        current = current.where(F.col("Location").isin(list(locations)))
    best = current.groupBy("Location").agg(F.max(F.struct(*MEASURES, "AQI_Level")).alias("best"))
    return best.select(
        "Location", *[F.col(f"best.{m}").alias(m) for m in MEASURES], F.col("best.AQI_Level").alias("AQI_Level")
    ).withColumn("colour", aqi_colour(F.col("AQI_US"), first_match))


def top_polluted(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` current rows with the highest index, numbered 1..n.

    Ties are broken by Location ascending, then the other measures descending. The sort
    with a limit plans as a top-k (``TakeOrderedAndProject``); numbering then runs over at
    most ``n`` rows.
    """
    order = [F.desc("AQI_US"), F.asc("Location"), F.desc("PM2_5"), F.desc("PM10"), F.desc("Humidity"), F.desc("Temperature")]
    top = current.orderBy(*order).limit(n)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.select("rank", *CURRENT_COLUMNS)


def last_seen(history: DataFrame) -> DataFrame:
    """Greatest load time and row count of every location."""
    return history.groupBy("location_name").agg(
        F.max("loaded_at").alias("last_ts"), F.count(F.lit(1)).alias("rows")
    )


def stale_locations(history: DataFrame, hours: float = 24) -> DataFrame:
    """Locations whose last load is more than ``hours`` before the newest load of the table.

    The table's newest load is a scalar subquery, evaluated once.
    """
    t_max = history.select(F.max("loaded_at")).scalar()
    last = history.groupBy("location_name").agg(F.max("loaded_at").alias("last_ts"))
    silent = last.select("location_name", "last_ts", hours_between(t_max, F.col("last_ts")).alias("hours_silent"))
    return silent.where(F.col("hours_silent") > F.lit(float(hours)))


LEVEL_SQL = """CASE WHEN {v} BETWEEN 0 AND 50 THEN 'Good'
            WHEN {v} BETWEEN 51 AND 100 THEN 'Moderate'
            WHEN {v} BETWEEN 101 AND 150 THEN 'Unhealthy'
            WHEN {v} BETWEEN 151 AND 200 THEN 'Unhealthy for Strong People' || chr(9)
            WHEN {v} > 200 THEN 'Hazardous' END"""

CURRENT_READINGS_SQL = f"""
WITH v AS (SELECT * FROM aqi_history WHERE location_name IS NOT NULL AND loaded_at IS NOT NULL),
m AS (SELECT location_name, max(loaded_at) AS mts FROM v GROUP BY location_name),
c AS (SELECT v.location_name AS Location, coalesce(aqi, 0) AS AQI_US, coalesce(pm25, 0) AS PM2_5,
             coalesce(pm10, 0) AS PM10, coalesce(h, 0) AS Humidity, coalesce(t, 0) AS Temperature
      FROM v JOIN m ON v.location_name = m.location_name AND v.loaded_at = m.mts)
SELECT *, {LEVEL_SQL.format(v='AQI_US')} AS AQI_Level FROM c
"""

CURRENT_BAND_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL})
SELECT AQI_Level, count(*) AS rows, count(DISTINCT Location) AS locations FROM cur GROUP BY AQI_Level
"""

LOCATION_REPORT_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY Location ORDER BY AQI_US DESC, PM2_5 DESC, PM10 DESC,
                                   Humidity DESC, Temperature DESC) AS rn FROM cur)
SELECT Location, AQI_US, PM2_5, PM10, Humidity, Temperature, AQI_Level,
       CASE WHEN AQI_US < 150 THEN 'orange' ELSE 'red' END AS colour
FROM r WHERE rn = 1
"""

TOP_POLLUTED_NOW_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL})
SELECT row_number() OVER (ORDER BY AQI_US DESC, Location ASC, PM2_5 DESC, PM10 DESC, Humidity DESC,
                          Temperature DESC) AS rank, *
FROM cur ORDER BY rank LIMIT 10
"""

LAST_SEEN_SQL = """
SELECT location_name, max(loaded_at) AS last_ts, count(*) AS rows FROM aqi_history GROUP BY location_name
"""

STALE_LOCATIONS_SQL = """
WITH l AS (SELECT location_name, max(loaded_at) AS last_ts FROM aqi_history GROUP BY location_name),
t AS (SELECT max(loaded_at) AS t_max FROM aqi_history)
SELECT location_name, last_ts,
       (epoch_us(t_max) - epoch_us(last_ts)) / 3600000000.0 AS hours_silent
FROM l, t WHERE (epoch_us(t_max) - epoch_us(last_ts)) / 3600000000.0 > 24
"""
