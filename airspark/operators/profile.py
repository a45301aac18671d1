"""Table profiles: sensor means, NULL counts, coverage, schema and row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark.schema import SENSOR_COLUMNS


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def sensor_averages(history: DataFrame, sensors: Sequence[str] = SENSOR_COLUMNS) -> DataFrame:
    """All-time mean of every sensor per location, NULLs skipped.

    ``aqi_in`` is named ``av_aqiin``; the others ``avg_<sensor>``. One partial aggregate.
    """
    aggs = [F.avg(s).alias("av_aqiin" if s == "aqi_in" else f"avg_{s}") for s in sensors]
    return history.groupBy("location_name").agg(*aggs)


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column, one row per column in table order; zeros on an empty table.

    All counts come from a single scan and aggregate, then ``unpivot`` turns the one wide
    row into ``(column_name, null_count)`` rows.
    """
    names = df.columns
    wide = df.select([F.count_if(_quoted(c).isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    long = wide.unpivot([], [f"c{i}" for i in range(len(names))], "slot", "null_count")
    labels = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(f"c{i}"), F.lit(c))])
    return long.select(labels[F.col("slot")].alias("column_name"), F.col("null_count").cast("bigint"))


def sensor_coverage(history: DataFrame, sensors: Sequence[str] = SENSOR_COLUMNS) -> DataFrame:
    """Per location and sensor column: rows, non-NULL rows and their share."""
    counts = history.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(s).alias(s) for s in sensors]
    )
    long = counts.unpivot(["location_name", "rows"], list(sensors), "sensor", "non_null")
    return long.select(
        "location_name", "sensor", "rows", "non_null", (F.col("non_null") / F.col("rows")).alias("coverage")
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Columns of a table with 1-based position and lower-case simple type name.

    Built from the table's schema, so it costs no scan.
    """
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.LongType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, repeated rows counted."""
    return df.select(F.count(F.lit(1)).alias("row_count"))


def suspect_readings(history: DataFrame, times: float = 10, sensors: Sequence[str] = tuple(c for c in SENSOR_COLUMNS if c != "wd")) -> DataFrame:
    """Sensor values that differ from their location's median by more than ``times`` the median difference.

    The wind direction is an angle and has no median. Equal values are counted in each task first, so a
    location's medians are taken over its distinct values, of which a sensor's precision allows only so many.
    """
    readings = history.select("location_name", F.explode(F.array(*(F.struct(F.lit(c).alias("sensor"), F.col(c).alias("value")) for c in sensors))).alias("r"))
    counts = readings.select("location_name", "r.*").where("value IS NOT NULL").groupBy("location_name", "sensor", "value").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("location_name", "sensor").agg(F.percentile("value", F.lit(0.5), F.col("n")).alias("usual"))
    differences = counts.join(usual, ["location_name", "sensor"]).withColumn("off", F.abs(F.col("value") - F.col("usual")))
    spread = differences.groupBy("location_name", "sensor", "usual").agg(F.percentile("off", F.lit(0.5), F.col("n")).alias("spread"))
    # One row a location, so the history is joined as it is and not once for each sensor.
    limits = spread.where("spread > 0").groupBy("location_name").agg(
        F.map_from_entries(F.collect_list(F.struct("sensor", F.struct("usual", "spread")))).alias("limits")
    )

    def checked(sensor: str):
        limit = F.col("limits")[sensor]
        off = F.abs(F.col(sensor) - limit["usual"]) > F.lit(float(times)) * limit["spread"]
        return F.when(off, F.struct(F.lit(sensor).alias("sensor"), F.col(sensor).alias("value"), limit["usual"].alias("usual"), limit["spread"].alias("spread")))

    found = F.explode(F.array_compact(F.array(*map(checked, sensors)))).alias("found")
    return history.join(limits, "location_name").select("location_name", "location_id", "loaded_at", found).select(
        "location_name", "location_id", "loaded_at", "found.*"
    )


SENSOR_AVERAGES_SQL = """
SELECT location_name, avg(aqi_in) AS av_aqiin, avg(aqi) AS avg_aqi, avg(co) AS avg_co, avg(dew) AS avg_dew,
       avg(h) AS avg_h, avg(no2) AS avg_no2, avg(o3) AS avg_o3, avg(p) AS avg_p, avg(pm10) AS avg_pm10,
       avg(pm25) AS avg_pm25, avg(so2) AS avg_so2, avg(t) AS avg_t, avg(w) AS avg_w, avg(wd) AS avg_wd,
       avg(wg) AS avg_wg
FROM aqi_history GROUP BY location_name
"""

NULL_PROFILE_SQL = """
UNPIVOT (SELECT count(*) - count(location_name) AS location_name, count(*) - count(city_name) AS city_name,
                count(*) - count(country_name) AS country_name, count(*) - count(location_id) AS location_id,
                count(*) - count(search_type) AS search_type, count(*) - count(source) AS source,
                count(*) - count(source_url) AS source_url, count(*) - count(state_name) AS state_name,
                count(*) - count(aqi_in) AS aqi_in, count(*) - count(aqi) AS aqi, count(*) - count(co) AS co,
                count(*) - count(dew) AS dew, count(*) - count(h) AS h, count(*) - count(no2) AS no2,
                count(*) - count(o3) AS o3, count(*) - count(p) AS p, count(*) - count(pm10) AS pm10,
                count(*) - count(pm25) AS pm25, count(*) - count(so2) AS so2, count(*) - count(t) AS t,
                count(*) - count(w) AS w, count(*) - count(wd) AS wd, count(*) - count(wg) AS wg,
                count(*) - count(loaded_at) AS loaded_at
         FROM aqi_history)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

SENSOR_COVERAGE_SQL = """
WITH c AS (SELECT location_name, count(*) AS rows, count(aqi_in) AS aqi_in, count(aqi) AS aqi, count(co) AS co,
                  count(dew) AS dew, count(h) AS h, count(no2) AS no2, count(o3) AS o3, count(p) AS p,
                  count(pm10) AS pm10, count(pm25) AS pm25, count(so2) AS so2, count(t) AS t, count(w) AS w,
                  count(wd) AS wd, count(wg) AS wg
           FROM aqi_history GROUP BY location_name),
u AS (UNPIVOT c ON aqi_in, aqi, co, dew, h, no2, o3, p, pm10, pm25, so2, t, w, wd, wg
      INTO NAME sensor VALUE non_null)
SELECT location_name, sensor, rows, non_null, non_null / rows AS coverage FROM u
"""

HISTORY_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM aqi_history"

SUSPECT_READINGS_SQL = f"""
WITH v AS (UNPIVOT (SELECT location_name, location_id, loaded_at, {", ".join(c for c in SENSOR_COLUMNS if c != "wd")} FROM aqi_history)
           ON COLUMNS(* EXCLUDE (location_name, location_id, loaded_at)) INTO NAME sensor VALUE value),
u AS (SELECT location_name, sensor, median(value) AS usual FROM v GROUP BY ALL),
s AS (SELECT location_name, sensor, any_value(usual) AS usual, median(abs(value - usual)) AS spread
      FROM v JOIN u USING (location_name, sensor) GROUP BY ALL)
SELECT location_name, location_id, loaded_at, sensor, value, usual, spread
FROM v JOIN s USING (location_name, sensor) WHERE spread > 0 AND abs(value - usual) > 10 * spread
"""
