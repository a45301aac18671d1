"""Per-location, per-day and per-load statistics over the history table.

Every statistic here is a grouped aggregate with map-side partial aggregation, so a
location that holds a large share of the rows is reduced inside each task before the
shuffle. Dates and hours are UTC buckets of ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.functions.bands import DEFAULT_ABOVE, DEFAULT_BANDS, aqi_level
from airspark.functions.times import utc_date, utc_hour, utc_month
from airspark.schema import HISTORY_COLUMNS


def daily_location_stats(history: DataFrame) -> DataFrame:
    """Rows, non-NULL index readings and index mean, least and greatest per location and day."""
    return history.groupBy("location_name", utc_date(F.col("loaded_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("aqi").alias("aqi_readings"),
        F.avg("aqi").alias("aqi_mean"),
        F.min("aqi").alias("aqi_min"),
        F.max("aqi").alias("aqi_max"),
    )


def hourly_city_aqi(history: DataFrame) -> DataFrame:
    """Rows, distinct locations and index mean per city and UTC hour; NULL city is its own group."""
    return history.groupBy("city_name", utc_hour(F.col("loaded_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("location_name").alias("locations"),
        F.avg("aqi").alias("aqi_mean"),
    )


def band_hours_per_day(history: DataFrame, bands=DEFAULT_BANDS, above=DEFAULT_ABOVE) -> DataFrame:
    """Rows per location, UTC day and band of the zero-filled index; NULL band is its own group."""
    band = aqi_level(F.coalesce(F.col("aqi"), F.lit(0.0)), bands, above)
    return history.groupBy("location_name", utc_date(F.col("loaded_at")).alias("date"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def worst_location_per_city_day(history: DataFrame) -> DataFrame:
    """Per city and UTC day, every location whose greatest index equals the city's greatest.

    Reduced first to one row per (city, day, location); the city maximum is then a window
    over that much smaller table.
    """
    per_loc = (
        history.where(F.col("city_name").isNotNull() & F.col("aqi").isNotNull())
        .groupBy("city_name", utc_date(F.col("loaded_at")).alias("date"), "location_name")
        .agg(F.max("aqi").alias("max_aqi"))
    )
    city_max = F.max("max_aqi").over(Window.partitionBy("city_name", "date"))
    return (
        per_loc.withColumn("city_max", city_max)
        .where(F.col("max_aqi") == F.col("city_max"))
        .select("city_name", "date", "location_name", "max_aqi")
    )


def daily_extremes(history: DataFrame) -> DataFrame:
    """Least and greatest temperature and humidity per location and UTC day."""
    return history.groupBy("location_name", utc_date(F.col("loaded_at")).alias("date")).agg(
        F.min("t").alias("t_min"), F.max("t").alias("t_max"), F.min("h").alias("h_min"), F.max("h").alias("h_max")
    )


def monthly_location_means(history: DataFrame) -> DataFrame:
    """Rows and means of index and particulates per location and UTC month."""
    return history.groupBy("location_name", utc_month(F.col("loaded_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("aqi").alias("aqi_mean"),
        F.avg("pm25").alias("pm25_mean"),
        F.avg("pm10").alias("pm10_mean"),
    )


def pm_ratio(history: DataFrame) -> DataFrame:
    """Sum of PM2.5 over sum of PM10 per location, over rows where both are present."""
    both = F.col("pm25").isNotNull() & F.col("pm10").isNotNull()
    agg = history.groupBy("location_name").agg(
        F.count_if(both).alias("rows_used"),
        F.sum(F.when(both, F.col("pm25"))).alias("s25"),
        F.sum(F.when(both, F.col("pm10"))).alias("s10"),
    )
    ratio = F.when((F.col("rows_used") > 0) & (F.col("s10") != 0), F.col("s25") / F.col("s10"))
    return agg.select("location_name", "rows_used", ratio.alias("ratio"))


def index_gap(history: DataFrame) -> DataFrame:
    """Mean and greatest absolute difference of ``aqi_in - aqi`` per location, where both exist."""
    both = F.col("aqi_in").isNotNull() & F.col("aqi").isNotNull()
    gap = F.when(both, F.col("aqi_in") - F.col("aqi"))
    return history.groupBy("location_name").agg(
        F.count_if(both).alias("rows_used"), F.avg(gap).alias("mean_gap"), F.max(F.abs(gap)).alias("max_abs_gap")
    )


def location_directory(history: DataFrame) -> DataFrame:
    """First and last load, rows, distinct station ids and sorted distinct cities per location."""
    return history.groupBy("location_name").agg(
        F.min("loaded_at").alias("first_ts"),
        F.max("loaded_at").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("location_id").alias("station_ids"),
        F.sort_array(F.collect_set("city_name")).alias("cities"),
    )


def locations_in_both_arrays(history: DataFrame) -> DataFrame:
    """Locations with rows from both snapshot arrays, with row counts and loads holding both.

    Two partial aggregates: per (location, load) and then per location.
    """
    per_load = history.groupBy("location_name", "loaded_at").agg(
        F.count_if(F.col("search_type") == "state").alias("s"),
        F.count_if(F.col("search_type") == "location").alias("l"),
    )
    per_loc = per_load.groupBy("location_name").agg(
        F.sum("s").alias("state_rows"),
        F.sum("l").alias("location_rows"),
        F.count_if((F.col("s") > 0) & (F.col("l") > 0)).alias("shared_loads"),
    )
    return per_loc.where((F.col("state_rows") > 0) & (F.col("location_rows") > 0)).select(
        "location_name",
        F.col("state_rows").cast("bigint").alias("state_rows"),
        F.col("location_rows").cast("bigint").alias("location_rows"),
        F.col("shared_loads").cast("bigint").alias("shared_loads"),
    )


def history_load_audit(history: DataFrame) -> DataFrame:
    """Rows, distinct locations and rows per snapshot array for every load time."""
    return history.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("location_name").alias("locations"),
        F.count_if(F.col("search_type") == "state").alias("state_rows"),
        F.count_if(F.col("search_type") == "location").alias("location_rows"),
    )


def namesake_groups(history: DataFrame) -> DataFrame:
    """Loads in which stations with different ids share one name (and so one combined reading).

    The id set per (load, array, name) is the output itself; it is bounded by the
    stations of one snapshot.
    """
    grouped = history.groupBy("loaded_at", "search_type", "location_name").agg(
        F.sort_array(F.collect_set("location_id")).alias("id_list")
    )
    return grouped.select(
        "loaded_at", "search_type", "location_name", F.size("id_list").cast("bigint").alias("ids"), "id_list"
    ).where(F.col("ids") >= 2)


def daily_top_locations(history: DataFrame, n: int = 5) -> DataFrame:
    """Each UTC day's locations ranked by mean index (dense rank, ties share a rank), rank <= n.

    Reduced to one row per (day, location) first; the rank filter lets Spark cut each
    day's window input to the top ``n`` ranks before and after the shuffle.
    """
    means = (
        history.where(F.col("aqi").isNotNull())
        .groupBy(utc_date(F.col("loaded_at")).alias("date"), "location_name")
        .agg(F.avg("aqi").alias("aqi_mean"))
    )
    rank = F.dense_rank().over(Window.partitionBy("date").orderBy(F.desc("aqi_mean")))
    return (
        means.withColumn("rank", rank.cast("bigint"))
        .where(F.col("rank") <= n)
        .select("date", "location_name", "rank", "aqi_mean")
    )


def search_locations(history: DataFrame, keyword: str) -> DataFrame:
    """Location names matching ``%keyword%`` case-insensitively, with their row counts.

    ``_`` and ``%`` in the keyword act as LIKE wildcards, as in the chat assistant's match.
    """
    return (
        history.where(F.col("location_name").ilike(f"%{keyword}%"))
        .groupBy("location_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def location_history(history: DataFrame, location: str) -> DataFrame:
    """All load times of one location (exact name), newest first; repeats kept."""
    return (
        history.where(F.col("location_name") == F.lit(location))
        .select("loaded_at", "location_name")
        .orderBy(F.desc("loaded_at"), F.asc("location_name"))
    )


def duplicate_history_rows(history: DataFrame) -> DataFrame:
    """Distinct rows stored two or more times, with their number of copies.

    Grouping on all 24 columns treats NULL as equal to NULL. Hardly any rows are equal, so counting
    within each part of the input first would only fill memory; copies are brought together before.
    """
    cols = list(HISTORY_COLUMNS)
    return history.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def distinct_history(history: DataFrame) -> DataFrame:
    """The history without exact repeated rows; copies are brought together first, as in ``duplicate_history_rows``."""
    return history.select(*HISTORY_COLUMNS).repartition(*HISTORY_COLUMNS).distinct()


def with_utc_date(history: DataFrame) -> DataFrame:
    """The history with an added ``date`` column, the UTC date of ``loaded_at``."""
    return history.select(*HISTORY_COLUMNS, utc_date(F.col("loaded_at")).alias("date"))


SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def pollution_by_wind(history: DataFrame) -> DataFrame:
    """Mean PM2.5 per location and wind sector, and its ratio to the mean over all winds there.

    A sector is 45 degrees wide and centred on its direction. Directions beyond 360 degrees are sums over namesake stations and
    say nothing, so such rows are left out, like those without either value. The ratio is NULL when the overall mean is 0.
    """
    sector = F.get(F.array(*map(F.lit, SECTORS)), F.pmod(F.floor((F.col("wd") + 22.5) / 45), F.lit(len(SECTORS))).cast("int"))
    used = history.where(F.col("pm25").isNotNull() & F.col("wd").between(0, 360))
    sums = used.groupBy("location_name", sector.alias("sector")).agg(F.count(F.lit(1)).alias("rows"), F.sum("pm25").alias("total"))
    whole = Window.partitionBy("location_name")  # at most one row for each sector
    overall = F.sum("total").over(whole) / F.sum("rows").over(whole)
    means = sums.select("location_name", "sector", "rows", (F.col("total") / F.col("rows")).alias("pm25_mean"), overall.alias("overall"))
    return means.select("location_name", "sector", "rows", "pm25_mean", F.try_divide("pm25_mean", "overall").alias("ratio"))


_D = "CAST(timezone('UTC', loaded_at) AS DATE)"

DAILY_LOCATION_STATS_SQL = f"""
SELECT location_name, {_D} AS date, count(*) AS rows, count(aqi) AS aqi_readings, avg(aqi) AS aqi_mean,
       min(aqi) AS aqi_min, max(aqi) AS aqi_max
FROM aqi_history GROUP BY ALL
"""

HOURLY_CITY_AQI_SQL = """
SELECT city_name, timezone('UTC', date_trunc('hour', timezone('UTC', loaded_at))) AS hour, count(*) AS rows,
       count(DISTINCT location_name) AS locations, avg(aqi) AS aqi_mean
FROM aqi_history GROUP BY ALL
"""

BAND_HOURS_PER_DAY_SQL = f"""
SELECT location_name, {_D} AS date,
       CASE WHEN coalesce(aqi, 0) BETWEEN 0 AND 50 THEN 'Good'
            WHEN coalesce(aqi, 0) BETWEEN 51 AND 100 THEN 'Moderate'
            WHEN coalesce(aqi, 0) BETWEEN 101 AND 150 THEN 'Unhealthy'
            WHEN coalesce(aqi, 0) BETWEEN 151 AND 200 THEN 'Unhealthy for Strong People' || chr(9)
            WHEN coalesce(aqi, 0) > 200 THEN 'Hazardous' END AS band,
       count(*) AS rows
FROM aqi_history GROUP BY ALL
"""

WORST_LOCATION_PER_CITY_DAY_SQL = f"""
WITH p AS (SELECT city_name, {_D} AS date, location_name, max(aqi) AS max_aqi
           FROM aqi_history WHERE city_name IS NOT NULL AND aqi IS NOT NULL GROUP BY ALL)
SELECT city_name, date, location_name, max_aqi FROM p
WHERE max_aqi = (SELECT max(q.max_aqi) FROM p q WHERE q.city_name = p.city_name AND q.date = p.date)
"""

DAILY_EXTREMES_SQL = f"""
SELECT location_name, {_D} AS date, min(t) AS t_min, max(t) AS t_max, min(h) AS h_min, max(h) AS h_max
FROM aqi_history GROUP BY ALL
"""

MONTHLY_LOCATION_MEANS_SQL = f"""
SELECT location_name, CAST(date_trunc('month', {_D}) AS DATE) AS month, count(*) AS rows,
       avg(aqi) AS aqi_mean, avg(pm25) AS pm25_mean, avg(pm10) AS pm10_mean
FROM aqi_history GROUP BY ALL
"""

PM_RATIO_SQL = """
SELECT location_name, count(*) FILTER (WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL) AS rows_used,
       CASE WHEN count(*) FILTER (WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL) > 0
             AND sum(pm10) FILTER (WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL) <> 0
            THEN sum(pm25) FILTER (WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL)
                 / sum(pm10) FILTER (WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL) END AS ratio
FROM aqi_history GROUP BY location_name
"""

INDEX_GAP_SQL = """
SELECT location_name, count(*) FILTER (WHERE aqi_in IS NOT NULL AND aqi IS NOT NULL) AS rows_used,
       avg(aqi_in - aqi) AS mean_gap, max(abs(aqi_in - aqi)) AS max_abs_gap
FROM aqi_history GROUP BY location_name
"""

LOCATION_DIRECTORY_SQL = """
SELECT location_name, min(loaded_at) AS first_ts, max(loaded_at) AS last_ts, count(*) AS rows,
       count(DISTINCT location_id) AS station_ids,
       coalesce(list_sort(list_distinct(list(city_name) FILTER (WHERE city_name IS NOT NULL))), []) AS cities
FROM aqi_history GROUP BY location_name
"""

LOCATIONS_IN_BOTH_ARRAYS_SQL = """
WITH p AS (SELECT location_name, loaded_at, count(*) FILTER (WHERE search_type = 'state') AS s,
                  count(*) FILTER (WHERE search_type = 'location') AS l
           FROM aqi_history GROUP BY ALL)
SELECT location_name, CAST(sum(s) AS BIGINT) AS state_rows, CAST(sum(l) AS BIGINT) AS location_rows,
       count(*) FILTER (WHERE s > 0 AND l > 0) AS shared_loads
FROM p GROUP BY location_name HAVING sum(s) > 0 AND sum(l) > 0
"""

HISTORY_LOAD_AUDIT_SQL = """
SELECT loaded_at, count(*) AS rows, count(DISTINCT location_name) AS locations,
       count(*) FILTER (WHERE search_type = 'state') AS state_rows,
       count(*) FILTER (WHERE search_type = 'location') AS location_rows
FROM aqi_history GROUP BY loaded_at
"""

NAMESAKE_GROUPS_SQL = """
SELECT loaded_at, search_type, location_name, count(DISTINCT location_id) AS ids,
       list_sort(list_distinct(list(location_id) FILTER (WHERE location_id IS NOT NULL))) AS id_list
FROM aqi_history GROUP BY ALL HAVING count(DISTINCT location_id) >= 2
"""

DAILY_TOP_LOCATIONS_SQL = f"""
WITH m AS (SELECT {_D} AS date, location_name, avg(aqi) AS aqi_mean
           FROM aqi_history WHERE aqi IS NOT NULL GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY date ORDER BY aqi_mean DESC) AS rank FROM m)
SELECT date, location_name, rank, aqi_mean FROM r WHERE rank <= 5
"""

SEARCH_LOCATIONS_SQL = """
SELECT location_name, count(*) AS rows FROM aqi_history WHERE location_name ILIKE '%nagar%' GROUP BY location_name
"""

LOCATION_HISTORY_SQL = """
SELECT loaded_at, location_name FROM aqi_history WHERE location_name = 'Rivena Transport Depot'
ORDER BY loaded_at DESC, location_name
"""

_ALL = ", ".join(HISTORY_COLUMNS)

DUPLICATE_HISTORY_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM aqi_history GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPE_HISTORY_SQL = f"SELECT DISTINCT {_ALL} FROM aqi_history"

HISTORY_PARTITION_BY_DATE_SQL = f"SELECT {_ALL}, {_D} AS date FROM aqi_history"

HOURLY_LOCATION_AQI_SQL = """
SELECT location_name, timezone('UTC', date_trunc('hour', timezone('UTC', loaded_at))) AS window_start,
       count(*) AS rows, avg(aqi) AS aqi_mean
FROM aqi_history GROUP BY ALL
"""

POLLUTION_BY_WIND_SQL = """
WITH u AS (SELECT location_name, pm25, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor((wd + 22.5) / 45) AS INT) % 8 + 1] AS sector
           FROM aqi_history WHERE pm25 IS NOT NULL AND wd BETWEEN 0 AND 360),
w AS (SELECT location_name, avg(pm25) AS overall FROM u GROUP BY ALL)
SELECT location_name, sector, count(*) AS rows, avg(pm25) AS pm25_mean, avg(pm25) / nullif(any_value(overall), 0) AS ratio
FROM u JOIN w USING (location_name) GROUP BY ALL
"""
