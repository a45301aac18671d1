"""Per-location time series over distinct load times: changes, trailing means and outages.

Each operator first reduces the history to one row per (location, load time) with a
partial aggregate. Ordered work then runs per (location, time bucket): the previous load
comes from the bucketed neighbour lookup, and trailing windows see their own bucket plus
a copy of the bucket before it, so no task has to hold a location's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspark.functions.neighbours import with_latest, with_neighbour
from airspark.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, hours_between

# Load times are bucketed by week for previous-load lookups.
LOAD_BUCKET_MICROS = 7 * MICROS_PER_DAY
# Trailing windows are computed for so many window lengths at a time.
WINDOWS_A_BUCKET = 7


def load_maxima(history: DataFrame) -> DataFrame:
    """Greatest non-NULL index per (location, load time); NULL when the load has none."""
    return history.groupBy("location_name", "loaded_at").agg(F.max("aqi").alias("aqi_max"))


def _with_previous_load(loads: DataFrame, cols) -> DataFrame:
    timed = loads.withColumn("_t", F.unix_micros(F.col("loaded_at")))
    return with_neighbour(timed, "location_name", "_t", ["loaded_at", *cols], "previous", bucket_size=LOAD_BUCKET_MICROS)


def aqi_change_vs_previous(history: DataFrame) -> DataFrame:
    """Each load's greatest index, the previous load's time and index, and the change."""
    prev = _with_previous_load(load_maxima(history), ["aqi_max"])
    return prev.select(
        "location_name",
        "loaded_at",
        "aqi_max",
        F.col("prev_loaded_at").alias("prev_ts"),
        F.col("prev_aqi_max").alias("prev_aqi_max"),
        (F.col("aqi_max") - F.col("prev_aqi_max")).alias("delta"),
    )


def rolling_24h_aqi(history: DataFrame, hours: float = 24) -> DataFrame:
    """Rows and mean index over the trailing window ``(ts - hours, ts]`` at each load time.

    Per-load sums and counts are added over a range frame on the load time in
    microseconds, so the mean is exact over all rows in the window, repeats included.
    Loads are bucketed by ``WINDOWS_A_BUCKET`` window lengths. A row also goes to the next bucket if
    windows there reach back to it, so the rows are read once and few of them are copied. Both the sums per
    load and the frames work on whole buckets, so the rows are shuffled once.
    """
    span = int(hours * MICROS_PER_HOUR)

    def bucket(t):
        return F.floor(t / F.lit(span * WINDOWS_A_BUCKET))

    timed = history.select("location_name", "loaded_at", "aqi", F.unix_micros("loaded_at").alias("_t"))
    reached = F.array_distinct(F.array(bucket(F.col("_t")), bucket(F.col("_t") + (span - 1))))
    rows = timed.withColumn("_bucket", F.explode(reached)).repartition("location_name", "_bucket")
    loads = rows.groupBy("location_name", "_bucket", "loaded_at", "_t").agg(
        F.count(F.lit(1)).alias("n"), F.sum("aqi").alias("s"), F.count("aqi").alias("c")
    )
    frame = Window.partitionBy("location_name", "_bucket").orderBy("_t").rangeBetween(-span + 1, 0)
    return loads.select(
        "location_name",
        "loaded_at",
        F.col("_bucket").eqNullSafe(bucket(F.col("_t"))).alias("_own"),
        F.sum("n").over(frame).alias("rows_in_window"),
        (F.sum("s").over(frame) / F.sum("c").over(frame)).alias("aqi_mean_24h"),
    ).where("_own").drop("_own")


def outage_periods(history: DataFrame, hours: float = 6) -> DataFrame:
    """Gaps longer than ``hours`` between consecutive distinct load times of a location."""
    loads = history.select("location_name", "loaded_at").distinct()
    prev = _with_previous_load(loads, [])
    gaps = prev.select(
        "location_name", F.col("prev_loaded_at").alias("gap_start"), F.col("loaded_at").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    gaps = gaps.withColumn("gap_hours", hours_between(F.col("gap_end"), F.col("gap_start")))
    return gaps.where(F.col("gap_hours") > F.lit(float(hours)))


def pollution_episodes(history: DataFrame, limit: float = 200) -> DataFrame:
    """Unbroken runs of loads whose greatest index is above ``limit``, per location.

    Loads without an index neither extend nor end a run. All loads of one run have the same
    latest clean load before them, which therefore names it; a run goes on if that is the
    location's last clean load.
    """
    loads = load_maxima(history).where(F.col("aqi_max").isNotNull()).withColumns(
        {"_t": F.unix_micros(F.col("loaded_at")), "_clean": F.when(F.col("aqi_max") <= F.lit(float(limit)), F.col("loaded_at"))}
    )
    named = with_latest(loads, "location_name", "_t", "_clean", "_after", LOAD_BUCKET_MICROS)
    runs = named.where(F.col("_clean").isNull()).groupBy("location_name", "_after").agg(
        F.min("loaded_at").alias("start_ts"),
        F.max("loaded_at").alias("end_ts"),
        F.count(F.lit(1)).alias("loads"),
        F.max(F.struct("aqi_max", (-F.col("_t")).alias("_t"), "loaded_at")).alias("_peak"),
    )
    last_clean = loads.groupBy("location_name").agg(F.max("_clean").alias("_last_clean"))
    return runs.join(last_clean, "location_name").select(
        "location_name",
        "start_ts",
        "end_ts",
        "loads",
        F.col("_peak.aqi_max").alias("peak_aqi"),
        F.col("_peak.loaded_at").alias("peak_ts"),
        F.col("_after").eqNullSafe(F.col("_last_clean")).alias("ongoing"),
    )


SERIES_MEASURES = ("aqi", "pm25", "pm10", "h", "t")


def hourly_series(history: DataFrame, max_gap: float = 6) -> DataFrame:
    """Every location's measures at full UTC hours, on the straight line between the loads around each hour.

    A load counts for a measure if it has a value, the mean of all its rows'. An hour takes the value of a load
    at exactly that time, else the line between the last load before and the first after, if these are at most ``max_gap``
    hours apart, else NULL. Hours without any measure are left out. Each load fills the hours up to the next one, at
    most ``max_gap`` of them, so work grows with the loads and not with the time they span. A load stays one row with all
    its measures; each measure looks for its own next value, as a load may lack some.
    """
    loads = history.groupBy("location_name", "loaded_at").agg(*(F.avg(m).alias(m) for m in SERIES_MEASURES))
    # As a struct, since a join matches NULL names only inside one.
    points = loads.select(F.struct("location_name").alias("series"), F.unix_micros("loaded_at").alias("t0"), *SERIES_MEASURES)
    points = points.withColumns({f"{m}_t": F.when(F.col(m).isNotNull(), F.col("t0")) for m in SERIES_MEASURES})
    # By the lookup's buckets, so its window and its search for bucket edges share one shuffle and the means are taken once.
    points = points.repartition("series", F.floor(F.col("t0") / F.lit(LOAD_BUCKET_MICROS)))
    looked_up = [*SERIES_MEASURES, *(f"{m}_t" for m in SERIES_MEASURES)]
    points = with_neighbour(points, "series", "t0", looked_up, "next", bucket_size=LOAD_BUCKET_MICROS, skip_nulls=True)
    hour, t0 = F.lit(MICROS_PER_HOUR), F.col("t0")

    def last_hour(m: str) -> Column:
        """The last hour that the load fills for a measure; NULL if it has no value."""
        t1 = F.col(f"next_{m}_t")
        linked = F.coalesce(t1 - t0 <= F.lit(int(max_gap * MICROS_PER_HOUR)), F.lit(False))
        return F.when(F.col(m).isNotNull(), F.when(linked, F.ceil(t1 / hour) - 1).otherwise(F.floor(t0 / hour)))

    points = points.withColumns({f"{m}_last": last_hour(m) for m in SERIES_MEASURES})
    first, last = F.ceil(t0 / hour), F.greatest(*(f"{m}_last" for m in SERIES_MEASURES))
    hours = points.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("n"))
    since = F.col("n") * hour - t0

    def value(m: str) -> Column:
        on_line = F.col(m) + (F.col(f"next_{m}") - F.col(m)) * since / (F.col(f"next_{m}_t") - t0)
        return F.when(F.col("n") <= F.col(f"{m}_last"), F.when(since == 0, F.col(m)).otherwise(on_line))

    hours = hours.select("series.*", F.timestamp_micros(F.col("n") * hour).alias("hour"), *(value(m).alias(m) for m in SERIES_MEASURES))
    return hours.groupBy("location_name", "hour").agg(*(F.max(m).alias(m) for m in SERIES_MEASURES))


AQI_CHANGE_VS_PREVIOUS_SQL = """
WITH l AS (SELECT location_name, loaded_at, max(aqi) AS aqi_max FROM aqi_history GROUP BY ALL),
p AS (SELECT *, lag(loaded_at) OVER w AS prev_ts, lag(aqi_max) OVER w AS prev_aqi_max FROM l
      WINDOW w AS (PARTITION BY location_name ORDER BY loaded_at))
SELECT location_name, loaded_at, aqi_max, prev_ts, prev_aqi_max, aqi_max - prev_aqi_max AS delta FROM p
"""

ROLLING_24H_AQI_SQL = """
WITH t AS (SELECT DISTINCT location_name, loaded_at FROM aqi_history)
SELECT t.location_name, t.loaded_at, count(*) AS rows_in_window, avg(h.aqi) AS aqi_mean_24h
FROM t JOIN aqi_history h ON h.location_name = t.location_name
 AND h.loaded_at > t.loaded_at - INTERVAL 24 HOUR AND h.loaded_at <= t.loaded_at
GROUP BY ALL
"""

OUTAGE_PERIODS_SQL = """
WITH t AS (SELECT DISTINCT location_name, loaded_at FROM aqi_history),
g AS (SELECT location_name, lag(loaded_at) OVER (PARTITION BY location_name ORDER BY loaded_at) AS gap_start,
             loaded_at AS gap_end FROM t)
SELECT location_name, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 6
"""

POLLUTION_EPISODES_SQL = """
WITH l AS (SELECT location_name, loaded_at, max(aqi) AS a FROM aqi_history GROUP BY ALL HAVING max(aqi) IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS i, max(loaded_at) OVER (PARTITION BY location_name) AS newest,
             count(*) FILTER (a <= 200) OVER w AS run
      FROM l WINDOW w AS (PARTITION BY location_name ORDER BY loaded_at))
SELECT location_name, min(loaded_at) AS start_ts, max(loaded_at) AS end_ts, count(*) AS loads, max(a) AS peak_aqi,
       arg_max(loaded_at, (a, -i)) AS peak_ts, max(loaded_at) = max(newest) AS ongoing
FROM n WHERE a > 200 GROUP BY location_name, run
"""

HOURLY_SERIES_SQL = """
WITH p AS (UNPIVOT (SELECT location_name, epoch_us(loaded_at) AS t0, avg(aqi) AS aqi, avg(pm25) AS pm25, avg(pm10) AS pm10, avg(h) AS h, avg(t) AS t
                    FROM aqi_history GROUP BY ALL) ON aqi, pm25, pm10, h, t INTO NAME measure VALUE v),
n AS (SELECT *, lead(t0) OVER w AS t1, lead(v) OVER w AS v1 FROM p WINDOW w AS (PARTITION BY location_name, measure ORDER BY t0)),
e AS (SELECT *, unnest(range((t0 + 3599999999) // 3600000000,
                             CASE WHEN t1 - t0 <= 21600000000 THEN (t1 + 3599999999) // 3600000000 ELSE t0 // 3600000000 + 1 END)) AS n FROM n),
x AS (SELECT location_name, measure, n, CASE WHEN n * 3600000000 = t0 THEN v ELSE v + (v1 - v) * (n * 3600000000 - t0) / (t1 - t0) END AS v FROM e)
SELECT location_name, to_timestamp(n * 3600) AS hour, max(v) FILTER (measure = 'aqi') AS aqi, max(v) FILTER (measure = 'pm25') AS pm25,
       max(v) FILTER (measure = 'pm10') AS pm10, max(v) FILTER (measure = 'h') AS h, max(v) FILTER (measure = 't') AS t
FROM x GROUP BY location_name, n
"""
