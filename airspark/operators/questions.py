"""What the air was like where and when users asked about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.functions.bands import aqi_level
from airspark.functions.neighbours import with_latest
from airspark.operators.chat import distinct_turns
from airspark.operators.current import LEVEL_SQL, MEASURES
from airspark.operators.names import UNIFY_LOCATION_NAMES_SQL
from airspark.operators.timeseries import LOAD_BUCKET_MICROS
from airspark.session import stored

# Characters from a name's start by which texts that may contain it are found.
GRAM = 8


def _grams(text: Column, length: int) -> Column:
    """The distinct runs of ``length`` characters of a text."""
    starts = F.sequence(F.lit(1), F.length(text) - (length - 1))
    runs = F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))
    return F.when(F.length(text) >= length, runs)


def named_locations(texts: DataFrame, text: str, names: DataFrame) -> DataFrame:
    """``texts`` joined with each of ``names.Location`` that occurs in column ``text``, ignoring case.

    Texts and names meet on the first ``GRAM`` characters of the name, or all it has, so this
    is a join on equal keys; those that meet are compared in full. Empty names occur nowhere.
    """
    lowered = names.select("Location", F.lower("Location").alias("_name")).where("_name <> ''")
    lowered = lowered.withColumn("_gram", F.substring("_name", 1, GRAM))
    lengths = sorted(r[0] for r in lowered.select(F.length("_gram")).distinct().collect())  # GRAM numbers at most
    content = F.lower(F.col(text))
    grams = F.flatten(F.array_compact(F.array(*(_grams(content, n) for n in lengths)))) if lengths else F.array().cast("array<string>")
    met = texts.withColumn("_gram", F.explode(grams)).join(lowered, "_gram").where(F.contains(content, F.col("_name")))
    return met.select(*texts.columns, "Location")


def readings_at_question(turns: DataFrame, history: DataFrame) -> DataFrame:
    """For each user question and location that it names, the newest conditions when it was asked.

    A load's conditions are what the location's report would have shown then: of its rows the first in
    descending order of the five measures, NULLs as 0. Loads after the question play no part. Questions from before the
    location's first load keep a row without conditions. Locations and questions are stored once: the steps after them
    read both several times, and each time would send the same small tables through the driver again.
    """
    asked = distinct_turns(turns).where(F.col("role") == "user").select("conv_id", "turn", "content", "sent_at")
    places = stored(history.select(F.col("location_name").alias("Location")).distinct(), "places")
    asked = stored(named_locations(asked, "content", places).drop("content"), "asked")
    filled = [F.coalesce(c, F.lit(0.0)).alias(m) for c, m in zip(("aqi", "pm25", "pm10", "h", "t"), MEASURES, strict=True)]
    loads = history.groupBy(F.col("location_name").alias("Location"), "loaded_at").agg(F.max(F.struct(*filled)).alias("best"))
    loads = loads.select(
        "Location", F.unix_micros("loaded_at").alias("_t"), F.struct(F.col("loaded_at").alias("reading_ts"), "best.*").alias("_reading")
    )
    events = asked.withColumn("_t", F.unix_micros("sent_at")).unionByName(loads, allowMissingColumns=True)
    seen = with_latest(events, "Location", "_t", "_reading", "_seen", LOAD_BUCKET_MICROS).where("conv_id IS NOT NULL")
    return seen.select("conv_id", "turn", "Location", "_seen.*").withColumn("AQI_Level", aqi_level(F.col("AQI_US")))


READINGS_AT_QUESTION_SQL = f"""
WITH h AS ({UNIFY_LOCATION_NAMES_SQL}),
d AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns ORDER BY conv_id, turn, sent_at, role, content),
q AS (SELECT conv_id, turn, sent_at, Location FROM d JOIN (SELECT DISTINCT location_name AS Location FROM h WHERE location_name <> '') n
      ON contains(lower(content), lower(Location)) WHERE role = 'user'),
r AS (SELECT q.conv_id, q.turn, q.Location, loaded_at AS reading_ts, coalesce(aqi, 0) AS AQI_US, coalesce(pm25, 0) AS PM2_5,
             coalesce(pm10, 0) AS PM10, coalesce(h.h, 0) AS Humidity, coalesce(t, 0) AS Temperature
      FROM q JOIN h ON h.location_name = q.Location AND h.loaded_at <= q.sent_at),
b AS (SELECT *, row_number() OVER (PARTITION BY conv_id, turn, Location ORDER BY reading_ts DESC, AQI_US DESC, PM2_5 DESC, PM10 DESC,
                                   Humidity DESC, Temperature DESC) AS n FROM r)
SELECT q.conv_id, q.turn, q.Location, reading_ts, AQI_US, PM2_5, PM10, Humidity, Temperature, {LEVEL_SQL.format(v="AQI_US")} AS AQI_Level
FROM q LEFT JOIN b ON b.conv_id = q.conv_id AND b.turn = q.turn AND b.Location = q.Location AND b.n = 1
"""
