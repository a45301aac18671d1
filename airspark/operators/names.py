"""One spelling for each location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.schema import HISTORY_COLUMNS

# White space as Unicode defines it: tab to carriage return, next line, and all separators.
_SPACE = r"[\t-\r\x{85}\p{Z}]+"
STORED_NAME = "stored_name"


def trimmed(name: Column) -> Column:
    """The name without white space at its ends."""
    return F.regexp_replace(F.regexp_replace(name, "^" + _SPACE, ""), _SPACE + r"\z", "")


def spellings(history: DataFrame) -> DataFrame:
    """(stored, spelling) for every location name as stored.

    Names that differ only in case and outer white space are one location; its spelling is the one
    most of its rows have, of equally frequent ones the greatest. Rows are counted per name first,
    so a location with a large share of them is no burden.
    """
    names = history.groupBy(F.col("location_name").alias("stored")).agg(F.count(F.lit(1)).alias("n"))
    names = names.withColumn("name", trimmed(F.col("stored"))).withColumn("key", F.lower("name"))
    counted = names.groupBy("key", "name").agg(F.sum("n").alias("n"))
    chosen = counted.groupBy("key").agg(F.max(F.struct("n", "name")).alias("best"))
    return names.join(chosen, "key").select("stored", F.col("best.name").alias("spelling"))


def unify_location_names(history: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """All rows with their location's one spelling; ``stored_name`` keeps the name as it was.

    Rows that have a ``stored_name`` from an earlier run keep it. ``chosen`` are the history's ``spellings``, if the caller
    has stored them because it reads the result more than once.
    """
    as_it_was = F.coalesce(*[c for c in (STORED_NAME,) if c in history.columns], "location_name")
    chosen = spellings(history) if chosen is None else chosen
    named = history.withColumn(STORED_NAME, as_it_was).join(chosen, F.col("location_name") == F.col("stored"))
    return named.withColumn("location_name", F.col("spelling")).select(*HISTORY_COLUMNS, STORED_NAME)


UNIFY_LOCATION_NAMES_SQL = rf"""
WITH n AS (SELECT *, regexp_replace(regexp_replace(location_name, '^{_SPACE}', ''), '{_SPACE}$', '') AS name FROM aqi_history),
c AS (SELECT lower(name) AS key, name, count(*) AS n FROM n GROUP BY ALL),
s AS (SELECT key, arg_max(name, (n, name)) AS spelling FROM c GROUP BY key)
SELECT {", ".join("spelling AS location_name" if c == "location_name" else c for c in HISTORY_COLUMNS)}, location_name AS stored_name
FROM n JOIN s ON lower(n.name) = s.key
"""
