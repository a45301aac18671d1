"""Sketch-based summaries: distinct counts, quantiles and heavy hitters.

All three are mergeable aggregates (HyperLogLog++, the quantile summary behind
``percentile_approx``, and partial counts), combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.functions.times import utc_date


def approx_distinct_locations_per_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct location names per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return history.groupBy(utc_date(F.col("loaded_at")).alias("date")).agg(
        F.approx_count_distinct("location_name", rsd).alias("approx_locations")
    )


def approx_aqi_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the index per location.

    ``percentile_approx`` returns values that occur in the data, with rank error at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("aqi", [0.5, 0.9, 0.99], accuracy)
    return (
        history.where(F.col("aqi").isNotNull())
        .groupBy("location_name")
        .agg(q.alias("q"))
        .select("location_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_heavy_locations(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Locations holding more than ``share`` of all rows, with their row counts.

    Counts per location are partial aggregates (one row per location and task reaches the
    shuffle), so they are exact at the cost of a sketch; the total is a scalar subquery.
    """
    total = history.select(F.count(F.lit(1))).scalar()
    counts = history.groupBy("location_name").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") > F.lit(share) * total)
