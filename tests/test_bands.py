"""Band labels and colours, including the gaps, the TAB and the as-coded colour rule."""

import pytest
from pyspark.sql import functions as F

from airspark.functions.bands import aqi_class, aqi_colour, aqi_level

TAB = chr(9)
# (aqi, level after zero-fill, colour as coded, colour first_match)
TABLE = [
    (None, "Good", "orange", "green"),
    (-1.0, None, "orange", "green"),
    (0.0, "Good", "orange", "green"),
    (50.0, "Good", "orange", "yellow"),
    (50.5, None, "orange", "yellow"),
    (51.0, "Moderate", "orange", "yellow"),
    (100.0, "Moderate", "orange", "orange"),
    (100.5, None, "orange", "orange"),
    (101.0, "Unhealthy", "orange", "orange"),
    (150.0, "Unhealthy", "red", "red"),
    (150.5, None, "red", "red"),
    (151.0, "Unhealthy for Strong People" + TAB, "red", "red"),
    (200.0, "Unhealthy for Strong People" + TAB, "red", "red"),
    (200.5, "Hazardous", "red", "red"),
]


def test_band_table(spark):
    df = spark.createDataFrame([(r[0],) for r in TABLE], "aqi double")
    z = F.coalesce(F.col("aqi"), F.lit(0.0))
    got = df.select(aqi_level(z).alias("l"), aqi_colour(z).alias("c"), aqi_colour(z, True).alias("f")).collect()
    assert [(r.l, r.c, r.f) for r in got] == [(r[1], r[2], r[3]) for r in TABLE]


@pytest.mark.parametrize(
    "aqi,label",
    [(0.0, "Good"), (50.5, "Good"), (51.0, "Moderate"), (100.9, "Moderate"), (101.0, "Unhealthy"),
     (150.5, "Unhealthy"), (151.0, "Unhealthy for Strong People"), (200.0, "Unhealthy for Strong People"),
     (200.5, "Hazardous"), (480.0, "Hazardous")],
)
def test_class_bands_take_lower_band_in_gaps(spark, aqi, label):
    assert spark.range(1).select(aqi_class(F.lit(aqi)).alias("b")).first().b == label
