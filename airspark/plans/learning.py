"""Learning jobs over a data folder's history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airspark.learn import models
from airspark.sources.tables import history


def station_profile_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return models.station_profile_clusters(history(spark, data_dir), k)


def aqi_next_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.aqi_next_load_forecast(history(spark, data_dir))


def band_from_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.band_from_pollutants(history(spark, data_dir))
