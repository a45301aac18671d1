"""Jobs over the history table: current conditions, record, reports, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airspark.operators import approx, current, names, profile, questions, record, stats, timeseries
from airspark.session import stored
from airspark.sources.tables import chat_turns, history

# Example parameters the report jobs use when run without arguments.
EXAMPLE_LOCATION = "Rivena Transport Depot"
EXAMPLE_KEYWORD = "nagar"


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.current_readings(history(spark, data_dir))


def current_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.current_band_counts(current.current_readings(history(spark, data_dir)))


def location_report(spark: SparkSession, data_dir: str, locations=None) -> DataFrame:
    return current.location_report(current.current_readings(history(spark, data_dir)), locations)


def top_polluted_now(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return current.top_polluted(current.current_readings(history(spark, data_dir)), n)


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.last_seen(history(spark, data_dir))


def stale_locations(spark: SparkSession, data_dir: str, hours: float = 24) -> DataFrame:
    return current.stale_locations(history(spark, data_dir), hours)


def daily_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return record.daily_record(history(spark, data_dir))


def sensor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sensor_averages(history(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(history(spark, data_dir))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sensor_coverage(history(spark, data_dir))


def describe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_columns(history(spark, data_dir))


def history_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.row_count(history(spark, data_dir))


def daily_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_location_stats(history(spark, data_dir))


def hourly_city_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.hourly_city_aqi(history(spark, data_dir))


def band_hours_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.band_hours_per_day(history(spark, data_dir))


def worst_location_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.worst_location_per_city_day(history(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_extremes(history(spark, data_dir))


def monthly_location_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_location_means(history(spark, data_dir))


def pm_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pm_ratio(history(spark, data_dir))


def index_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.index_gap(history(spark, data_dir))


def location_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.location_directory(history(spark, data_dir))


def locations_in_both_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.locations_in_both_arrays(history(spark, data_dir))


def history_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.history_load_audit(history(spark, data_dir))


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.namesake_groups(history(spark, data_dir))


def daily_top_locations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return stats.daily_top_locations(history(spark, data_dir), n)


def search_locations(spark: SparkSession, data_dir: str, keyword: str = EXAMPLE_KEYWORD) -> DataFrame:
    return stats.search_locations(history(spark, data_dir), keyword)


def location_history(spark: SparkSession, data_dir: str, location: str = EXAMPLE_LOCATION) -> DataFrame:
    return stats.location_history(history(spark, data_dir), location)


def duplicate_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.duplicate_history_rows(history(spark, data_dir))


def aqi_change_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.aqi_change_vs_previous(history(spark, data_dir))


def rolling_24h_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_24h_aqi(history(spark, data_dir))


def outage_periods(spark: SparkSession, data_dir: str, hours: float = 6) -> DataFrame:
    return timeseries.outage_periods(history(spark, data_dir), hours)


def approx_distinct_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_locations_per_day(history(spark, data_dir))


def approx_aqi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_aqi_quantiles(history(spark, data_dir))


def approx_heavy_locations(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return approx.approx_heavy_locations(history(spark, data_dir), share)


def pollution_episodes(spark: SparkSession, data_dir: str, limit: float = 200) -> DataFrame:
    return timeseries.pollution_episodes(history(spark, data_dir), limit)


def suspect_readings(spark: SparkSession, data_dir: str, times: float = 10) -> DataFrame:
    return profile.suspect_readings(history(spark, data_dir), times)


def readings_at_question(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = history(spark, data_dir)
    chosen = stored(names.spellings(rows), "spellings")  # else every use of the history would work them out anew
    return questions.readings_at_question(chat_turns(spark, data_dir), names.unify_location_names(rows, chosen))


def hourly_series(spark: SparkSession, data_dir: str, max_gap: float = 6) -> DataFrame:
    return timeseries.hourly_series(history(spark, data_dir), max_gap)


def pollution_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pollution_by_wind(history(spark, data_dir))
