"""Physical plans: no Python evaluation, filters reach the scan, single scans where promised."""

from airspark.operators import current, profile, stats
from airspark.plans import history as h
from airspark.sources.tables import history


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_jobs_stay_in_the_jvm(spark, sf_tiny):
    for job in (h.current_readings, h.daily_record, h.sensor_coverage, h.rolling_24h_aqi, h.location_report):
        text = plan(job(spark, sf_tiny))
        assert "Python" not in text and "ArrowEval" not in text


def test_location_filter_reaches_scan(spark, sf_tiny):
    df = stats.location_history(history(spark, sf_tiny), "Rivena Transport Depot")
    assert "PushedFilters: [IsNotNull(location_name), EqualTo(location_name,Rivena Transport Depot)]" in plan(df)


def test_projection_pruned_at_scan(spark, sf_tiny):
    text = plan(current.current_readings(history(spark, sf_tiny)))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "source_url" not in read_schema and "wg" not in read_schema


def test_null_profile_single_scan(spark, sf_tiny):
    text = plan(profile.null_profile(history(spark, sf_tiny)))
    assert text.count("FileScan") == 1


def test_report_location_filter_reaches_both_scans(spark, sf_tiny):
    cur = current.current_readings(history(spark, sf_tiny))
    text = plan(current.location_report(cur, ["O'Hara", "Rivena Transport Depot"]))
    scans = [line for line in text.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and all("location_name" in s and " IN (" in s for s in scans)
