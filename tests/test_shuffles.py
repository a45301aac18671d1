"""How often plans move rows: each of these limits keeps a job's cost in line with its input."""

from __future__ import annotations

import re

from airspark.operators import stats, timeseries
from airspark.plans import history as jobs
from airspark.sources.tables import history


def plan_of(df) -> str:
    """The physical plan before adaptive execution, as text from the last step to the scans."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_locations_are_not_worked_out_again_for_each_use(spark, sf_tiny):
    plan = plan_of(jobs.readings_at_question(spark, sf_tiny))
    assert len(re.findall(r"\w+Join\b", plan)) <= 3, plan


def test_trailing_means_shuffle_the_history_once(spark, sf_tiny):
    plan = plan_of(timeseries.rolling_24h_aqi(history(spark, sf_tiny)))
    assert plan.count("Exchange") == 1 and plan.count("Scan parquet") == 1, plan


def test_copies_meet_before_they_are_counted(spark, sf_tiny):
    for find in (stats.duplicate_history_rows, stats.distinct_history):
        plan = plan_of(find(history(spark, sf_tiny)))
        assert plan.count("Exchange") == 1, plan
        assert "Aggregate" not in plan[plan.index("Exchange"):], plan
