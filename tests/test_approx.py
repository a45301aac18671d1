"""Approximate summaries against exact brute-force counts and ranks."""

import math

from pyspark.sql import functions as F

from airspark.operators import approx
from airspark.sources.tables import history
from tests.compare import duck


def test_distinct_locations_within_five_percent(spark, sf_small):
    got = {r.date: r.approx_locations for r in approx.approx_distinct_locations_per_day(history(spark, sf_small)).collect()}
    exact = dict(duck(sf_small).execute(
        "SELECT CAST(timezone('UTC', loaded_at) AS DATE), count(DISTINCT location_name) FROM aqi_history GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_have_bounded_rank_error(spark, odd_dir):
    got = {r.location_name: r for r in approx.approx_aqi_quantiles(history(spark, odd_dir)).collect()}
    values = {}
    for name, aqi in duck(odd_dir).execute(
        "SELECT location_name, aqi FROM aqi_history WHERE aqi IS NOT NULL AND NOT isnan(aqi)"
    ).fetchall():
        values.setdefault(name, []).append(aqi)
    assert got.keys() == values.keys()
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[name], field)
            assert v in vals
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_locations_exact_threshold(spark, odd_dir):
    h = history(spark, odd_dir)
    n = h.count()
    got = {r.location_name: r.approx_rows for r in approx.approx_heavy_locations(h, 0.01).collect()}
    counts = {r.location_name: r["count"] for r in h.groupBy("location_name").count().collect()}
    must = {k for k, c in counts.items() if c > 0.011 * n}
    never = {k for k, c in counts.items() if c < 0.009 * n}
    assert must <= got.keys() and not (never & got.keys())
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)
    assert not math.isnan(n)
    assert h.where(F.col("location_name").isNull()).count() == 0
