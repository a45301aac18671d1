"""The bucketed previous/next helper against a plain window, across bucket edges."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from airspark.functions.neighbours import with_neighbour


def test_matches_plain_lag_and_lead(spark):
    rnd = random.Random(3)
    rows = []
    for key in range(4):
        turns = sorted(rnd.sample(range(0, 200), 60 if key else 1))
        rows += [(key, t, f"v{key}-{t}") for t in turns]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    w = Window.partitionBy("k").orderBy("t")
    expected = df.select("k", "t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()
    prev = with_neighbour(df, "k", "t", ["v"], "previous", bucket_size=7)
    both = with_neighbour(prev, "k", "t", ["v"], "next", bucket_size=5)
    got = both.select("k", "t", F.col("prev_v").alias("p"), F.col("next_v").alias("n")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_ordinal_matches_row_number(spark):
    from airspark.functions.neighbours import with_ordinal

    rnd = random.Random(5)
    rows = [(k, t) for k in range(3) for t in rnd.sample(range(1000), 80)]
    df = spark.createDataFrame(rows, "k long, t long")
    expected = df.select("k", "t", F.row_number().over(Window.partitionBy("k").orderBy("t")).alias("n")).collect()
    got = with_ordinal(df, "k", "t", "n", bucket_size=37).select("k", "t", "n").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_missing_values_are_passed_over_if_asked(spark):
    rnd = random.Random(7)
    rows = [(k, t, rnd.choice([None, None, float(t)]), rnd.choice([None, -t])) for k in range(3) for t in rnd.sample(range(200), 60)]
    rows += [(9, t, None, t) for t in range(20)]
    df = spark.createDataFrame(rows, "k long, t long, a double, b long")
    for direction, prefix in (("previous", "prev_"), ("next", "next_")):
        ahead = (lambda u, t: u < t) if direction == "previous" else (lambda u, t: u > t)
        nearest = max if direction == "previous" else min

        def found(k, t, i):
            others = [r for r in rows if r[0] == k and ahead(r[1], t) and r[i] is not None]
            return nearest(others, key=lambda r: r[1])[i] if others else None

        out = with_neighbour(df, "k", "t", ["a", "b"], direction, bucket_size=7, skip_nulls=True)
        got = {(r.k, r.t): (r[prefix + "a"], r[prefix + "b"]) for r in out.collect()}
        assert got == {(k, t): (found(k, t, 2), found(k, t, 3)) for k, t, _, _ in rows}


def test_numbers_are_looked_up_without_sorting_rows_to_find_bucket_edges(spark):
    df = spark.range(10).selectExpr("id % 2 AS k", "id AS t", "double(id) AS v")
    plan = with_neighbour(df, "k", "t", ["v"], "next")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
