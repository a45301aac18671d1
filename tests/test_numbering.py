"""Consecutive numbering across many range partitions equals a single ordered numbering."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from airspark.functions.numbering import number_rows


def test_numbers_are_consecutive_in_order(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("t"))
    got = number_rows(df, [F.col("k"), F.col("t")], 101, "n").select("k", "t", "n").collect()
    expected = df.select("k", "t", (F.row_number().over(Window.orderBy("k", "t")) + 100).alias("n")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    assert sorted(r.n for r in got) == list(range(101, 5101))
