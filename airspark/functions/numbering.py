"""Consecutive numbering of a sorted DataFrame without moving it to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspark.session import work_folder


def number_rows(df: DataFrame, order: list[Column], start: Column | int, name: str = "n") -> DataFrame:
    """Adds ``name`` = start, start+1, ... in ``order``, computed in parallel.

    The rows are range-partitioned by ``order`` and written once with their partition's
    number: computed a second time, they could be split differently. Each partition's row
    count is a tiny aggregate (one row per partition, a proven bound), whose running total
    gives every partition its offset. Rows are then numbered within their own partition.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    path = work_folder(df.sparkSession, "numbering")
    df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part", (F.sum("_cnt").over(Window.orderBy("_part")) - F.col("_cnt")).alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(name, start_col + F.col("_offset") + local - 1)
    return numbered.drop("_part", "_offset")
