"""Previous and next rows within a key, without gathering a whole key into one task.

A plain ``lag``/``lead`` window puts every row of a key into one task. Here rows are first
cut into buckets of consecutive ``order`` values; lag/lead run within each (key, bucket),
and the first (or last) row of a bucket takes its neighbour from the last (or first) row
of the nearest non-empty bucket before (or after) it, found from a table with one row per
bucket. Every window then holds at most one bucket of rows, or one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 4096


def with_neighbour(
    df: DataFrame,
    key: str,
    order: str,
    cols: Sequence[str],
    direction: str = "previous",
    prefix: str | None = None,
    bucket_size: int = DEFAULT_BUCKET,
    skip_nulls: bool = False,
) -> DataFrame:
    """Adds ``<prefix><col>`` for each of ``cols`` (and ``order``): the values of the row with
    the largest smaller (``previous``) or smallest larger (``next``) ``order`` in the same ``key``.

    With ``skip_nulls`` each column takes its value from the nearest such row that has one. ``order`` is an integral
    column, unique within a key; absent neighbours give NULL.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    carried = [order, *cols]
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_size)))

    def nearest(col: str, within: list[str], by: str) -> Column:
        if skip_nulls:
            towards = F.asc(by) if direction == "previous" else F.desc(by)
            passed = Window.partitionBy(*within).orderBy(towards).rowsBetween(Window.unboundedPreceding, -1)
            return F.last(col, ignorenulls=True).over(passed)
        shift = F.lag if direction == "previous" else F.lead
        return shift(col).over(Window.partitionBy(*within).orderBy(by))

    local = bucketed.select("*", *[nearest(c, [key, "_bucket"], order).alias(f"_in_{c}") for c in carried])

    # One aggregate for each column: for a struct of them Spark would sort all rows.
    pick = F.max_by if direction == "previous" else F.min_by
    at = {c: F.when(F.col(c).isNotNull(), F.col(order)) if skip_nulls else F.col(order) for c in carried}
    edge = bucketed.groupBy(key, "_bucket").agg(*[pick(F.col(c), at[c]).alias(f"_edge_{c}") for c in carried])
    carry = edge.select(key, "_bucket", *[nearest(f"_edge_{c}", [key], "_bucket").alias(f"_carry_{c}") for c in carried])

    joined = local.join(carry, [key, "_bucket"], "left")
    has_local = {c: F.col(f"_in_{c if skip_nulls else order}").isNotNull() for c in carried}
    return joined.select(
        *df.columns,
        *[F.when(has_local[c], F.col(f"_in_{c}")).otherwise(F.col(f"_carry_{c}")).alias(prefix + c) for c in carried],
    )


def with_ordinal(df: DataFrame, key: str, order: str, name: str = "ordinal", bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` within its ``key``.

    Counts per (key, bucket of ``order``) are summed over earlier buckets (a window with one
    row per bucket) and added to the row number within the bucket, so no window holds a
    whole key. ``order`` is an integral column, unique within a key.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_size)))
    counts = bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        key, "_bucket", (F.sum("_n").over(Window.partitionBy(key).orderBy("_bucket")) - F.col("_n")).alias("_before")
    )
    local = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(order))
    return (
        bucketed.withColumn("_local", local)
        .join(before, [key, "_bucket"])
        .withColumn(name, F.col("_before") + F.col("_local"))
        .drop("_bucket", "_local", "_before")
    )


def with_latest(df: DataFrame, key: str, order: str, value: str, name: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``name``: the non-null ``value`` with the greatest ``order`` not above the row's own in its ``key``.

    It comes from the row's own (key, bucket of ``order``) or, if that has none yet, from the nearest earlier
    bucket with one, so no window holds a whole key. ``order`` is an integral column; at each of its values
    at most one row of a key has a ``value``.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_size)))
    inner = Window.partitionBy(key, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.withColumn("_local", F.last(value, ignorenulls=True).over(inner))
    edge = bucketed.groupBy(key, "_bucket").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_edge"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = edge.select(key, "_bucket", F.last("_edge", ignorenulls=True).over(earlier).alias("_carry"))
    return local.join(carry, [key, "_bucket"]).select(*df.columns, F.coalesce("_local", "_carry").alias(name))
