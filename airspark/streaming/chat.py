"""SQL extraction from chat turns as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark.functions.sqltext import greedy_sql
from airspark.sources.versioned import read_all, write_batch_partition

CHAT_SCHEMA = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)


def streaming_chat_sql(spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str) -> None:
    """Extracts the greedy-rule SQL of assistant replies as turns arrive.

    Each micro-batch replaces its own ``batch_id`` partition of the output, so a batch
    replayed after a restart rewrites the same rows. No state is kept between batches and
    there is no watermark: replies out of time order are processed like any other.
    """
    replies = source.where(F.col("role") == "assistant").select(
        "conv_id", "turn", "sent_at", "content", greedy_sql(F.col("content")).alias("sql")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out_path, batch_id)

    query = (
        replies.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_chat_sql(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per reply key: that with the earliest ``sent_at``, then the least text.

    A resent reply therefore adds nothing, and neither order nor batches of arrival matter.
    """
    df = read_all(spark, out_path)
    if df is None:
        return spark.createDataFrame([], "conv_id bigint, turn bigint, sql string")
    first = df.groupBy("conv_id", "turn").agg(F.min(F.struct("sent_at", "content", "sql")).alias("first"))
    return first.select("conv_id", "turn", "first.sql")
