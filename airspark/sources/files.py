"""Readers for raw files: saved web pages, JSON snapshot files and a JSON ledger object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark.functions.jsontext import is_object
from airspark.schema import JSON_OPTIONS, SNAPSHOT_SCHEMA

# Reader options for local folders whose file names contain ':' (fetch times): the raw local
# file system accepts such names where the checksummed default rejects them.
COLON_SAFE_LOCAL = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

LEDGER_ENTRY = T.StructType(
    [
        T.StructField("action_type", T.StringType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("is_read", T.BooleanType()),
    ]
)


def base_name(path: Column) -> Column:
    """Last segment of a path or URL."""
    return F.substring_index(path, "/", -1)


def read_pages(spark: SparkSession, path: str, modified_after: str | None = None) -> DataFrame:
    """Saved web pages, one file per page, as ``(page_id, url, html, fetched_at)``.

    The page id is a stable 64-bit hash of the file path and the fetch time is the file's
    modification time.
    """
    reader = spark.read
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    raw = reader.text(path, wholetext=True)
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(file_path).alias("page_id"),
        file_path.alias("url"),
        F.col("value").alias("html"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )


def read_snapshot_files(spark: SparkSession, path: str, local_colon_names: bool = False) -> DataFrame:
    """JSON snapshot files (one object per line) as landed files with their parsed snapshot.

    Every document of a file is read, each with its own row and ``document`` id, so
    flattening treats each document as a snapshot; ``file_name`` is the base name.
    """
    reader = spark.read
    if local_colon_names:
        reader = reader.options(**COLON_SAFE_LOCAL)
    raw = reader.text(path)
    parsed = F.from_json(F.col("value"), SNAPSHOT_SCHEMA, JSON_OPTIONS)
    return raw.where(F.length(F.trim("value")) > 0).select(
        base_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.octet_length("value").cast("bigint").alias("size_bytes"),
        F.col("value").alias("body"),
        parsed.alias("snapshot"),
        F.monotonically_increasing_id().alias("document"),
    ).withColumn("valid_json", is_object(F.col("body")))


def read_ledger_json(spark: SparkSession, path: str) -> DataFrame:
    """A ledger kept as one JSON object keyed by sequence number, as ledger rows.

    The object is read whole and exploded from a map, so keys keep their text and any
    number of entries is read without a schema per key.
    """
    raw = spark.read.text(path, wholetext=True)
    entries = raw.select(F.explode(F.from_json("value", T.MapType(T.StringType(), LEDGER_ENTRY))).alias("entry_key", "e"))
    return entries.select("entry_key", "e.action_type", "e.time_stamp", "e.file_name", "e.is_read")
