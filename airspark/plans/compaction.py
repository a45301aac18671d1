"""Merging the small files that frequent loads leave in a history table laid out by date."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from airspark.session import work_folder


def table_files(spark: SparkSession, table: str) -> DataFrame:
    """(date, path, bytes, rows) for each file of a catalog table partitioned by ``date``; no column is read."""
    files = spark.table(table).select("date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    return files.groupBy("date", "path", "bytes").agg(F.count(F.lit(1)).alias("rows"))


def listed_files(spark: SparkSession, table: str) -> DataFrame:
    """(date, files, bytes) for each date of a catalog table partitioned by ``date``; files are listed, not opened."""
    dates, names = [], {}
    for (part,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        date = part.removeprefix("date=")
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION (date = '{date}')").collect()
        folder = next(r["data_type"] for r in details if r["col_name"] == "Location")  # the table's own comes later
        dates.append((date, folder))
        names.setdefault(posixpath.dirname(folder), []).append(posixpath.basename(folder))
    if not dates:
        return spark.createDataFrame([], "date date, files bigint, bytes bigint")
    # As patterns, since a date's folder may be gone.
    files = spark.read.format("binaryFile").load([f"{parent}/{{{','.join(found)}}}" for parent, found in names.items()])
    files = files.select(F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"), "length")
    places = spark.createDataFrame(dates, "date string, folder string").select(F.col("date").cast("date"), "folder")
    return files.join(F.broadcast(places), "folder").groupBy("date").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def compact_table(spark: SparkSession, table: str, target_mb: float = 128) -> DataFrame:
    """Merges the files of each date into as few as its size needs; returns (date, rows, files_before, files_after).

    Merged files go to a new folder, and each date is then pointed there in one step. Until then it keeps its old files, so
    readers, and a run that stops halfway, find every row once. Old files are left in place. Dates that need no
    merging are not touched, so a second run writes nothing. A small file costs more to open than to read, so each is
    opened once.
    """
    current, target = listed_files(spark, table).collect(), int(target_mb * (1 << 20))  # one row a date
    count = {r["date"]: r["files"] for r in current}
    while crowded := [(r["date"], -(-r["bytes"] // target)) for r in current if r["files"] > max(1, -(-r["bytes"] // target))]:
        read, merged = _merge(spark, table, crowded)
        found = _by_date(merged).collect()
        _check_rows(spark, table, read, {r["date"]: r["rows"] for r in found}, [d for d, _ in crowded])
        for r in found:
            # All files of a date lie in one folder.
            spark.sql(f"ALTER TABLE {table} PARTITION (date = '{r['date']}') SET LOCATION '{posixpath.dirname(r['path'])}'")
        spark.catalog.refreshTable(table)
        current = found  # merged data may take less room, and then fit into fewer files
    after = _by_date(table_files(spark, table)).orderBy("date").collect()
    return spark.createDataFrame([(r["date"], r["rows"], count[r["date"]], r["files"]) for r in after], "date date, rows bigint, files_before bigint, files_after bigint")


def _check_rows(spark: SparkSession, table: str, read: dict, merged: dict, dates: list) -> None:
    """Raises if merging changed the number of rows of a date.

    Tasks that ran twice count their rows twice in ``read``, so if it differs, the old files are counted.
    """
    epoch = dt.date(1970, 1, 1)
    if (read["rows"], read["days"] or 0) == (sum(merged.values()), sum((d - epoch).days * n for d, n in merged.items())):
        return
    rows = {r["date"]: r["count"] for r in spark.table(table).where(F.col("date").isin(dates)).groupBy("date").count().collect()}
    for date in sorted(rows.keys() | merged.keys()):
        if rows.get(date) != merged.get(date):
            raise RuntimeError(f"{date}: {merged.get(date, 0)} rows merged instead of {rows.get(date, 0)}")


def _by_date(files: DataFrame) -> DataFrame:
    return files.groupBy("date").agg(F.sum("rows").alias("rows"), F.count("path").alias("files"), F.sum("bytes").alias("bytes"), F.min("path").alias("path"))


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, a task that writes to one partition does not sort its rows first.

    Spark sorts what is left once so many files are open, so one file without sorting needs a limit of two.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _merge(spark: SparkSession, table: str, crowded: list[tuple]) -> tuple[dict, DataFrame]:
    """Writes the dates of ``crowded`` (date, files) anew, one task for each file.

    A task has rows of one date only, so it need not hold a whole file's rows to sort them by date. Returns the number of
    rows read and the sum of their dates in days, and the new files.
    """
    path = posixpath.join(work_folder(spark, "merged"), "history")
    wanted = spark.createDataFrame(crowded, "date date, _files bigint")
    first = F.sum("_files").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_files")
    read = Observation()
    rows = spark.table(table).where(F.col("date").isin([d for d, _ in crowded]))
    rows = rows.observe(read, F.count(F.lit(1)).alias("rows"), F.sum(F.unix_date("date")).alias("days"))
    dealt = rows.join(F.broadcast(wanted.withColumn("_first", first)), "date")
    place = F.col("_first") + F.pmod(F.xxhash64(*(c for c in rows.columns if c != "date")), F.col("_files"))
    dealt = dealt.withColumn("_place", place.cast("int")).repartitionById(sum(n for _, n in crowded), F.col("_place"))
    with _unsorted_writes(spark):
        dealt.select(*rows.columns).write.partitionBy("date").parquet(path)
    written = spark.read.schema(rows.schema).parquet(path).select("date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    return read.get, written.groupBy("date", "path", "bytes").agg(F.count(F.lit(1)).alias("rows"))
