"""Merging a date's files keeps every row, in as few files as their size needs."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from airspark.plans import compaction


@pytest.fixture
def table(spark):
    """Five files on one date, one of them with a repeated row, and a single one on the next."""
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    for n in range(6):
        day = dt.date(2024, 1, 1 + n // 5)
        rows = [("A", float(n), "file.json", day), ("A", float(n), "file.json", day)]
        spark.createDataFrame(rows, "location_name string, aqi double, source_file string, date date").coalesce(1).write.mode("append").partitionBy("date").parquet(path)
    spark.sql("DROP TABLE IF EXISTS small_loads")
    spark.catalog.createTable("small_loads", path, "parquet")
    spark.catalog.recoverPartitions("small_loads")
    yield "small_loads"
    spark.sql("DROP TABLE small_loads")


def rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()))


def paths(spark, table):
    return sorted(r.path for r in compaction.table_files(spark, table).collect())


def test_merged_dates_hold_the_same_rows(spark, table):
    before = rows(spark, table)
    found = [tuple(r) for r in compaction.compact_table(spark, table).collect()]
    assert found == [(dt.date(2024, 1, 1), 10, 5, 1), (dt.date(2024, 1, 2), 2, 1, 1)]
    assert rows(spark, table) == before
    merged = paths(spark, table)
    again = [tuple(r)[2:] for r in compaction.compact_table(spark, table).collect()]
    assert again == [(1, 1), (1, 1)] and paths(spark, table) == merged


def test_large_dates_keep_several_files(spark, table):
    before, size = rows(spark, table), max(r.bytes for r in compaction.table_files(spark, table).collect())
    found = compaction.compact_table(spark, table, target_mb=2 * size / (1 << 20)).collect()
    assert 1 <= found[0].files_after <= 3 and rows(spark, table) == before


def test_a_run_that_stops_halfway_changes_no_rows(spark, table):
    before, files = rows(spark, table), paths(spark, table)
    compaction._merge(spark, table, [(dt.date(2024, 1, 1), 1)])
    assert rows(spark, table) == before and paths(spark, table) == files


def test_small_files_are_opened_only_to_merge_them(spark, table, monkeypatch):
    opened, files = [], compaction.table_files
    monkeypatch.setattr(compaction, "table_files", lambda session, name: opened.append(len(session.table(name).inputFiles())) or files(session, name))
    found = [tuple(r) for r in compaction.compact_table(spark, table).collect()]
    assert found == [(dt.date(2024, 1, 1), 10, 5, 1), (dt.date(2024, 1, 2), 2, 1, 1)] and opened == [2]


def test_merged_files_are_written_without_sorting_them_first(spark, table, monkeypatch):
    """A sort would hold all rows of a file in one task's memory."""
    key, plans, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    usual = spark.conf.get(key)

    def explained(self, path, *args, **options):
        self._df.createOrReplaceTempView("merged_rows")
        plans.append(spark.sql(f"EXPLAIN INSERT INTO {table} SELECT * FROM merged_rows").first()[0])
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    compaction.compact_table(spark, table)
    assert len(plans) == 1 and "WriteFiles" in plans[0] and not re.search(r"WriteFiles\s+\+- (\*\(\d+\) )?Sort", plans[0])
    assert spark.conf.get(key) == usual


@pytest.mark.parametrize("lost", [0, 1])
def test_dates_change_only_if_no_row_was_lost(spark, table, monkeypatch, lost):
    """Rows that were counted twice in reading are no loss."""
    before, files, merge = rows(spark, table), paths(spark, table), compaction._merge

    def miscounted(*args):
        read, merged = merge(*args)
        return {"rows": 2 * read["rows"], "days": 2 * read["days"]}, merged.withColumn("rows", F.col("rows") - lost)

    monkeypatch.setattr(compaction, "_merge", miscounted)
    if lost:
        with pytest.raises(RuntimeError, match="2024-01-01: 9 rows merged instead of 10"):
            compaction.compact_table(spark, table)
    else:
        compaction.compact_table(spark, table)
    assert rows(spark, table) == before and (paths(spark, table) == files) == bool(lost)


def test_a_date_whose_folder_is_gone_is_passed_over(spark, table):
    root = os.path.dirname(os.path.dirname(paths(spark, table)[0]))
    spark.sql(f"ALTER TABLE {table} PARTITION (date = '2024-01-02') SET LOCATION '{root}/gone'")
    assert [tuple(r) for r in compaction.compact_table(spark, table).collect()] == [(dt.date(2024, 1, 1), 10, 5, 1)]
