"""The ingest ledger: which landed files are registered, and which are loaded.

A ledger row is ``(entry_key, action_type, time_stamp, file_name, is_read)``; ``entry_key``
is a sequence number stored as text, so order is numeric, not textual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.functions.numbering import number_rows
from airspark.functions.times import file_name_stamp

LEDGER_COLUMNS = ("entry_key", "action_type", "time_stamp", "file_name", "is_read")


def entry_seq(key="entry_key"):
    """The sequence number of an entry key."""
    return F.col(key).try_cast("bigint")


def next_key(ledger: DataFrame):
    """One above the largest numeric entry key (1 for an empty ledger), as a scalar subquery."""
    return F.coalesce(ledger.select(F.max(entry_seq())).scalar(), F.lit(0)) + F.lit(1)


def pending_entries(ledger: DataFrame, sort: bool = True) -> DataFrame:
    """Entries not yet loaded, in the numeric order they must be loaded."""
    pending = ledger.where(~F.col("is_read")).select(
        "entry_key", entry_seq().alias("seq"), "file_name", "time_stamp"
    )
    return pending.orderBy("seq") if sort else pending


def register_files(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """New unread entries for landed files the ledger does not name yet.

    Numbered consecutively from one above the largest key, in order of modification time
    then name; ``time_stamp`` is the time written in the file name.
    """
    unknown = files.select("file_name", "modified_at").join(ledger.select("file_name"), "file_name", "left_anti")
    numbered = number_rows(unknown, [F.col("modified_at"), F.col("file_name")], next_key(ledger), "seq")
    return numbered.select(
        "file_name",
        F.col("seq").cast("string").alias("entry_key"),
        F.lit("w").alias("action_type"),
        file_name_stamp(F.col("file_name")).alias("time_stamp"),
        F.lit(False).alias("is_read"),
    )


def mark_read(ledger: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """The ledger with ``is_read`` set for every entry whose file was processed."""
    done = loaded_files.select("file_name").distinct().withColumn("_done", F.lit(True))
    joined = ledger.join(done, "file_name", "left")
    return joined.select(
        "entry_key",
        "action_type",
        "time_stamp",
        "file_name",
        (F.col("is_read") | F.coalesce(F.col("_done"), F.lit(False))).alias("is_read"),
    )


def ledger_consistency(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Entries without files, files without entries, and entries of files registered twice."""
    names = files.select("file_name").distinct()
    missing = ledger.join(names, "file_name", "left_anti").select(
        F.lit("missing_file").alias("problem"), "file_name", "entry_key"
    )
    unregistered = names.join(ledger.select("file_name"), "file_name", "left_anti").select(
        F.lit("unregistered").alias("problem"), "file_name", F.lit(None).cast("string").alias("entry_key")
    )
    twice_names = ledger.groupBy("file_name").agg(F.count(F.lit(1)).alias("c")).where("c >= 2").select("file_name")
    twice = ledger.join(twice_names, "file_name", "left_semi").select(
        F.lit("registered_twice").alias("problem"), "file_name", "entry_key"
    )
    return missing.unionByName(unregistered).unionByName(twice)


LEDGER_PENDING_SQL = """
SELECT entry_key, CAST(entry_key AS BIGINT) AS seq, file_name, time_stamp FROM ingest_ledger
WHERE NOT is_read ORDER BY seq
"""

REGISTER_LANDED_FILES_SQL = r"""
WITH n AS (SELECT f.file_name, f.modified_at FROM landed_files f
           WHERE f.file_name NOT IN (SELECT file_name FROM ingest_ledger)),
m AS (SELECT coalesce(max(TRY_CAST(entry_key AS BIGINT)), 0) AS mx FROM ingest_ledger)
SELECT file_name, CAST(mx + row_number() OVER (ORDER BY modified_at, file_name) AS VARCHAR) AS entry_key,
       'w' AS action_type,
       CASE WHEN regexp_full_match(file_name, '(\d{4}-\d{2}-\d{2})(\d{2}:\d{2}:\d{2})(\.\d{1,6})?_\.json')
            THEN regexp_extract(file_name, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                 regexp_extract(file_name, '^\d{4}-\d{2}-\d{2}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)_\.json$', 1) END
           AS time_stamp,
       false AS is_read
FROM n, m
"""

MARK_LEDGER_READ_SQL = """
SELECT entry_key, action_type, time_stamp, file_name,
       is_read OR file_name IN (SELECT file_name FROM landed_files) AS is_read
FROM ingest_ledger
"""

LEDGER_CONSISTENCY_SQL = """
SELECT 'missing_file' AS problem, file_name, entry_key FROM ingest_ledger
WHERE file_name NOT IN (SELECT file_name FROM landed_files)
UNION ALL
SELECT 'unregistered', file_name, NULL FROM landed_files WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger)
UNION ALL
SELECT 'registered_twice', file_name, entry_key FROM ingest_ledger
WHERE file_name IN (SELECT file_name FROM ingest_ledger GROUP BY file_name HAVING count(*) >= 2)
"""
