"""Landing and loading: pages to landed files and ledger entries, pending files to history.

A store is a folder holding ``landing/`` (landed files), ``ledger/`` (versioned ledger),
``history/`` (the history table, partitioned by load date and ingest run), and ``quarantine/`` and
``reports/`` for what a run sets aside. Loading is exactly-once per file name: a run first
skips files whose rows are already in the history, writes the rest, and only then saves
the ledger with those files marked read.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.operators import ledger as ledger_ops
from airspark.operators import pages as page_ops
from airspark.operators import snapshots
from airspark.functions.times import utc_date
from airspark.schema import HISTORY_COLUMNS
from airspark.session import work_folder
from airspark.sources.landing import list_files, read_landing, write_landing
from airspark.sources.ledger_store import LedgerStore
from airspark.sources.tables import ingest_ledger, landed_files, web_pages
from airspark.sources.versioned import read_all

INGEST_PENDING_FILES_SQL = f"""
WITH flat AS ({snapshots.FLATTEN_SNAPSHOTS_SQL})
SELECT * FROM flat WHERE source_file IN (SELECT file_name FROM ingest_ledger WHERE NOT is_read)
"""


class Store:
    """Paths of one ingest store."""

    def __init__(self, root: str):
        self.root = root
        self.landing = posixpath.join(root, "landing")
        self.ledger = posixpath.join(root, "ledger")
        self.history = posixpath.join(root, "history")
        self.quarantine = posixpath.join(root, "quarantine")
        self.reports = posixpath.join(root, "reports")


def ingest_pending_files(
    spark: SparkSession, store: Store, files: DataFrame, ledger_seed: DataFrame | None = None, keep: tuple = ()
) -> DataFrame:
    """Loads the files the ledger lists as unread into the store's history; returns the appended rows.

    ``files`` is the landing set (``file_name``, ``body`` and any ``keep`` columns). A file
    listed several times loads once. Entries naming absent files are written to
    ``reports/missing_files``; bodies that are not valid JSON go to ``quarantine/files``
    and count as processed.

    The history is partitioned by ``load_date`` (UTC date of ``loaded_at``) and
    ``ingest_run``. Files already in the history (from a run that stopped before saving
    the ledger) are looked up only in the partitions of the pending files' load dates: the
    distinct dates (bounded by the days the backlog spans) and the partition of files without
    a date become a partition filter, so a run reads a few days of one column rather than the whole table.
    """
    ledgers = LedgerStore(spark, store.ledger)
    if ledger_seed is not None:
        ledgers.ensure(ledger_seed)
    ledger = ledgers.latest()
    run = uuid.uuid4().hex
    pending = ledger_ops.pending_entries(ledger, sort=False)
    pending_names = pending.select("file_name").distinct()

    missing = pending.join(files.select("file_name"), "file_name", "left_anti")
    missing.withColumn("ingest_run", F.lit(run)).write.mode("append").parquet(posixpath.join(store.reports, "missing_files"))

    # A stored table may hand all bodies to one task.
    candidates = files.join(pending_names, "file_name", "left_semi").repartition("file_name")
    parsed = snapshots.parse_snapshots(candidates).withColumn(
        "load_date", utc_date(snapshots.fetch_time())
    ).cache()
    try:
        existing = read_all(spark, store.history)
        to_load = parsed
        if existing is not None:
            dates = [r[0] for r in parsed.where(F.col("load_date").isNotNull()).select("load_date").distinct().collect()]
            loaded = (
                existing.where(F.col("load_date").isin(dates) | F.col("load_date").isNull())
                .select(F.col("source_file").alias("file_name"))
                .distinct()
            )
            to_load = parsed.join(loaded, "file_name", "left_anti")
        to_load.where(~F.col("valid_json")).select("file_name", "body", F.lit(run).alias("ingest_run")).write.mode(
            "append"
        ).parquet(posixpath.join(store.quarantine, "files"))
        rows = snapshots.flatten_snapshots(to_load, keep=keep).select(*HISTORY_COLUMNS, *keep, "source_file")
        rows.withColumn("load_date", utc_date(F.col("loaded_at"))).withColumn("ingest_run", F.lit(run)).write.mode(
            "append"
        ).partitionBy("load_date", "ingest_run").parquet(store.history)
    finally:
        parsed.unpersist()

    processed = candidates.select("file_name")
    ledgers.save(ledger_ops.mark_read(ledger, processed))
    appended = spark.read.parquet(store.history).where(F.col("ingest_run") == run)
    return appended.select(*HISTORY_COLUMNS, *keep, "source_file")


def land_snapshots(spark: SparkSession, store: Store, pages: DataFrame, ledger_seed: DataFrame | None = None) -> DataFrame:
    """Lands every parsed page snapshot as a JSON file and registers it as an unread ledger entry.

    Pages whose payload does not parse are written to ``reports/pages_without_payload``.
    Files are written before the ledger names them; a rerun neither rewrites a landed
    file nor registers a file twice.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    ledgers = LedgerStore(spark, store.ledger)
    if ledger_seed is not None:
        ledgers.ensure(ledger_seed)
    ledger = ledgers.latest()
    extracted = page_ops.extract_snapshots(pages.repartition("page_id"))  # a stored table may hand all pages to one task
    extracted.where(~F.col("ok")).select("page_id", "url", "fetched_at", "error").write.mode("append").parquet(
        posixpath.join(store.reports, "pages_without_payload")
    )
    records = page_ops.landing_records(extracted, zone).cache()
    try:
        landed = list_files(spark, store.landing).select("file_name")
        write_landing(records.join(landed, "file_name", "left_anti"), store.landing)
        entries = page_ops.new_ledger_entries(records, ledger, ledger_ops.next_key(ledger), zone)
        entries_path = posixpath.join(store.reports, "new_entries", f"run={uuid.uuid4().hex}")
        entries.write.parquet(entries_path)
    finally:
        records.unpersist()
    new = spark.read.parquet(entries_path)
    ledgers.save(ledger.unionByName(new.select(*ledger_ops.LEDGER_COLUMNS)))
    return new.select("page_id", "entry_key", "file_name", "action_type", "is_read")


def page_to_history(spark: SparkSession, store: Store, pages: DataFrame, files: DataFrame, ledger_seed: DataFrame) -> DataFrame:
    """Extracts, lands and loads: the rows this run appends to the history.

    Rows of files landed from pages carry their ``page_id``; rows of files that were
    already waiting in the ledger carry NULL.
    """
    land_snapshots(spark, store, pages, ledger_seed)
    ours = read_landing(spark, store.landing).withColumn(
        "page_id", F.regexp_extract(F.col("file_name"), r"^page-(-?[0-9]+)-", 1).try_cast("bigint")
    )
    theirs = files.select("file_name", "modified_at", "size_bytes", "body").withColumn(
        "page_id", F.lit(None).cast("bigint")
    )
    rows = ingest_pending_files(spark, store, ours.unionByName(theirs), keep=("page_id",))
    return rows.select(*HISTORY_COLUMNS, "page_id", "source_file")


def ingest_pending_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(work_folder(spark, "ingest"))
    return ingest_pending_files(spark, store, landed_files(spark, data_dir), ingest_ledger(spark, data_dir))


def land_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(work_folder(spark, "land"))
    return land_snapshots(spark, store, web_pages(spark, data_dir), ingest_ledger(spark, data_dir))


def page_to_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(work_folder(spark, "pages"))
    return page_to_history(
        spark, store, web_pages(spark, data_dir), landed_files(spark, data_dir), ingest_ledger(spark, data_dir)
    )


def extract_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status of every page's embedded snapshot, with its entry counts."""
    out = page_ops.extract_snapshots(web_pages(spark, data_dir))
    return out.select(
        "page_id", "url", "fetched_at", "ok", "error",
        F.size(F.coalesce("snapshot.stateData", F.array())).alias("state_entries"),
        F.size(F.coalesce("snapshot.Locations", F.array())).alias("location_entries"),
    )
