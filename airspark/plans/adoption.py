"""Taking over a landing folder that other programs fill: one JSON file a snapshot, and one for the ledger."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.plans.ingest import Store, ingest_pending_files
from airspark.session import work_folder
from airspark.sources.files import COLON_SAFE_LOCAL, base_name, read_ledger_json
from airspark.sources.ledger_store import LedgerStore

LEDGER_FILE = "_metadata.json"


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copies one file as it is, between any file systems that the cluster knows, over an older one.

    Spark's readers and writers cannot do this for names that begin with an underscore.
    """
    hadoop = spark._jvm.org.apache.hadoop
    conf = hadoop.conf.Configuration(spark._jsc.hadoopConfiguration())
    for key, value in COLON_SAFE_LOCAL.items():  # also keeps checksum files out of the folder
        conf.set(key, value)
    source, target = hadoop.fs.Path(source), hadoop.fs.Path(target)
    hadoop.fs.FileUtil.copy(source.getFileSystem(conf), source, target.getFileSystem(conf), target, False, True, conf)


def write_ledger_json(spark: SparkSession, ledger: DataFrame, path: str) -> None:
    """Writes the ledger to the file ``path`` as one JSON object from each key to its entry, in numeric order of the keys.

    One task writes the entries line by line, so the object is never held whole, and the finished file is copied to ``path``.
    """
    entry = F.to_json(F.struct("action_type", "time_stamp", "file_name", "is_read"), {"ignoreNullFields": "false"})
    key = F.get(F.split(F.to_json(F.array("entry_key")), r"^\[|\]$"), 1)
    seq = F.col("entry_key").try_cast("bigint")
    entries = ledger.select(F.lit(1).alias("part"), seq.alias("seq"), "entry_key", F.concat(key, F.lit(": "), entry).alias("value"))
    ends = spark.sql("SELECT * FROM VALUES (0, 0L, '', '{'), (2, 0L, '', '}') AS e (part, seq, entry_key, value)")
    last = ledger.select(F.max(F.struct(F.coalesce(seq, F.lit(-1)), "entry_key"))).scalar()
    comma = F.when((F.col("part") == 1) & (F.struct(F.coalesce("seq", F.lit(-1)), "entry_key") != last), F.lit(",")).otherwise(F.lit(""))
    lines = entries.unionByName(ends).select("part", F.coalesce("seq", F.lit(-1)).alias("seq"), "entry_key", F.concat("value", comma).alias("value"))
    folder = work_folder(spark, "ledger-json")
    lines.repartition(1).sortWithinPartitions("part", "seq", "entry_key").select("value").write.text(folder)
    written = spark.read.text(folder).inputFiles()
    copy_file(spark, written[0], path)


def adopt_landing_folder(spark: SparkSession, store: Store, folder: str) -> DataFrame:
    """Loads what the folder's ledger lists as unread into the store's history, and hands the ledger back.

    ``folder`` holds a JSON file for each snapshot and the ledger as ``_metadata.json``. Only the ledger is rewritten there, once all
    rows are stored; a run that stops earlier, or a second one, loads no file again. Files that are not valid JSON go to
    the store's quarantine and count as read.

    Returns a row for each file name in the folder or the ledger: in_folder, entries (ledger entries naming it), unread (those
    not read before) and rows_loaded.
    """
    copied = posixpath.join(work_folder(spark, "adopted"), "ledger.json")
    copy_file(spark, posixpath.join(folder, LEDGER_FILE), copied)
    ledgers = LedgerStore(spark, store.ledger)
    ledgers.save(read_ledger_json(spark, copied))
    before = ledgers.latest()
    raw = spark.read.options(**COLON_SAFE_LOCAL).text(folder, wholetext=True)
    files = raw.select(
        base_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("body"),
    )
    loaded = ingest_pending_files(spark, store, files)
    write_ledger_json(spark, LedgerStore(spark, store.ledger).latest(), posixpath.join(folder, LEDGER_FILE))

    named = before.groupBy("file_name").agg(F.count(F.lit(1)).alias("entries"), F.count_if(~F.col("is_read")).alias("unread"))
    rows = loaded.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    found = files.select("file_name", F.lit(True).alias("in_folder")).join(named, "file_name", "full").join(rows, "file_name", "left")
    return found.fillna(False, "in_folder").fillna(0, ["entries", "unread", "rows_loaded"]).select("file_name", "in_folder", "entries", "unread", "rows_loaded")
