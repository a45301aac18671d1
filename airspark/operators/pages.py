"""Fetched web pages: cutting out the embedded snapshot and preparing it for landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.functions.jsontext import starts_with_object
from airspark.functions.numbering import number_rows
from airspark.functions.times import snapshot_name, utc_wall_clock
from airspark.schema import JSON_OPTIONS, SNAPSHOT_SCHEMA

# Text that precedes the snapshot object in a page's script.
DEFAULT_MARKER = "var singlelocations = "


def extract_snapshots(pages: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Parses the JSON object that follows ``marker`` in each page.

    Everything after the marker goes to the JSON reader, which stops at the end of the
    first object, so a missing closing ``;`` or a ``;`` inside a name does not matter.
    Line feeds are removed first, as a raw line feed may not appear inside a JSON string.
    Pages without the marker or with a payload that is not one JSON object come back with
    ``ok`` false and ``error`` set.
    """
    pos = F.instr(F.col("html"), marker)
    payload = F.when(pos > 0, F.regexp_replace(F.substring(F.col("html"), pos + len(marker), F.length("html")), "\n", ""))
    parsed = pages.select(
        "page_id", "url", "fetched_at",
        F.from_json(payload, SNAPSHOT_SCHEMA, JSON_OPTIONS).alias("snapshot"),
        starts_with_object(payload).alias("ok"),
    )
    error = F.when(F.col("snapshot").isNull(), F.lit("no payload marker")).when(~F.col("ok"), F.lit("payload is not valid JSON"))
    return parsed.select("page_id", "url", "fetched_at", "ok", error.alias("error"), "snapshot")


def iso_micros(ts, session_zone: str):
    """An instant as ISO-8601 UTC text with six fraction digits and ``Z``."""
    return F.date_format(utc_wall_clock(ts, session_zone), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def ledger_time(ts, session_zone: str):
    """An instant as the ledger's ``YYYY-MM-DD HH:MM:SS.ffffff`` text (UTC)."""
    return F.date_format(utc_wall_clock(ts, session_zone), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def landing_records(extracted: DataFrame, session_zone: str) -> DataFrame:
    """One landed file per parsed page: unique name and the JSON body to store.

    The body holds ``snapshot_id`` (the page id), ``snapshot_ts`` (fetch time with
    microseconds) and the two entry arrays, so flattening the file gives the page's rows.
    """
    ok = extracted.where("ok")
    name = F.concat(F.lit("page-"), F.col("page_id").cast("string"), F.lit("-"), snapshot_name(F.col("fetched_at"), session_zone))
    body = F.to_json(
        F.struct(
            F.col("page_id").cast("string").alias("snapshot_id"),
            iso_micros(F.col("fetched_at"), session_zone).alias("snapshot_ts"),
            F.col("snapshot.stateData").alias("stateData"),
            F.col("snapshot.Locations").alias("Locations"),
        )
    )
    return ok.select("page_id", "fetched_at", name.alias("file_name"), body.alias("body"))


def new_ledger_entries(records: DataFrame, ledger: DataFrame, start, session_zone: str) -> DataFrame:
    """Unread ledger entries for landing records the ledger does not name yet.

    Keys run consecutively from ``start`` in order of fetch time, then page id.
    """
    unknown = records.select("page_id", "fetched_at", "file_name").join(ledger.select("file_name"), "file_name", "left_anti")
    numbered = number_rows(unknown, [F.col("fetched_at"), F.col("page_id")], start, "seq")
    return numbered.select(
        "page_id",
        F.col("seq").cast("string").alias("entry_key"),
        F.lit("w").alias("action_type"),
        ledger_time(F.col("fetched_at"), session_zone).alias("time_stamp"),
        "file_name",
        F.lit(False).alias("is_read"),
    )
