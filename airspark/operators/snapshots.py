"""Landed snapshot files: parsing, flattening to history rows, validation and lineage.

Input is a DataFrame of landed files with at least ``file_name`` and ``body`` (one JSON
snapshot per file), either the ``landed_files`` table or a landing folder read with
:func:`airspark.sources.landing.read_landing`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.functions.jsontext import is_object
from airspark.functions.readings import is_bad_value, sensor_sums, tagged_entries
from airspark.functions.times import file_name_time, parse_utc, seconds_between, snapshot_name
from airspark.schema import (
    ATTRIBUTE_COLUMNS,
    ATTRIBUTES,
    HISTORY_COLUMNS,
    JSON_OPTIONS,
    SENSORS,
    SNAPSHOT_SCHEMA,
    snake,
)


def parse_snapshots(files: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``snapshot`` (declared schema) and ``valid_json`` to each landed file.

    Bodies that are not one JSON object (cut short, followed by text, not an object) are
    kept with ``valid_json`` false, so callers can report or quarantine them. A field of an
    unexpected type is NULL and leaves the rest of its file as it is.
    """
    snap = F.from_json(F.col(body), SNAPSHOT_SCHEMA, JSON_OPTIONS)
    return files.withColumn("snapshot", snap).withColumn("valid_json", is_object(F.col(body)))


def fetch_time(snapshot_ts: str = "snapshot.snapshot_ts", file_name: str = "file_name"):
    """A snapshot's fetch time: its ``snapshot_ts`` field, else the time in its file name."""
    return F.coalesce(parse_utc(F.col(snapshot_ts)), file_name_time(F.col(file_name)))


def flatten_snapshots(parsed: DataFrame, sensors: Sequence[str] = SENSORS, keep: Sequence[str] = ()) -> DataFrame:
    """One wide history row per named station entry of every valid snapshot.

    A name group is every entry with the same exact ``locationName`` in the same array of
    the same file. An entry yields a row when its name is not NULL and its group has at
    least one reading; its sensor columns are the group's sums of numeric values per
    sensor. The two arrays are never merged. ``loaded_at`` is the fetch time and
    ``source_file`` the file name. Columns named in ``keep`` are carried through.

    Per-entry sums come from one ``aggregate`` pass over each entry's readings inside its
    row, with no explode of the readings; the group sums are one window over (file, array, name), so the only
    shuffle is keyed by file and spreads evenly.
    """
    return combine_namesakes(station_entries(parsed.where("valid_json"), sensors, keep), sensors, keep)


def station_entries(parsed: DataFrame, sensors: Sequence[str] = SENSORS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per station entry with the sums of its own readings; a file without entries has one row of NULLs.

    Each file is handled by itself, so this also works on a stream.
    """
    document = F.col("document") if "document" in parsed.columns else F.lit(0)
    entries = parsed.select(
        F.col("file_name").alias("source_file"),
        document.alias("_document"),
        fetch_time().alias("loaded_at"),
        *keep,
        F.explode_outer(tagged_entries(F.col("snapshot"))).alias("e"),
    )
    readings = F.col("e.entry.airComponents")
    return entries.select(
        "source_file",
        "_document",
        "loaded_at",
        *keep,
        F.col("e.branch").alias("branch"),
        *[F.col(f"e.entry.{a}").alias(snake(a)) for a in ATTRIBUTES],
        F.coalesce(F.size(readings), F.lit(0)).alias("n_readings"),
        sensor_sums(readings, sensors).alias("sums"),
    ).select("*", "sums.*").drop("sums")


def combine_namesakes(entries: DataFrame, sensors: Sequence[str] = SENSORS, keep: Sequence[str] = ()) -> DataFrame:
    """The named entries of :func:`station_entries`, each with the sums of its name group; groups without readings are left out."""
    group = "OVER (PARTITION BY source_file, _document, branch, location_name)"
    out = entries.where("location_name IS NOT NULL").selectExpr(
        *ATTRIBUTE_COLUMNS,
        *[f"sum(`{c}`) {group} AS `{c}`" for c in map(snake, sensors)],
        "loaded_at",
        "source_file",
        *[f"`{c}`" for c in keep],
        f"sum(greatest(n_readings, 0)) {group} AS group_readings",
    )
    return out.where("group_readings > 0").drop("group_readings")


def snapshot_quality(parsed: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Validation report per landed file: parse status, entry counts and silently dropped defects.

    Everything is computed inside each file's row with higher-order functions: no shuffle.
    """
    entries = tagged_entries(F.col("snapshot"))
    comps = F.flatten(F.transform(entries, lambda x: F.coalesce(x["entry"]["airComponents"], F.array())))
    listed = F.array(*[F.lit(s) for s in sensors])
    ok = F.col("valid_json")

    def when_ok(c):
        return F.when(ok, c)

    return parsed.select(
        "file_name",
        F.col("valid_json"),
        when_ok(F.col("snapshot.snapshot_ts").isNotNull()).alias("has_snapshot_ts"),
        when_ok(F.coalesce(F.size("snapshot.stateData"), F.lit(0)).cast("bigint")).alias("state_entries"),
        when_ok(F.coalesce(F.size("snapshot.Locations"), F.lit(0)).cast("bigint")).alias("location_entries"),
        when_ok(F.size(F.filter(entries, lambda x: x["entry"]["locationName"].isNull())).cast("bigint")).alias("null_names"),
        when_ok(
            F.size(F.filter(entries, lambda x: F.coalesce(F.size(x["entry"]["airComponents"]), F.lit(0)) <= 0)).cast("bigint")
        ).alias("no_readings"),
        when_ok(F.size(F.filter(comps, lambda r: is_bad_value(r["sensorData"]))).cast("bigint")).alias("bad_values"),
        when_ok(
            F.size(F.filter(comps, lambda r: ~F.coalesce(F.array_contains(listed, r["sensorName"]), F.lit(False)))).cast("bigint")
        ).alias("extra_sensors"),
    )


def readings_of(parsed: DataFrame) -> DataFrame:
    """One row per reading of every valid file, with its array, positions and entry identity."""
    entries = parsed.where("valid_json").select(
        "file_name", F.explode(tagged_entries(F.col("snapshot"))).alias("e")
    )
    return entries.select(
        "file_name",
        F.col("e.branch").alias("branch"),
        F.col("e.entry_index").cast("bigint").alias("entry_index"),
        F.col("e.entry.locationName").alias("locationName"),
        F.col("e.entry.locationId").alias("locationId"),
        F.posexplode(F.col("e.entry.airComponents")).alias("reading_index", "r"),
    ).select(
        "file_name", "branch", "entry_index",
        F.col("reading_index").cast("bigint").alias("reading_index"),
        "locationName", "locationId",
        F.col("r.sensorName").alias("sensorName"),
        F.col("r.sensorData").alias("raw_value"),
    )


def quarantine_bad_readings(parsed: DataFrame) -> DataFrame:
    """Every reading whose value is JSON null or text that is not a decimal number."""
    return readings_of(parsed).where(is_bad_value(F.col("raw_value")))


def unlisted_sensor_counts(parsed: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Readings and files per sensor name that is not one of the history's sensor columns."""
    extra = readings_of(parsed).where(~F.col("sensorName").isin(list(sensors)))
    return extra.groupBy("sensorName").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("file_name").alias("files")
    )


def duplicate_landed_content(files: DataFrame) -> DataFrame:
    """Files whose body equals another file's, with the group's first file and size.

    Bodies are keyed by SHA-256 digest and length, so shuffles carry a 32-byte key per
    file rather than the body. Group size and first file are partial aggregates, so a
    group of copies holding many files is combined inside each task; the join back to
    the files is keyed by the digest, and adaptive execution splits a skewed group.
    """
    keyed = files.select("file_name", "modified_at", F.sha2(F.col("body"), 256).alias("digest"), F.length("body").alias("n"))
    groups = keyed.groupBy("digest", "n").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("modified_at", "file_name")).alias("first")
    ).where(F.col("copies") >= 2)
    return keyed.join(groups, ["digest", "n"]).select("file_name", F.col("first.file_name").alias("first_file"), "copies")


def late_landed_files(parsed: DataFrame, hours: float = 1) -> DataFrame:
    """Files that landed more than ``hours`` after their snapshot was fetched."""
    ts = F.when(F.col("valid_json"), parse_utc(F.col("snapshot.snapshot_ts")))
    fetched = parsed.select("file_name", F.coalesce(ts, file_name_time(F.col("file_name"))).alias("fetch_ts"), "modified_at")
    delayed = fetched.where(F.col("fetch_ts").isNotNull()).withColumn(
        "delay_seconds", seconds_between(F.col("modified_at"), F.col("fetch_ts"))
    )
    return delayed.where(F.col("delay_seconds") > F.lit(hours * 3600.0))


def parse_file_name_time(files: DataFrame, session_zone: str) -> DataFrame:
    """Fetch time read from each file name, and the name rebuilt from that time."""
    ts = file_name_time(F.col("file_name"))
    return files.select("file_name", ts.alias("fetch_ts")).withColumn(
        "name_again", F.when(F.col("fetch_ts").isNotNull(), snapshot_name(F.col("fetch_ts"), session_zone))
    )


def list_landed_files(files: DataFrame) -> DataFrame:
    """Snapshot files of the landing folder: non-empty, not hidden (``_`` or ``.`` prefix)."""
    visible = (F.col("size_bytes") > 0) & ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith(".")
    return files.where(visible).select("file_name", "modified_at", "size_bytes")


def files_modified_since(files: DataFrame, since_ms: int) -> DataFrame:
    """Files modified strictly after an instant given in epoch milliseconds."""
    return files.where(F.col("modified_at") > F.timestamp_millis(F.lit(since_ms))).select("file_name", "modified_at")


def history_rows(flat: DataFrame) -> DataFrame:
    """Flattened rows in history-table column order, with ``source_file`` last."""
    return flat.select(*HISTORY_COLUMNS, "source_file")


_DEC = r"'^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$'"
_NAME_TS = (
    r"CASE WHEN regexp_full_match(file_name, '\d{4}-\d{2}-\d{2}\d{2}:\d{2}:\d{2}(\.\d{1,6})?_\.json') "
    r"THEN TRY_CAST(regexp_replace(file_name, '^(\d{4}-\d{2}-\d{2})(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)_\.json$', '\1 \2') "
    r"|| '+00' AS TIMESTAMPTZ) END"
)

# DuckDB statement of the landed-file entries: one row per entry of both arrays of every
# valid body, with its position and the file's fetch time.
_ENTRIES_CTE = f"""
f AS (SELECT file_name, body, coalesce(TRY_CAST(body->>'snapshot_ts' AS TIMESTAMPTZ), {_NAME_TS}) AS loaded_at
      FROM landed_files WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
e AS (SELECT file_name, loaded_at, 'stateData' AS branch, u.e AS e, u.i - 1 AS entry_index
      FROM f, unnest(CAST(coalesce(json_extract(body, '$.stateData'), '[]') AS JSON[])) WITH ORDINALITY AS u(e, i)
      UNION ALL
      SELECT file_name, loaded_at, 'Locations', u.e, u.i - 1
      FROM f, unnest(CAST(coalesce(json_extract(body, '$.Locations'), '[]') AS JSON[])) WITH ORDINALITY AS u(e, i)),
r AS (SELECT file_name, branch, entry_index, e->>'locationName' AS locationName, e->>'locationId' AS locationId,
             u.r->>'sensorName' AS sensorName, u.r->>'sensorData' AS raw_value, u.i - 1 AS reading_index
      FROM e, unnest(CASE WHEN json_type(e, '$.airComponents') = 'ARRAY'
                          THEN CAST(json_extract(e, '$.airComponents') AS JSON[]) ELSE [] END)
              WITH ORDINALITY AS u(r, i))
"""

_SUMS = ",\n       ".join(
    f"sum(CASE WHEN sensorName = '{s}' AND regexp_matches(raw_value, {_DEC}) THEN TRY_CAST(raw_value AS DOUBLE) END) "
    f"AS {snake(s)}"
    for s in SENSORS
)

FLATTEN_SNAPSHOTS_SQL = f"""
WITH {_ENTRIES_CTE},
g AS (SELECT file_name, branch, locationName,
       {_SUMS}
      FROM r WHERE locationName IS NOT NULL GROUP BY file_name, branch, locationName)
SELECT e->>'locationName' AS location_name, e->>'cityName' AS city_name, e->>'countryName' AS country_name,
       e->>'locationId' AS location_id, e->>'searchType' AS search_type, e->>'source' AS source,
       e->>'sourceUrl' AS source_url, e->>'stateName' AS state_name,
       {", ".join("g." + snake(s) for s in SENSORS)},
       e.loaded_at, e.file_name AS source_file
FROM e JOIN g ON g.file_name = e.file_name AND g.branch = e.branch AND g.locationName = e->>'locationName'
"""

QUARANTINE_BAD_READINGS_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT file_name, branch, entry_index, reading_index, locationName, locationId, sensorName, raw_value
FROM r WHERE raw_value IS NULL OR NOT regexp_matches(raw_value, {_DEC})
"""

UNLISTED_SENSOR_COUNTS_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT sensorName, count(*) AS readings, count(DISTINCT file_name) AS files FROM r
WHERE sensorName NOT IN ({", ".join("'" + s + "'" for s in SENSORS)}) GROUP BY sensorName
"""

DUPLICATE_LANDED_CONTENT_SQL = """
WITH g AS (SELECT body, count(*) AS copies, arg_min(file_name, (modified_at, file_name)) AS first_file
           FROM landed_files GROUP BY body HAVING count(*) >= 2)
SELECT f.file_name, g.first_file, g.copies FROM landed_files f JOIN g ON f.body = g.body
"""

LATE_LANDED_FILES_SQL = f"""
WITH t AS (SELECT file_name, modified_at,
                  coalesce(CASE WHEN json_valid(body) THEN TRY_CAST(body->>'snapshot_ts' AS TIMESTAMPTZ) END,
                           {_NAME_TS}) AS fetch_ts
           FROM landed_files)
SELECT file_name, fetch_ts, modified_at, (epoch_us(modified_at) - epoch_us(fetch_ts)) / 1e6 AS delay_seconds
FROM t WHERE fetch_ts IS NOT NULL AND (epoch_us(modified_at) - epoch_us(fetch_ts)) / 1e6 > 3600
"""

PARSE_FILE_NAME_TIME_SQL = f"""
WITH t AS (SELECT file_name, {_NAME_TS} AS fetch_ts FROM landed_files)
SELECT file_name, fetch_ts,
       CASE WHEN fetch_ts IS NOT NULL THEN strftime(timezone('UTC', fetch_ts), '%Y-%m-%d%H:%M:%S') ||
            CASE WHEN epoch_us(fetch_ts) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(epoch_us(fetch_ts) % 1000000 AS VARCHAR), 6, '0') END || '_.json' END
           AS name_again
FROM t
"""

LIST_LANDED_FILES_SQL = """
SELECT file_name, modified_at, size_bytes FROM landed_files
WHERE size_bytes > 0 AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
"""

FILES_MODIFIED_SINCE_SQL = """
SELECT file_name, modified_at FROM landed_files WHERE modified_at > make_timestamptz(1711929600000000)
"""

SNAPSHOT_QUALITY_SQL = f"""
WITH {_ENTRIES_CTE},
ec AS (SELECT file_name, count(*) FILTER (WHERE e->>'locationName' IS NULL) AS null_names,
              count(*) FILTER (WHERE coalesce(json_array_length(json_extract(e, '$.airComponents')), 0) = 0
                                  OR json_type(e, '$.airComponents') <> 'ARRAY') AS no_readings
       FROM e GROUP BY file_name),
rc AS (SELECT file_name, count(*) FILTER (WHERE raw_value IS NULL OR NOT regexp_matches(raw_value, {_DEC})) AS bad_values,
              count(*) FILTER (WHERE sensorName IS NULL OR sensorName NOT IN ({", ".join("'" + s + "'" for s in SENSORS)}))
                  AS extra_sensors
       FROM r GROUP BY file_name)
SELECT l.file_name, CASE WHEN json_valid(l.body) THEN json_type(l.body) = 'OBJECT' ELSE false END AS valid_json,
       CASE WHEN f.file_name IS NOT NULL THEN (f.body->>'snapshot_ts') IS NOT NULL END AS has_snapshot_ts,
       CASE WHEN f.file_name IS NOT NULL THEN coalesce(json_array_length(json_extract(f.body, '$.stateData')), 0) END
           AS state_entries,
       CASE WHEN f.file_name IS NOT NULL THEN coalesce(json_array_length(json_extract(f.body, '$.Locations')), 0) END
           AS location_entries,
       CASE WHEN f.file_name IS NOT NULL THEN coalesce(ec.null_names, 0) END AS null_names,
       CASE WHEN f.file_name IS NOT NULL THEN coalesce(ec.no_readings, 0) END AS no_readings,
       CASE WHEN f.file_name IS NOT NULL THEN coalesce(rc.bad_values, 0) END AS bad_values,
       CASE WHEN f.file_name IS NOT NULL THEN coalesce(rc.extra_sensors, 0) END AS extra_sensors
FROM landed_files l LEFT JOIN f ON f.file_name = l.file_name
LEFT JOIN ec ON ec.file_name = l.file_name LEFT JOIN rc ON rc.file_name = l.file_name
"""
