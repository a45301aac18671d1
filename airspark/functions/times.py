"""Time helpers that do not depend on the session time zone.

History timestamps are instants; the reports bucket them by UTC date, hour and month. These
helpers work on ``unix_micros`` so a session configured for another zone still gets UTC buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Landed file names: date, time to the second, optional 1-6 fraction digits, then "_.json".
FILE_NAME_PATTERN = r"^(\d{4}-\d{2}-\d{2})(\d{2}:\d{2}:\d{2})(\.\d{1,6})?_\.json$"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def parse_utc(text: Column) -> Column:
    """ISO-8601 text with a zone (``2024-01-12T08:27:22.2265Z``) to an instant; NULL when unreadable."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
    )


def file_name_time(name: Column) -> Column:
    """Fetch time encoded in a landed file name (``2024-01-0110:15:30.123456_.json``), read as UTC.

    NULL when the name does not have that form.
    """
    date_part = F.regexp_extract(name, FILE_NAME_PATTERN, 1)
    time_part = F.regexp_extract(name, FILE_NAME_PATTERN, 2)
    frac_part = F.regexp_extract(name, FILE_NAME_PATTERN, 3)
    text = F.concat(date_part, F.lit("T"), time_part, frac_part, F.lit("Z"))
    return F.when(F.length(date_part) > 0, parse_utc(text))


def file_name_stamp(name: Column) -> Column:
    """The name's date part, a space, then its time part exactly as written (ledger ``time_stamp``)."""
    date_part = F.regexp_extract(name, FILE_NAME_PATTERN, 1)
    rest = F.concat(F.regexp_extract(name, FILE_NAME_PATTERN, 2), F.regexp_extract(name, FILE_NAME_PATTERN, 3))
    return F.when(F.length(date_part) > 0, F.concat(date_part, F.lit(" "), rest))


def utc_wall_clock(ts: Column, session_zone: str) -> Column:
    """The instant as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.convert_timezone(F.lit(session_zone), F.lit("UTC"), ts.cast("timestamp_ntz"))


def snapshot_name(ts: Column, session_zone: str) -> Column:
    """Landed file name for a fetch time: date, time, ``.`` and six fraction digits unless zero, ``_.json``."""
    wall = utc_wall_clock(ts, session_zone)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(wall, "yyyy-MM-dd"), F.date_format(wall, "HH:mm:ss"), frac, F.lit("_.json"))


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to an instant."""
    return F.timestamp_millis(ms)
