"""Column names, sensor list and the declared JSON schema of a snapshot."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Sensor names as they arrive in a snapshot's airComponents, in history-table column order.
SENSORS = ("AQI-IN", "aqi", "co", "dew", "h", "no2", "o3", "p", "pm10", "pm25", "so2", "t", "w", "wd", "wg")

# Station attributes kept from a snapshot entry, in history-table column order.
ATTRIBUTES = ("locationName", "cityName", "countryName", "locationId", "searchType", "source", "sourceUrl", "stateName")

# The two arrays of station entries in a snapshot.
BRANCHES = ("stateData", "Locations")


def snake(name: str) -> str:
    """Snapshot key to history column name: ``locationName`` -> ``location_name``, ``AQI-IN`` -> ``aqi_in``."""
    name = name.replace("-", "_")
    name = re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name)
    return name.lower()


SENSOR_COLUMNS = tuple(snake(s) for s in SENSORS)
ATTRIBUTE_COLUMNS = tuple(snake(a) for a in ATTRIBUTES)
HISTORY_COLUMNS = ATTRIBUTE_COLUMNS + SENSOR_COLUMNS + ("loaded_at",)

HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ATTRIBUTE_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in SENSOR_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

# A reading keeps sensorData as text: quoted numbers, "NA" and nulls all occur, and
# try_cast decides later what is a number.
READING = T.StructType(
    [
        T.StructField("sensorName", T.StringType()),
        T.StructField("sensorData", T.StringType()),
        T.StructField("sensorUnit", T.StringType()),
    ]
)

STATION = T.StructType(
    [T.StructField(a, T.StringType()) for a in ATTRIBUTES]
    + [T.StructField("airComponents", T.ArrayType(READING))]
)

CORRUPT = "_corrupt_record"

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("snapshot_ts", T.StringType()),
        T.StructField("stateData", T.ArrayType(STATION)),
        T.StructField("Locations", T.ArrayType(STATION)),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# Reader options for snapshot JSON: strict JSON (no single quotes), corrupt text kept aside.
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
