"""Words, stored intermediate tables and ordered slices, shared by the corpus operators."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from airspark.session import work_folder

#: White space that separates words: space and the ASCII controls tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once below the session's shared checkpoint folder and reads it back.

    Later steps then read files that every executor sees: nothing upstream runs twice, and a lost
    executor costs only its own tasks.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until no column of ``df`` has it."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def task_count(df: DataFrame) -> int:
    """Tasks of a full shuffle, as the session sets them."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_slices(rows: DataFrame, keys: DataFrame, ties: list[str]) -> DataFrame:
    """Cuts ``rows`` into slices of consecutive keys so that neighbours meet without one global sort.

    The first column of ``keys`` is the one to order by, with the same values as that column of ``rows`` and
    cheap to compute. A second one may put the rows into a few groups; then each slice gets the nearest rows of each group. Every partition of the result holds one slice, sorted by that key and ``ties``, plus
    copies (``own`` is false) of the rows with the last key before it and the first key after it. So each own
    row finds both its neighbours in its partition, whichever slice they belong to. Keys must not
    be null. Only the first and last key of each slice, and of each group in it, reach the driver. Rows of
    one key stay in one slice.
    """
    key, *group = keys.columns
    keys = keys.repartitionByRange(task_count(rows), key)
    edges: dict[int, dict] = defaultdict(dict)
    for p, *kind, low, high in keys.groupBy(F.spark_partition_id().alias("p"), *group).agg(F.min(key), F.max(key)).collect():
        edges[p][tuple(kind)] = (low, high)
    parts = sorted(edges.values(), key=lambda part: min(part.values()))
    lows = [min(part.values())[0] for part in parts]
    borders: dict = defaultdict(set)
    for order, end in ((range(len(parts)), 1), (reversed(range(len(parts))), 0)):
        nearest: dict = {}
        for at in order:
            for k in nearest.values():
                borders[k].add(at)
            nearest |= {kind: ends[end] for kind, ends in parts[at].items()}
    copies = {k: sorted(at) for k, at in borders.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            take, slices, own = [], [], []
            for i, k in enumerate(batch.column(batch.schema.get_field_index(key)).to_pylist()):
                at = bisect_right(lows, k) - 1
                near = [at, *copies.get(k, ())]
                take += [i] * len(near)
                slices += near
                own += [n == at for n in near]
            part = batch.take(pa.array(take, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(slices, pa.int32()), pa.array(own, pa.bool_()), *part.columns], names=["slice", "own", *part.schema.names]
            )

    schema = StructType([StructField("slice", IntegerType()), StructField("own", BooleanType()), *rows.schema.fields])
    return (
        rows.mapInArrow(assign, schema)
        .repartitionById(max(1, len(lows)), F.col("slice"))
        .sortWithinPartitions("slice", key, *ties)
    )
