"""A versioned ledger table: every change writes a complete new version.

Versions live in ``version=<n>`` partitions of one Parquet folder. A version is visible
only once it is whole and marked so, and a run that stops before that leaves the previous one
in force and nothing in the way of the next save.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from airspark.operators.ledger import LEDGER_COLUMNS
from airspark.sources.versioned import latest_version, write_version


class LedgerStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._version: int | None = None

    def current_version(self) -> int:
        """The newest version number (-1 when empty), read once per store object.

        A store object assumes it is the only writer while it is in use.
        """
        if self._version is None:
            self._version = latest_version(self.spark, self.path)
        return self._version

    def latest(self) -> DataFrame:
        """The newest complete version, in ledger columns."""
        version = self.current_version()
        if version < 0:
            raise FileNotFoundError(f"no ledger at {self.path}")
        return self.spark.read.parquet(posixpath.join(self.path, f"version={version}")).select(*LEDGER_COLUMNS)

    def save(self, ledger: DataFrame) -> int:
        """Writes ``ledger`` as the next version and returns its number."""
        version = self.current_version() + 1
        write_version(ledger.select(*LEDGER_COLUMNS), self.path, version)
        self._version = version
        return version

    def ensure(self, seed: DataFrame) -> None:
        """Saves ``seed`` as version 0 when the store holds no ledger yet."""
        if self.current_version() < 0:
            self.save(seed)
