"""Air-quality analytics on Spark.

Ingests air-quality snapshots (web pages, landed JSON files and their ledger) into a flat
history table and serves current conditions, daily records, reports, statistics and chat SQL
from it. Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
DataFrame, SQL and Structured Streaming operations.
"""

__version__ = "0.1.0"
