"""Readers and writers: Parquet tables, landed snapshot files, the ingest ledger."""
