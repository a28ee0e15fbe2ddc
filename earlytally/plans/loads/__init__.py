"""Data ingestion, export and incremental maintenance of stored tables."""
