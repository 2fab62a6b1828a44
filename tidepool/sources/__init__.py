"""Readers: project tables, text and CSV files, message topics and databases."""

from tidepool.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
