"""Scans, sources and sinks."""

from cormorant.sources.files import (
    EXACT_CSV, load_csv, load_table, load_text_records, read_csv, read_csv_inferred, read_csv_typed, read_parquet,
    read_text_records, sql_over_tables, table_stream, write_json, write_parquet,
)

__all__ = ["EXACT_CSV", "load_csv", "load_table", "load_text_records", "read_csv", "read_csv_inferred", "read_csv_typed",
           "read_parquet", "read_text_records", "sql_over_tables", "table_stream", "write_json", "write_parquet"]
