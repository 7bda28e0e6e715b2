"""Readers and writers: Parquet tables, text extracts, warehouse (JDBC) readers and file sinks."""
