"""Sources and sinks: Parquet tables, CSV and JSON lines, JSON-lines folders."""
