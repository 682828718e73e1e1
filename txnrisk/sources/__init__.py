"""Data I/O: schema definitions, Parquet and CSV readers and writers, and the shared working directory."""
