"""Readers and writers: Parquet tables, declared schemas, landed text files and replay-safe sinks."""
