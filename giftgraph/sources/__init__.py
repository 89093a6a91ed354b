"""Readers and writers: delimited files, Parquet tables and DOT documents."""
