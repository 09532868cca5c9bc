"""Readers and writers: parquet tables, JSON documents and lines, dictionaries, JDBC."""
