"""Readers and writers: Parquet tables, text files, JSON documents and published results."""
