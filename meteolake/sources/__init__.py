"""Readers and writers: lake tables, JSON documents, silver Parquet, CSV reports."""
