"""Readers and writers for Parquet stores on any Hadoop-compatible file system."""
