"""Readers and writers: JSON lines, TSV, compressed dumps and Parquet tables."""
