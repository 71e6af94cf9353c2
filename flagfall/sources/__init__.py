"""Readers and writers: trip feeds, daily files, Parquet tables, report files and databases."""
