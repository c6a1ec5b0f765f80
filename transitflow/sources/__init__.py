"""Readers and writers: Parquet tables, raw CSV files, zone listings, run folders."""
