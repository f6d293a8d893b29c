"""Readers and writers: Parquet tables, delimited input files, CSV reports and upserts."""
