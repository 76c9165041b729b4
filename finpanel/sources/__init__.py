"""Readers and writers: Parquet tables, provider feeds, CSV files, releases and JDBC."""
