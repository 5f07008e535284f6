"""Readers and writers for Parquet tables, landed series and news files, CSV exports and JDBC."""
