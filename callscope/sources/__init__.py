"""Readers and writers of call tables: Parquet tables, CSV exports, ingestion."""
