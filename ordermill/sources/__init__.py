"""Readers and writers: CSV exports, uploaded files, Parquet tables and relational databases."""
