"""Readers and writers: raw tables, CSV, Parquet tables and catalog delta lines."""
