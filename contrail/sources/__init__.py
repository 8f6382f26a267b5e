"""Readers for the raw CSV archive, the merged Parquet archive, tables and live messages."""
