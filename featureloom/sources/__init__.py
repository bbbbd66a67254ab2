"""Readers for Parquet tables and CSV files."""
