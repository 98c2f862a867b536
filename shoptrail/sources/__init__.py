"""Readers for the shop's Parquet tables and raw log files."""
