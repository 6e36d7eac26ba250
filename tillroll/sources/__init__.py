"""Readers for landed extracts."""

from tillroll.sources.raw import RAW_TABLES, read_raw, read_raw_tables

__all__ = ["RAW_TABLES", "read_raw", "read_raw_tables"]
