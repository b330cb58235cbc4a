"""Retry-safe writers for partitioned tables, dashboard files and landing files."""
