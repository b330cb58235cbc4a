"""Readers for the stored tables and for JSON event files in the landing directory."""
