"""Structured Streaming jobs and utilities for replaying stored events through them."""
