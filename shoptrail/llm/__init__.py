"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and search.

This package uses the library's shared helpers, but nothing else in the library imports it.
"""
