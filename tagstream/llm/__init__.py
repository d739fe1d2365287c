"""Operators over text corpora: tokenising, deduplication, filtering and extraction."""
