"""Structured Streaming jobs: ingest, topic consumers, running counts and run control."""
