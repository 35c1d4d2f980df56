"""Structured Streaming versions of the ingest, load and cost jobs."""
