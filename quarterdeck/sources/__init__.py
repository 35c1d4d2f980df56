"""Readers and writers: input tables, landed documents, NDJSON batches, the fact store."""
