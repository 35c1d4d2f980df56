"""Preparing text corpora for model training: filtering, deduplication, mixing, sharding, tokens."""
