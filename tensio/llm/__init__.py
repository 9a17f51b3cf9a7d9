"""Operators for preparing text corpora: scoring, deduplication, filtering, sharding, encoding."""
