"""Structured Streaming entry points: reports recomputed as exports arrive."""
