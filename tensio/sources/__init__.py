"""Readers for the input tables and boundary files, and table sinks."""
