"""Structured Streaming ingest of landed sales."""
