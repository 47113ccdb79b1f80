"""Structured Streaming ingest of the article topic."""
