"""Continuous feed ingestion with Structured Streaming."""
