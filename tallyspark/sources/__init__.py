"""Readers and writers: the raw feed and the store tables."""
