"""Structured Streaming versions of the ingest and rebuild jobs."""
