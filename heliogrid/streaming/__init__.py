"""Structured Streaming versions of the ingest and hourly jobs."""
