"""Structured Streaming forms of the posting, ingest and dashboard jobs."""
