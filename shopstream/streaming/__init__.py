"""Structured Streaming ingestion of the live sale feed."""
