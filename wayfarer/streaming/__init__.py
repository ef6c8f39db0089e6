"""Structured Streaming versions of the live metrics and ingestion."""
