"""Continuous ingest and zone maintenance with Structured Streaming."""
