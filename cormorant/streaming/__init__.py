"""Streaming ingestion and tables kept batch by batch."""
