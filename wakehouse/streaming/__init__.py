"""Structured Streaming jobs for continuous ingestion and live tables that are updated as late data arrives."""
