"""Ingestion health reports: latency, data loss, data quality, workers and capacity."""
