"""Batch jobs that ingest landing files as validated, typed rows with exactly-once semantics."""
