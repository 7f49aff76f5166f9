"""Batch jobs that modify a warehouse: ingestion, loads and maintenance."""
