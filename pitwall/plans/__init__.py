"""Batch jobs: ingest, the race-results fact table, warehouse loads, full refresh."""
