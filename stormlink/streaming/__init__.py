"""Incremental and streaming versions of the ingest and matching jobs."""
