"""Schemas, readers, ingestion and idempotent sinks."""
