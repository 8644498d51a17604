"""Structured Streaming jobs over item streams: replay-safe ingestion of
per-micro-batch tables, and aggregates whose state stays bounded."""
