"""Structured Streaming jobs: ingest, score, upsert, deduplicate and monitor as data lands."""
