"""Structured Streaming ingest of rate payloads, sheet rows and audit rows."""
