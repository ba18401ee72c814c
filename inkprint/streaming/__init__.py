"""Structured Streaming file sources, idempotent sinks and query lifecycle management."""
