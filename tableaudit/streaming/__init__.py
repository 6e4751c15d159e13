"""Incremental checks and alerts over Structured Streaming sources."""
