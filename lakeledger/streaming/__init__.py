"""Incremental Structured Streaming loads with checkpoints."""
