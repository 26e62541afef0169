"""Structured Streaming jobs and the idempotent micro-batch merges behind their sinks."""
