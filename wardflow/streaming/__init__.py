"""Structured Streaming jobs that update tables with exactly-once semantics across restarts."""
