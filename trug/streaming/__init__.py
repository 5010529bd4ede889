"""Structured Streaming jobs. Each maintains a persisted result with exactly-once semantics across restarts."""
