"""Structured Streaming jobs that incrementally update stored tables. Rows are never dropped for arriving late."""
